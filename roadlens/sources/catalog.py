"""Spark SQL access: a named telemetry view and the fleet tables in the session catalog.

* ``register_telemetry_view`` names a telemetry DataFrame so that analysts can query it
  with ``spark.sql``; ``surface_style_summary_sql`` is the fleet summary written in SQL.
* ``create_tables`` declares the three fleet tables (``CREATE TABLE IF NOT EXISTS ...
  USING parquet``) over folders of a ``Lake``, with DDL generated from the schemas, so
  the tables that the jobs write can also be read and appended to by name.  Keys and
  NOT NULL rules are not enforced by Parquet tables; the ``constraint_violations`` job
  measures them instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from roadlens.schema import TELEMETRY_SCHEMA, VEHICLE_FEATURE_COLUMNS, WEAR_COLUMNS
from roadlens.sources.lake import Lake


def register_telemetry_view(df: DataFrame, name: str = "telemetry") -> str:
    """Register ``df`` as a temporary view and return its name."""
    df.createOrReplaceTempView(name)
    return name


# The surface-by-style summary as Spark SQL over a telemetry view.
SURFACE_STYLE_SUMMARY_SPARK_SQL = """
SELECT road_surface, driving_style,
       COUNT(DISTINCT vehicle_id) AS vehicles,
       ROUND(AVG(speed_kmh), 2) AS avg_speed,
       ROUND(AVG(vibration_g), 4) AS avg_vibration,
       ROUND(AVG(engine_rpm), 0) AS avg_rpm
FROM {view}
GROUP BY road_surface, driving_style
"""


def surface_style_summary_sql(spark: SparkSession, view: str = "telemetry") -> DataFrame:
    return spark.sql(SURFACE_STYLE_SUMMARY_SPARK_SQL.format(view=view))


def _feature_table_schema() -> T.StructType:
    fields = []
    for c in VEHICLE_FEATURE_COLUMNS:
        if c in ("vehicle_id", "archetype", "road_surface", "driving_style"):
            t = T.StringType()
        elif c in ("secs_over_100", "secs_idle", "hard_brake_events", "harsh_accel_events",
                   "high_vibration_events", "total_seconds"):
            t = T.LongType()
        else:
            t = T.DoubleType()
        fields.append(T.StructField(c, t))
    for c in ("predicted_archetype", "predicted_surface", "predicted_style"):
        fields.append(T.StructField(c, T.StringType()))
    return T.StructType(fields)


def table_schemas() -> dict[str, tuple[T.StructType, list[str]]]:
    """Schema and partition columns of each declared fleet table."""
    telemetry = T.StructType([*TELEMETRY_SCHEMA.fields, T.StructField("date", T.DateType())])
    targets = T.StructType(
        [
            T.StructField("vehicle_id", T.StringType()),
            T.StructField("predicted_archetype", T.StringType()),
            T.StructField("predicted_surface", T.StringType()),
            T.StructField("predicted_style", T.StringType()),
            *[T.StructField(c, T.DoubleType()) for c in WEAR_COLUMNS],
        ]
    )
    return {
        "telemetry": (telemetry, ["date"]),
        "vehicle_features": (_feature_table_schema(), []),
        "durability_targets": (targets, []),
    }


def create_table_ddl(name: str, schema: T.StructType, partition_by: list[str], location: str) -> str:
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    return f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet{parts} LOCATION '{location}'"


def create_tables(spark: SparkSession, lake: Lake, prefix: str = "fleet_") -> DataFrame:
    """Declare the fleet tables if missing; return (table_name, columns, partitioned_by, location)."""
    rows = []
    for name, (schema, partition_by) in table_schemas().items():
        table = f"{prefix}{name}"
        location = lake.table(name)
        spark.sql(create_table_ddl(table, schema, partition_by, location))
        declared = spark.table(table)
        found = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]
        if found.removeprefix("file:").lstrip("/") != location.removeprefix("file:").lstrip("/"):
            raise ValueError(f"{table} is already declared at {found}; choose another prefix for {lake.root}")
        rows.append((table, len(declared.columns), ",".join(partition_by), location))
    return spark.createDataFrame(rows, "table_name string, columns int, partitioned_by string, location string")
