"""Data-quality jobs: declared constraints, duplicate keys and label changes.

Telemetry promises a key (vehicle_id, timestamp), non-NULL keys and bounded text widths,
but nothing enforces them at write time.  These jobs measure how far the data strays.
Each one aggregates before it shuffles, so repeated rows of a hot key collapse map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.schema import GROUP_KEYS, LABEL_COLUMNS, TELEMETRY_COLUMNS, TEXT_LIMITS


def _rules_to_rows(one_row: DataFrame, table: str) -> DataFrame:
    """Turn a one-row frame of ``rule -> count`` columns into (table_name, rule, violations) rows."""
    return one_row.unpivot([], one_row.columns, "rule", "violations").select(
        F.lit(table).alias("table_name"), "rule", F.col("violations").cast("long")
    )


def telemetry_violations(df: DataFrame, limits: dict[str, int] | None = None) -> DataFrame:
    """NOT NULL, key and text-width violations of the telemetry table."""
    limits = limits or TEXT_LIMITS
    counts = df.agg(
        F.count_if(F.col("timestamp").isNull()).alias("not_null_timestamp"),
        F.count_if(F.col("vehicle_id").isNull()).alias("not_null_vehicle_id"),
        *[F.count_if(F.char_length(c) > F.lit(n)).alias(f"length_{c}") for c, n in limits.items()],
    )
    duplicated_keys = (
        df.where(F.col("vehicle_id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("vehicle_id", "timestamp")
        .count()
        .where(F.col("count") > 1)
        .agg(F.count(F.lit(1)).alias("primary_key"))
    )
    return _rules_to_rows(counts, "telemetry").unionByName(_rules_to_rows(duplicated_keys, "telemetry"))


def feature_table_violations(df: DataFrame) -> DataFrame:
    """NOT NULL and key violations of the feature table built from ``df`` (its label groups).

    Only the group keys matter, so this reads four columns instead of building features.
    """
    groups = df.select(*GROUP_KEYS).distinct()
    not_null = groups.agg(F.count_if(F.col("vehicle_id").isNull()).alias("not_null_vehicle_id"))
    shared_ids = (
        groups.where(F.col("vehicle_id").isNotNull())
        .groupBy("vehicle_id")
        .count()
        .where(F.col("count") > 1)
        .agg(F.count(F.lit(1)).alias("primary_key"))
    )
    return _rules_to_rows(not_null, "vehicle_features").unionByName(_rules_to_rows(shared_ids, "vehicle_features"))


def constraint_violations(df: DataFrame) -> DataFrame:
    """One row per (table_name, rule) with its violation count, zero counts included."""
    return telemetry_violations(df).unionByName(feature_table_violations(df))


def duplicate_key_report(df: DataFrame) -> DataFrame:
    """Keys (vehicle_id, timestamp) held by two or more rows, and whether those rows disagree.

    Rows are first collapsed to distinct full rows (NULL equals NULL, NaN equals NaN in
    Spark grouping), then counted per key.  Partitioning on the key once serves both
    aggregations (the key includes the sample time, so no vehicle concentrates in one
    partition), which saves a second shuffle of nearly every row.
    """
    distinct_rows = (
        df.where(F.col("vehicle_id").isNotNull() & F.col("timestamp").isNotNull())
        .repartition("vehicle_id", "timestamp")
        .groupBy(*TELEMETRY_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        distinct_rows.groupBy("vehicle_id", "timestamp")
        .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("rows") >= 2)
        .withColumn("conflicting", F.col("distinct_rows") > 1)
    )


def label_change_report(df: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """Vehicles whose samples carry two or more distinct values of a label.

    One row per (vehicle_id, label) with the number of distinct non-NULL values, the
    values in code-point order, and how many of the vehicle's rows have that label NULL.
    """
    labels = labels or LABEL_COLUMNS
    long = df.where(F.col("vehicle_id").isNotNull()).unpivot(["vehicle_id"], labels, "label", "value")
    per_value = long.groupBy("vehicle_id", "label", "value").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_value.groupBy("vehicle_id", "label")
        .agg(
            F.count("value").alias("distinct_values"),
            F.sort_array(F.collect_list("value")).alias("label_values"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_rows"),
        )
        .where(F.col("distinct_values") >= 2)
    )


# SQL statement of the result (DuckDB dialect, over a view named ``telemetry``).

CONSTRAINT_VIOLATIONS_SQL = """
WITH t AS (SELECT * FROM telemetry),
g AS (SELECT DISTINCT vehicle_id, archetype, road_surface, driving_style FROM t)
SELECT 'telemetry' AS table_name, 'not_null_timestamp' AS rule, count(*) FILTER (WHERE timestamp IS NULL) AS violations FROM t
UNION ALL SELECT 'telemetry', 'not_null_vehicle_id', count(*) FILTER (WHERE vehicle_id IS NULL) FROM t
UNION ALL SELECT 'telemetry', 'length_vehicle_id', count(*) FILTER (WHERE length(vehicle_id) > 10) FROM t
UNION ALL SELECT 'telemetry', 'length_archetype', count(*) FILTER (WHERE length(archetype) > 30) FROM t
UNION ALL SELECT 'telemetry', 'length_road_surface', count(*) FILTER (WHERE length(road_surface) > 20) FROM t
UNION ALL SELECT 'telemetry', 'length_driving_style', count(*) FILTER (WHERE length(driving_style) > 20) FROM t
UNION ALL SELECT 'telemetry', 'primary_key', count(*) FROM (
  SELECT 1 FROM t WHERE vehicle_id IS NOT NULL AND timestamp IS NOT NULL
  GROUP BY vehicle_id, timestamp HAVING count(*) > 1)
UNION ALL SELECT 'vehicle_features', 'not_null_vehicle_id', count(*) FILTER (WHERE vehicle_id IS NULL) FROM g
UNION ALL SELECT 'vehicle_features', 'primary_key', count(*) FROM (
  SELECT 1 FROM g WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id HAVING count(*) > 1)
"""

DUPLICATE_KEY_REPORT_SQL = """
WITH d AS (
  SELECT timestamp, vehicle_id, count(*) AS n FROM telemetry
  WHERE vehicle_id IS NOT NULL AND timestamp IS NOT NULL
  GROUP BY ALL_COLUMNS)
SELECT vehicle_id, timestamp, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       count(*) > 1 AS conflicting
FROM d GROUP BY vehicle_id, timestamp HAVING sum(n) >= 2
""".replace(
    "ALL_COLUMNS", ", ".join(TELEMETRY_COLUMNS)
)

LABEL_CHANGE_REPORT_SQL = """
WITH l AS (
  SELECT vehicle_id, 'archetype' AS label, archetype AS value FROM telemetry WHERE vehicle_id IS NOT NULL
  UNION ALL SELECT vehicle_id, 'road_surface', road_surface FROM telemetry WHERE vehicle_id IS NOT NULL
  UNION ALL SELECT vehicle_id, 'driving_style', driving_style FROM telemetry WHERE vehicle_id IS NOT NULL)
SELECT vehicle_id, label, count(DISTINCT value) AS distinct_values,
       list_sort(list(DISTINCT value) FILTER (WHERE value IS NOT NULL)) AS label_values,
       count(*) FILTER (WHERE value IS NULL) AS null_rows
FROM l GROUP BY vehicle_id, label HAVING count(DISTINCT value) >= 2
"""
