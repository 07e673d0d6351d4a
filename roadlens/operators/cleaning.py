"""A telemetry table that keeps its declared rules: key, NOT NULL and text widths.

Rows are tidied (outer spaces, letter case, empty text and NaN), those that still break a rule
go to quarantine as they were delivered, and of several rows for one sample the most complete
stays.  That choice doesn't depend on order, so loading a table in parts, or loading the same
rows again, ends in the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.schema import KEY_COLUMNS, LABEL_COLUMNS, TELEMETRY_COLUMNS, TELEMETRY_SCHEMA, TEXT_LIMITS
from roadlens.sources.lake import is_complete


def tidy_columns() -> dict[str, Column]:
    """Ids in upper case and labels in lower case, without outer spaces; empty text and NaN are NULL."""
    tidy = {"vehicle_id": F.upper(F.trim("vehicle_id")), **{c: F.lower(F.trim(c)) for c in LABEL_COLUMNS}}
    tidy = {name: F.nullif(text, F.lit("")) for name, text in tidy.items()}
    for field in TELEMETRY_SCHEMA.fields:
        if isinstance(field.dataType, T.DoubleType):
            tidy[field.name] = F.when(~F.isnan(field.name), F.col(field.name))
    return tidy


def broken_rules() -> Column:
    """Names of the rules that a tidied row breaks, comma-separated; empty if it may enter."""
    broken = [F.when(F.col(c).isNull(), F.lit(f"not_null_{c}")) for c in KEY_COLUMNS]
    broken += [F.when(F.char_length(c) > n, F.lit(f"length_{c}")) for c, n in TEXT_LIMITS.items()]
    return F.concat_ws(",", *broken)


def clean_rows(df: DataFrame) -> DataFrame:
    """One tidied row for each sample that may enter the table.

    Of a sample's rows the one with most values stays; among equals the greatest, comparing
    columns in table order with NULL lowest.  Rows are reduced before they are shuffled.
    """
    values = [F.col(c) for c in TELEMETRY_COLUMNS]
    filled = sum((c.isNotNull().cast("int") for c in values), F.lit(0)).alias("_filled")
    valid = df.select(*TELEMETRY_COLUMNS).withColumns(tidy_columns()).where(broken_rules() == "")
    best = valid.groupBy(*KEY_COLUMNS).agg(F.max(F.struct(filled, *values)).alias("_best"))
    return best.select(*[F.col(f"_best.{c}").alias(c) for c in TELEMETRY_COLUMNS])


def rejected_rows(df: DataFrame) -> DataFrame:
    """Rows that may not enter, as delivered, with the rules they break in ``reason``."""
    delivered = df.select(F.struct(*TELEMETRY_COLUMNS).alias("_row"), *TELEMETRY_COLUMNS).withColumns(tidy_columns())
    return delivered.select("_row.*", broken_rules().alias("reason")).where("reason <> ''")


def load_clean(spark: SparkSession, rows: DataFrame, root: str, load: str) -> DataFrame:
    """Load ``rows`` into the clean table under ``root`` and return that table.

    Stored days that the rows touch are merged with them and rewritten; other days are left
    alone.  ``load`` names the delivery: repeating one replaces its quarantined rows and
    changes nothing else.
    """
    table, staging = f"{root}/telemetry", f"{root}/staging/{load}"
    rejected_rows(rows).write.mode("overwrite").parquet(f"{root}/quarantine/load={load}")
    clean_rows(rows).withColumn("date", F.to_date("timestamp")).write.mode("overwrite").parquet(staging)
    new, overwrite = spark.read.parquet(staging), "static"
    if is_complete(spark, table):
        overwrite = "dynamic"
        days = [row["date"] for row in new.select("date").distinct().collect()]  # one row for each calendar day
        stored = spark.read.parquet(table).where(F.col("date").isin(days))
        merged = clean_rows(stored.select(*TELEMETRY_COLUMNS).union(new.select(*TELEMETRY_COLUMNS)))
        merged.withColumn("date", F.to_date("timestamp")).write.mode("overwrite").parquet(f"{staging}-merged")
        new = spark.read.parquet(f"{staging}-merged")
    writer = new.hint("rebalance", "date").write.mode("overwrite").option("partitionOverwriteMode", overwrite)
    writer.partitionBy("date").parquet(table)
    return spark.read.parquet(table).select(*TELEMETRY_COLUMNS)


_TIDY = {
    "vehicle_id": "nullif(upper(trim(vehicle_id, ' ')), '')",
    **{c: f"nullif(lower(trim({c}, ' ')), '')" for c in LABEL_COLUMNS},
    **{f.name: f"CASE WHEN NOT isnan({f.name}) THEN {f.name} END" for f in TELEMETRY_SCHEMA.fields if isinstance(f.dataType, T.DoubleType)},
}

CLEAN_TELEMETRY_SQL = f"""
WITH tidy AS (
    SELECT {", ".join(f"{_TIDY.get(c, c)} AS {c}" for c in TELEMETRY_COLUMNS)} FROM telemetry
), valid AS (
    SELECT *, {" + ".join(f"({c} IS NOT NULL)::INT" for c in TELEMETRY_COLUMNS)} AS filled
    FROM tidy
    WHERE timestamp IS NOT NULL AND vehicle_id IS NOT NULL
      AND {" AND ".join(f"coalesce(length({c}), 0) <= {n}" for c, n in TEXT_LIMITS.items())}
)
SELECT {", ".join(TELEMETRY_COLUMNS)} FROM valid
QUALIFY row_number() OVER (
    PARTITION BY vehicle_id, timestamp
    ORDER BY filled DESC, {", ".join(f"{c} DESC NULLS LAST" for c in TELEMETRY_COLUMNS)}) = 1
"""
