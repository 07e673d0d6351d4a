"""Incremental upkeep of the vehicle feature table after feed merges.

The feature table is stored partitioned by ``vehicle_bucket`` (a hash of vehicle_id).
A refresh recomputes features only for vehicles whose samples a merge added or
changed, and rewrites only the buckets that hold them; all other files stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators.features import vehicle_features
from roadlens.schema import VEHICLE_FEATURE_COLUMNS
from roadlens.settings import DEFAULT_THRESHOLDS, Thresholds

DEFAULT_VEHICLE_BUCKETS = 64


def vehicle_bucket(n: int = DEFAULT_VEHICLE_BUCKETS) -> F.Column:
    """Bucket of a feature row (NULL ids share one bucket)."""
    return F.pmod(F.xxhash64(F.col("vehicle_id")), F.lit(n)).cast("int")


def write_feature_table(features: DataFrame, path: str, buckets: int = DEFAULT_VEHICLE_BUCKETS) -> None:
    """Overwrite the whole feature table, partitioned by vehicle bucket."""
    (
        features.select(*VEHICLE_FEATURE_COLUMNS)
        .withColumn("vehicle_bucket", vehicle_bucket(buckets))
        .hint("rebalance", "vehicle_bucket")
        .write.mode("overwrite")
        .partitionBy("vehicle_bucket")
        .parquet(path)
    )


def refreshed_rows(
    old: DataFrame, merged_telemetry: DataFrame, touched: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Feature rows after a merge: untouched vehicles' rows kept, touched vehicles' rows recomputed.

    ``touched`` is a one-column frame of vehicle ids.  Recomputation reads each touched
    vehicle's whole merged history, since jerk and event totals span it.
    """
    kept = old.select(*VEHICLE_FEATURE_COLUMNS).join(touched, "vehicle_id", "left_anti")
    fresh = vehicle_features(merged_telemetry.join(touched, "vehicle_id", "left_semi"), th)
    return kept.unionByName(fresh)


def refresh_feature_table(
    spark: SparkSession,
    table: str,
    merged_telemetry: DataFrame,
    touched: DataFrame,
    staging: str,
    buckets: int = DEFAULT_VEHICLE_BUCKETS,
    th: Thresholds = DEFAULT_THRESHOLDS,
) -> None:
    """Rewrite only the buckets of ``table`` that hold touched vehicles.

    The new bucket contents are written to ``staging`` first (a table cannot be
    overwritten while it is being read), then swapped in with dynamic partition
    overwrite.
    """
    touched = touched.withColumn("vehicle_bucket", vehicle_bucket(buckets))
    hit = touched.select("vehicle_bucket").distinct()
    old = spark.read.parquet(table).join(hit, "vehicle_bucket", "left_semi")
    new = refreshed_rows(old, merged_telemetry, touched.select("vehicle_id"), th)
    (
        new.withColumn("vehicle_bucket", vehicle_bucket(buckets))
        .hint("rebalance", "vehicle_bucket")
        .write.mode("overwrite")
        .partitionBy("vehicle_bucket")
        .parquet(staging)
    )
    (
        spark.read.parquet(staging)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("vehicle_bucket")
        .parquet(table)
    )


def _features_over_merged_sql() -> str:
    from roadlens.operators.features import VEHICLE_FEATURES_SQL
    from roadlens.operators.merge import TELEMETRY_UPSERT_SQL

    body = VEHICLE_FEATURES_SQL.replace("FROM telemetry", "FROM merged_telemetry")
    return f"WITH merged_telemetry AS ({TELEMETRY_UPSERT_SQL}) SELECT * FROM ({body})"


# SQL statement of the result (DuckDB dialect): the feature table over the merged telemetry.
VEHICLE_FEATURES_REFRESH_SQL = _features_over_merged_sql()
