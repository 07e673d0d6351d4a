"""Queries that load, clean and merge telemetry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators import cleaning, daily, merge
from roadlens.operators import features as fe
from roadlens.operators.refresh import refresh_feature_table, write_feature_table
from roadlens.plans.common import fresh_lake, written
from roadlens.schema import TELEMETRY_COLUMNS, VEHICLE_FEATURE_COLUMNS
from roadlens.sources import catalog
from roadlens.sources.telemetry import read_csv_typed, read_feed, read_table, read_telemetry, write_csv
from roadlens.sources.uploads import validate_lines
from roadlens.streaming.feed import feed_lateness


def csv_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_lines(read_table(spark, data_dir, "telemetry_csv_lines"))


def telemetry_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge.dedup_by_key(read_telemetry(spark, data_dir))


def telemetry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into telemetry and store the result as the date-partitioned telemetry table."""
    lake = fresh_lake(spark, "telemetry_upsert")
    merged = merge.upsert_feed(read_telemetry(spark, data_dir), read_feed(spark, data_dir))
    out = written(spark, merged.withColumn("date", F.to_date("timestamp")), lake.table("telemetry"), ["date"])
    return out.select(*TELEMETRY_COLUMNS)


def clean_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store telemetry as a table that keeps its declared rules, and quarantine what may not enter."""
    return cleaning.load_clean(spark, read_telemetry(spark, data_dir), fresh_lake(spark, "clean_telemetry").root, "first")


def constraint_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rule violations per day, merge the feed, and recount only the days that it changed."""
    lake = fresh_lake(spark, "constraint_ledger")
    telemetry, feed = read_telemetry(spark, data_dir), read_feed(spark, data_dir)
    ledger = written(spark, daily.daily_violations(telemetry), lake.table("ledger"))
    merged = merge.upsert(telemetry, merge.latest_per_key(feed), with_change_flag=True)
    merged = written(spark, merged.withColumn("date", F.to_date("timestamp")), lake.table("telemetry"), ["date"])
    days = [row["date"] for row in merged.where("_changed").select("date").distinct().collect()]  # calendar days
    return written(spark, daily.refreshed_violations(ledger, merged, days), lake.table("ledger"))


def vehicle_features_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table, merge the feed, then refresh only the vehicles it touched."""
    lake = fresh_lake(spark, "vehicle_features_refresh")
    telemetry = read_telemetry(spark, data_dir)
    feed = read_feed(spark, data_dir)
    table = lake.table("vehicle_features")
    write_feature_table(fe.vehicle_features(telemetry), table)
    merged = written(spark, merge.upsert_feed(telemetry, feed), lake.table("telemetry_merged"))
    touched = written(spark, merge.changed_vehicles(telemetry, feed), lake.table("touched_vehicles"))
    refresh_feature_table(spark, table, merged, touched, lake.table("vehicle_features_staging"))
    return spark.read.parquet(table).select(*VEHICLE_FEATURE_COLUMNS)


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feature table as a headered CSV folder (overwriting) and read it back typed."""
    feats = fe.vehicle_features(read_telemetry(spark, data_dir))
    path = fresh_lake(spark, "sink_csv").table("vehicle_features_csv")
    write_csv(feats, path)
    return read_csv_typed(spark, path, feats.schema)


def feed_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_lateness(read_feed(spark, data_dir))


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declare the fleet tables, load telemetry into the date-partitioned one, read it by name."""
    lake = fresh_lake(spark, "create_tables")
    prefix = f"fleet_{lake.root.rpartition('/')[2]}_"
    catalog.create_tables(spark, lake, prefix)
    rows = read_telemetry(spark, data_dir).withColumn("date", F.to_date("timestamp"))
    # Dealt out by date, so that no task sorts a whole block of input or writes to every date.
    rows.hint("rebalance", "date").write.insertInto(f"{prefix}telemetry", overwrite=True)
    return spark.table(f"{prefix}telemetry")
