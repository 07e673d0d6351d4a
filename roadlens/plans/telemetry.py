"""Per-sample queries over the telemetry table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.operators import features as fe
from roadlens.operators import merge, quality, trips
from roadlens.settings import Thresholds
from roadlens.sources.telemetry import read_telemetry


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored telemetry as it is: 12 columns, every row, values untouched."""
    return read_telemetry(spark, data_dir)


def derive_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.with_date(read_telemetry(spark, data_dir))


def event_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.with_event_flags(read_telemetry(spark, data_dir))


def speed_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.with_speed_bands(read_telemetry(spark, data_dir))


# Cut-offs of the tuned run: more sensitive events, 90 km/h fast band, 10 km/h idle band.
CUSTOM_THRESHOLDS = Thresholds(hard_brake=2.0, harsh_accel=1.5, high_vibration=1.0, high_speed=90.0, idle_speed=10.0)


def event_flags_custom(spark: SparkSession, data_dir: str, th: Thresholds = CUSTOM_THRESHOLDS) -> DataFrame:
    return fe.with_flags_and_bands(read_telemetry(spark, data_dir), th)


def jerk(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.with_jerk(read_telemetry(spark, data_dir))


def telemetry_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.telemetry_count(read_telemetry(spark, data_dir))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.constraint_violations(read_telemetry(spark, data_dir))


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_key_report(read_telemetry(spark, data_dir))


def label_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.label_change_report(read_telemetry(spark, data_dir))


def trip_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.trip_segments(read_telemetry(spark, data_dir))


def vehicle_day_wear(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.vehicle_day_wear(read_telemetry(spark, data_dir))


def feed_corrections_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = spark.read.parquet(f"{data_dir}/telemetry_feed.parquet")
    return merge.corrections_by_day(read_telemetry(spark, data_dir), feed)
