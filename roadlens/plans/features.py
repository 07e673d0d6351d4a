"""Per-vehicle feature queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.models import prep
from roadlens.operators import durability as du
from roadlens.operators import features as fe
from roadlens.plans.common import lake_for, written
from roadlens.sources.telemetry import read_telemetry


def trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.trip_features(read_telemetry(spark, data_dir))


def event_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.event_features(read_telemetry(spark, data_dir))


def event_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.event_rates(read_telemetry(spark, data_dir))


def vehicle_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 27-column feature table and store it as the ``vehicle_features`` table."""
    lake = lake_for(spark, "vehicle_features")
    return written(spark, fe.vehicle_features(read_telemetry(spark, data_dir)), lake.table("vehicle_features"))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.feature_matrix(fe.vehicle_features(read_telemetry(spark, data_dir)))


def daily_vehicle_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle and day; stored partitioned by date so date filters prune files."""
    lake = lake_for(spark, "daily_vehicle_activity")
    out = written(
        spark, fe.daily_vehicle_activity(read_telemetry(spark, data_dir)), lake.table("daily_vehicle_activity"), ["date"]
    )
    return out.select(
        "vehicle_id", "date", "total_seconds", "hard_brake_events", "harsh_accel_events",
        "high_vibration_events", "secs_over_100", "secs_idle",
    )


def suspension_wear(spark: SparkSession, data_dir: str) -> DataFrame:
    return du.suspension_wear_table(fe.vehicle_features(read_telemetry(spark, data_dir)))


def brake_wear(spark: SparkSession, data_dir: str) -> DataFrame:
    return du.brake_wear_table(fe.vehicle_features(read_telemetry(spark, data_dir)))


def engine_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    return du.engine_stress_table(fe.vehicle_features(read_telemetry(spark, data_dir)))


def wear_rank_by_archetype(spark: SparkSession, data_dir: str) -> DataFrame:
    return du.wear_rank_by_archetype(fe.vehicle_features(read_telemetry(spark, data_dir)))


def approx_wear_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return du.approx_wear_percentiles(fe.vehicle_features(read_telemetry(spark, data_dir)))
