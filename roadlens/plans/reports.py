"""Fleet report queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.operators import daily, durability, incidents
from roadlens.operators import reports as rp
from roadlens.plans.common import fresh_lake, lake_for, written
from roadlens.sources.catalog import register_telemetry_view, surface_style_summary_sql
from roadlens.sources.telemetry import read_telemetry


def surface_style_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surface-by-style summary, stored as the ``surface_style_summary`` table."""
    lake = lake_for(spark, "surface_style_summary")
    return written(spark, rp.surface_style_summary(read_telemetry(spark, data_dir)), lake.table("surface_style_summary"))


def surface_style_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.surface_style_report(read_telemetry(spark, data_dir))


def hard_brake_by_archetype(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.hard_brake_by_archetype(read_telemetry(spark, data_dir))


def vibration_by_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.vibration_by_surface(read_telemetry(spark, data_dir))


def sort_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.sort_by_keys(rp.surface_style_summary(read_telemetry(spark, data_dir)))


def sort_by_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.sort_by_measure(rp.hard_brake_by_archetype(read_telemetry(spark, data_dir)))


def approx_distinct_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.approx_distinct_vehicles(read_telemetry(spark, data_dir))


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.approx_speed_quantiles(read_telemetry(spark, data_dir))


def sql_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The surface-by-style summary written in Spark SQL over a named telemetry view."""
    view = register_telemetry_view(read_telemetry(spark, data_dir), "roadlens_telemetry")
    return surface_style_summary_sql(spark, view)


def rolling_fleet_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet activity over the last 30 days of each date, from a stored table of daily results."""
    days = daily.daily_activity(read_telemetry(spark, data_dir))
    return daily.rolling_activity(written(spark, days, fresh_lake(spark, "rolling_fleet_report").table("daily_activity")))


def durability_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return durability.durability_correlations(read_telemetry(spark, data_dir))


def drive_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents.drive_events(read_telemetry(spark, data_dir))
