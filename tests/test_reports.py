import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from roadlens.sources.telemetry import read_telemetry

from . import oracle


def test_create_tables_declares_and_loads(spark, small_dir, scratch_dir):
    from roadlens.operators.features import DERIVE_DATE_SQL
    from roadlens.sources.catalog import create_tables
    from roadlens.sources.lake import Lake

    info = {r.table_name: r for r in create_tables(spark, Lake(scratch_dir), prefix="t_").collect()}
    assert info["t_telemetry"].partitioned_by == "date" and info["t_telemetry"].columns == 13
    assert info["t_vehicle_features"].columns == 30 and info["t_durability_targets"].columns == 7
    create_tables(spark, Lake(scratch_dir), prefix="t_")  # IF NOT EXISTS: a second call is harmless
    read_telemetry(spark, small_dir).withColumn("date", F.to_date("timestamp")).write.insertInto("t_telemetry", overwrite=True)
    oracle.check(spark.table("t_telemetry"), small_dir, DERIVE_DATE_SQL, label="declared table")


def test_loaded_telemetry_has_few_files_for_each_date(spark, scratch_dir):
    from roadlens.plans.ingest import create_tables
    from roadlens.schema import TELEMETRY_SCHEMA

    rows = [(datetime(2026, 1, 1 + i % 2, 0, 0, i), f"V{i}", *[None] * 10) for i in range(40)]
    spark.createDataFrame(rows, TELEMETRY_SCHEMA).repartition(4).write.parquet(f"{scratch_dir}/telemetry.parquet")
    got = create_tables(spark, scratch_dir)
    assert got.count() == 40 and len(got.inputFiles()) == 2
