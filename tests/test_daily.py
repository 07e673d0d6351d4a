"""Cleaning, daily tables, incidents and correlations."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from roadlens.operators import cleaning, daily, incidents, quality
from roadlens.operators.durability import DURABILITY_CORRELATIONS_SQL, durability_correlations
from roadlens.schema import TELEMETRY_COLUMNS
from roadlens.sources.telemetry import read_telemetry

from . import oracle
from .helpers import edge_frame, telemetry_frame


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_against_sql(spark, request, which):
    d = request.getfixturevalue(which)
    t = read_telemetry(spark, d)
    oracle.check(cleaning.clean_rows(t), d, cleaning.CLEAN_TELEMETRY_SQL, label="clean")
    oracle.check(incidents.drive_events(t), d, incidents.DRIVE_EVENTS_SQL, label="incidents")
    oracle.check(incidents.drive_events(t, bucket_seconds=7), d, incidents.DRIVE_EVENTS_SQL, label="incidents in short periods")
    oracle.check(durability_correlations(t), d, DURABILITY_CORRELATIONS_SQL, label="correlations")
    oracle.check(daily.daily_violations(t), d, daily.DAILY_VIOLATIONS_SQL, label="violations")


def test_correlations_without_spread_are_null(spark):
    edge = edge_frame(spark)
    one = durability_correlations(edge.where("vehicle_id = 'VH0001'")).collect()
    assert {(r["value"], r["vehicles"], r["correlation"]) for r in one} == {("highway", 1, None), ("moderate", 1, None)}
    none = [r for r in durability_correlations(edge.where("vehicle_id = 'VH0004'")).collect()]
    assert len(none) == 6 and all(r["vehicles"] == 0 and r["correlation"] is None for r in none)


def test_clean_table_keeps_its_rules_however_it_is_loaded(spark, odd_dir, scratch_dir):
    t = read_telemetry(spark, odd_dir)
    whole = oracle.rows_of_spark(cleaning.clean_rows(t))
    part = F.pmod(F.xxhash64("timestamp", "speed_kmh"), F.lit(2)) == 0
    cleaning.load_clean(spark, t.where(part), scratch_dir, "a")
    for _ in range(2):
        table = cleaning.load_clean(spark, t.where(~part), scratch_dir, "b")
    oracle.assert_same_rows(oracle.rows_of_spark(table), whole, label="parts")
    oracle.assert_same_rows(oracle.rows_of_spark(cleaning.clean_rows(table)), whole, label="again")
    assert quality.telemetry_violations(table).where("violations > 0").count() == 0
    quarantine = spark.read.parquet(f"{scratch_dir}/quarantine")
    assert quarantine.count() == cleaning.rejected_rows(t).count() > 0


def test_rejected_rows_stay_as_delivered(spark):
    # Made-up rows that break rules.
    at = datetime(2026, 3, 1, 8)
    rows = [(at, " vh1 ", "X ", "", None, float("nan"), *[None] * 6), (None, "  ", *[None] * 10), (at, "vh" + "0" * 9, " A", *[None] * 9)]
    frame = telemetry_frame(spark, rows)
    assert {(r["vehicle_id"], r["archetype"], r["reason"]) for r in cleaning.rejected_rows(frame).collect()} == {
        ("  ", None, "not_null_vehicle_id,not_null_timestamp"),
        ("vh" + "0" * 9, " A", "length_vehicle_id"),
    }
    (kept,) = cleaning.clean_rows(frame).collect()
    assert tuple(kept)[:6] == (at, "VH1", "x", None, None, None)


def test_rolling_activity_is_near_the_exact_counts(spark, small_dir):
    days = daily.daily_activity(read_telemetry(spark, small_dir))
    found = {tuple(r)[:3]: tuple(r)[3:] for r in daily.rolling_activity(days).collect()}
    exact = {r[:3]: r[3:] for r in oracle.rows_of_duck(oracle.duck(small_dir), daily.ROLLING_ACTIVITY_SQL)}
    assert found.keys() == exact.keys()
    for key, (rows, vehicles, speed, vibration) in exact.items():
        got = found[key]
        assert got[0] == rows and abs(got[1] - vehicles) <= max(2, vehicles / 10)
        assert repr(got[2:]) == repr((speed, vibration)) or got[2:] == pytest.approx((speed, vibration), nan_ok=True)
    last = max(key[0] for key in exact)
    month = daily.activity_between(days, last.replace(day=1), last)
    assert month.agg(F.sum("rows")).first()[0] == read_telemetry(spark, small_dir).where(F.to_date("timestamp") >= last.replace(day=1)).count()
