import math

import pytest
from pyspark.sql import functions as F

from roadlens.operators import features as fe
from roadlens.sources.telemetry import read_telemetry
from roadlens.settings import Thresholds

from . import oracle
from .helpers import edge_frame

ORACLE_CASES = [
    ("derive_date", fe.with_date, fe.DERIVE_DATE_SQL),
    ("event_flags", fe.with_event_flags, fe.EVENT_FLAGS_SQL),
    ("speed_bands", fe.with_speed_bands, fe.SPEED_BANDS_SQL),
    (
        "event_flags_custom",
        lambda t: fe.with_flags_and_bands(t, Thresholds(2.0, 1.5, 1.0, 90.0, 10.0)),
        fe.EVENT_FLAGS_CUSTOM_SQL,
    ),
    ("jerk", fe.with_jerk, fe.JERK_SQL),
    ("trip_features", fe.trip_features, fe.TRIP_FEATURES_SQL),
    ("event_features", fe.event_features, fe.EVENT_FEATURES_SQL),
    ("event_rates", fe.event_rates, fe.EVENT_RATES_SQL),
    ("vehicle_features", fe.vehicle_features, fe.VEHICLE_FEATURES_SQL),
    ("daily_vehicle_activity", fe.daily_vehicle_activity, fe.DAILY_VEHICLE_ACTIVITY_SQL),
    ("telemetry_count", fe.telemetry_count, fe.TELEMETRY_COUNT_SQL),
]


@pytest.mark.parametrize("name,build,sql", ORACLE_CASES, ids=[c[0] for c in ORACLE_CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, name, build, sql):
    d = request.getfixturevalue(which)
    oracle.check(build(read_telemetry(spark, d)), d, sql, label=name)


def _by_group(df):
    return {(r["vehicle_id"], r["road_surface"]): r for r in df.collect()}


def test_edge_rows(spark):
    rows = _by_group(fe.vehicle_features(edge_frame(spark)))
    v1 = rows[("VH0001", "highway")]
    assert v1["mean_jerk"] == pytest.approx(-13 / 6)
    assert v1["std_jerk"] == pytest.approx(3.403430, abs=1e-6)
    assert (v1["secs_over_100"], v1["secs_idle"], v1["hard_brake_events"], v1["total_seconds"]) == (1, 1, 1, 4)
    v2 = rows[("VH0002", "offroad")]
    assert v2["mean_jerk"] is None and v2["std_jerk"] is None and v2["total_seconds"] == 1
    assert rows[("VH0003", "highway")]["mean_jerk"] == pytest.approx(1.0)
    assert rows[("VH0003", "highway")]["std_jerk"] is None
    assert rows[("VH0003", "urban")]["mean_jerk"] is None
    assert rows[("VH0003", "urban")]["total_seconds"] == 2
    v4 = rows[("VH0004", "urban")]
    assert v4["hard_brake_events"] is None and v4["hard_brake_rate"] is None and v4["total_seconds"] == 1


def test_flags_strict_null_and_nan(spark):
    df = spark.createDataFrame(
        [(3.0, 2.5, 2.0, 100.0), (None, None, None, None), (float("nan"), float("nan"), float("nan"), float("nan"))],
        "braking_force double, acceleration double, vibration_g double, speed_kmh double",
    )
    out = fe.with_flags_and_bands(df).collect()
    assert [(r.hard_brake, r.harsh_accel, r.high_vibration, r.fast, r.idle) for r in out] == [
        (0, 0, 0, 0, 0),
        (None, None, None, 0, 0),
        (1, 1, 1, 1, 0),
    ]


@pytest.mark.parametrize("bucket_seconds", [1, 60, 86400 * 400])
def test_jerk_independent_of_bucket_width(spark, odd_dir, bucket_seconds):
    t = read_telemetry(spark, odd_dir)
    a = fe.with_jerk(t, bucket_seconds=bucket_seconds)
    oracle.check(a, odd_dir, fe.JERK_SQL, label=f"jerk bucket {bucket_seconds}")


def test_fused_plan_equals_join_plan(spark, odd_dir):
    t = read_telemetry(spark, odd_dir)
    a = oracle.rows_of_spark(fe.vehicle_features(t))
    b = oracle.rows_of_spark(fe.vehicle_features_by_join(t))
    oracle.assert_same_rows(a, b, label="fused vs join")


def test_feature_plan_has_no_python_and_prunes_columns(spark, small_dir):
    plan = fe.event_features(read_telemetry(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "acceleration" in plan and "fuel_rate_lph" not in plan.split("ReadSchema")[-1]


def test_jerk_nan_propagates(spark):
    df = spark.createDataFrame(
        [("2026-01-01 00:00:00", "A", 1.0), ("2026-01-01 00:00:01", "A", float("nan")), ("2026-01-01 00:00:02", "A", 2.0)],
        "ts string, vehicle_id string, acceleration double",
    ).select(F.to_timestamp_ntz("ts").alias("timestamp"), "vehicle_id", "acceleration")
    for c in fe.SAMPLE_ORDER:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("double" if c != "archetype" and c not in ("road_surface", "driving_style") else "string"))
    jerks = [r.jerk for r in fe.with_jerk(df).orderBy("timestamp").collect()]
    assert jerks[0] is None and math.isnan(jerks[1]) and math.isnan(jerks[2])


def test_feature_table_plan_shape(spark, small_dir):
    """Raw rows cross the network once; the bucket carry reads three columns."""
    df = fe.vehicle_features(read_telemetry(spark, small_dir))
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert len(scans) == 2
    narrow = [s for s in scans if "fuel_rate_lph" not in s]
    assert len(narrow) == 1 and all(c in narrow[0] for c in ("timestamp", "vehicle_id", "acceleration"))
    big = [line for line in plan.splitlines() if "Exchange hashpartitioning(vehicle_id" in line and "_bucket" in line]
    # One exchange of full rows (vehicle, bucket) and one of the tiny carry aggregate.
    assert len(big) == 2


def test_daily_activity_is_stored_by_date(spark, tiny_dir):
    import os

    from roadlens.plans import features as plans

    out = plans.daily_vehicle_activity(spark, tiny_dir)
    oracle.check(out, tiny_dir, fe.DAILY_VEHICLE_ACTIVITY_SQL, label="daily stored")
    dates = {os.path.basename(os.path.dirname(file)) for file in out.inputFiles()}
    assert all(d.startswith("date=") for d in dates) and len(dates) == out.select("date").distinct().count()


def test_results_over_two_folders_stay_apart(spark, tiny_dir, odd_dir):
    from roadlens.plans import ingest, reports

    for work in (reports.surface_style_summary, ingest.create_tables):
        first = work(spark, tiny_dir)
        rows = first.count()
        work(spark, odd_dir)
        assert first.count() == rows
