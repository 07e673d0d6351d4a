from datetime import datetime, timedelta

import pytest

from roadlens.operators import trips
from roadlens.sources.telemetry import read_telemetry

from . import oracle

CASES = [
    ("trip_segments", trips.trip_segments, trips.TRIP_SEGMENTS_SQL),
    ("vehicle_day_wear", trips.vehicle_day_wear, trips.VEHICLE_DAY_WEAR_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, name, build, sql):
    d = request.getfixturevalue(which)
    oracle.check(build(read_telemetry(spark, d)), d, sql, label=name)


def test_trips_end_after_long_pauses_only(spark):
    begin = datetime(2026, 1, 1, 9, 59, 0)
    # Exactly five minutes go on, over a full hour too; one second more starts a new trip.
    seconds = [0, 300, 300, 601, 602]
    rows = [("A", begin + timedelta(seconds=s), v) for s, v in zip(seconds, [36.0, None, 72.0, 36.0, 36.0], strict=True)]
    df = spark.createDataFrame([*rows, (None, begin, 1.0), ("A", None, 1.0)], "vehicle_id string, timestamp timestamp_ntz, speed_kmh double")
    found = trips.trip_segments(df).orderBy("trip_start").collect()
    assert [(r.trip_start, r.trip_end, r.samples) for r in found] == [
        (begin, begin + timedelta(seconds=300), 2),
        (begin + timedelta(seconds=601), begin + timedelta(seconds=602), 2),
    ]
    assert [r.distance_km for r in found] == pytest.approx([0.03, 0.02])
