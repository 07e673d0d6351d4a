from datetime import datetime

import pytest

from roadlens.operators import quality
from roadlens.sources.telemetry import read_telemetry

from . import oracle
from .helpers import EDGE_CSV, rows_from_csv, telemetry_frame

CASES = [
    ("constraint_violations", quality.constraint_violations, quality.CONSTRAINT_VIOLATIONS_SQL),
    ("duplicate_key_report", quality.duplicate_key_report, quality.DUPLICATE_KEY_REPORT_SQL),
    ("label_change_report", quality.label_change_report, quality.LABEL_CHANGE_REPORT_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, name, build, sql):
    d = request.getfixturevalue(which)
    oracle.check(build(read_telemetry(spark, d)), d, sql, label=name)


def test_injected_violations(spark):
    rows = rows_from_csv(EDGE_CSV)
    t0 = datetime(2026, 3, 1, 9, 0, 0)
    extra = [
        rows[0][:5] + (1.0,) + rows[0][6:],  # same key as the first row, other values
        (t0, None, "mixed_use", "urban", "eco", 1.0, 0.0, 0.0, 0.1, 800, 1.0, 0.1),
        (t0, "VH00000001X", "mixed_use", "urban", "eco", 1.0, 0.0, 0.0, 0.1, 800, 1.0, 0.1),
    ]
    df = telemetry_frame(spark, rows + extra)
    got = {(r.table_name, r.rule): r.violations for r in quality.constraint_violations(df).collect()}
    assert got == {
        ("telemetry", "not_null_timestamp"): 0,
        ("telemetry", "not_null_vehicle_id"): 1,
        ("telemetry", "primary_key"): 1,
        ("telemetry", "length_vehicle_id"): 1,
        ("telemetry", "length_archetype"): 0,
        ("telemetry", "length_road_surface"): 0,
        ("telemetry", "length_driving_style"): 0,
        ("vehicle_features", "not_null_vehicle_id"): 1,
        # VH0003 has two surfaces, so two feature rows share its id.
        ("vehicle_features", "primary_key"): 1,
    }
    dup = quality.duplicate_key_report(df).collect()
    assert [(r.vehicle_id, r.rows, r.distinct_rows, r.conflicting) for r in dup] == [("VH0001", 2, 2, True)]
    changes = quality.label_change_report(df).collect()
    assert [(r.vehicle_id, r.label, r.distinct_values, r.label_values, r.null_rows) for r in changes] == [
        ("VH0003", "road_surface", 2, ["highway", "urban"], 0)
    ]
