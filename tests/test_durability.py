import math

import pytest
from pyspark.sql import functions as F

from roadlens.operators import durability as du
from roadlens.operators import features as fe
from roadlens.sources.telemetry import read_telemetry

from . import oracle
from .helpers import edge_frame

CASES = [
    ("suspension_wear", du.suspension_wear_table, du.SUSPENSION_WEAR_SQL),
    ("brake_wear", du.brake_wear_table, du.BRAKE_WEAR_SQL),
    ("engine_stress", du.engine_stress_table, du.ENGINE_STRESS_SQL),
    ("wear_rank_by_archetype", du.wear_rank_by_archetype, du.WEAR_RANK_BY_ARCHETYPE_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, name, build, sql):
    d = request.getfixturevalue(which)
    oracle.check(build(fe.vehicle_features(read_telemetry(spark, d))), d, sql, label=name)


def test_edge_indices(spark):
    w = du.with_wear(fe.vehicle_features(edge_frame(spark)))
    got = {(r.vehicle_id, r.road_surface): (r.suspension_wear_idx, r.brake_wear_idx, r.engine_stress_idx) for r in w.collect()}
    assert got[("VH0001", "highway")] == pytest.approx((4.625, 5.0, 4.275))
    assert got[("VH0002", "offroad")] == (10.0, 10.0, 10.0)
    assert got[("VH0003", "highway")] == pytest.approx((1.25, 0.0, 9.0))
    assert got[("VH0003", "urban")] == pytest.approx((1.0, 0.0, 2.25))
    assert got[("VH0004", "urban")] == (None, None, None)


def test_clamp_keeps_null_and_nan_missing(spark):
    df = spark.createDataFrame(
        [(float("nan"), 0.1, 1, 10), (None, 0.1, 1, 10), (-5.0, 0.0, 0, 10), (100.0, 0.0, 0, 0)],
        "mean_vibration double, high_vib_rate double, secs_over_100 long, total_seconds long",
    )
    got = [r[0] for r in df.select(du.suspension_wear()).collect()]
    assert got == [None, None, 0.0, 10.0]


def _labelled(t):
    # Made-up labeller for the test: simple rules in place of model output.
    surface = F.when(F.col("vibration_g") > 1, "offroad").when(F.col("speed_kmh") > 80, "highway").otherwise("urban")
    style = F.when(F.abs("acceleration") > 1.5, "aggressive").otherwise("eco")
    return t.withColumns({"predicted_surface": surface, "predicted_style": style})


def _brute_force_targets(rows, arche_rows) -> dict:
    """Per-vehicle targets computed with plain Python (NULL is None, NaN stays NaN)."""
    by_vehicle = {}
    for r in rows:
        if r["vehicle_id"] is not None:
            by_vehicle.setdefault(r["vehicle_id"], []).append(r)
    votes_by_vehicle = {}
    for r in arche_rows:
        votes_by_vehicle.setdefault(r["vehicle_id"], []).append(r["predicted_archetype"])

    def vote(values):
        counts = {}
        for v in values:
            counts[v] = counts.get(v, 0) + 1
        best = max(counts.values())
        return sorted(k for k, c in counts.items() if c == best)[0]

    def clamp(x):
        if x is None or math.isnan(x):
            return None
        return min(max(x, 0.0), 10.0)

    out = {}
    for vid, g in by_vehicle.items():
        n = len(g)

        def mean(c):
            vals = [r[c] for r in g if r[c] is not None]
            return None if not vals else sum(float(v) for v in vals) / len(vals)

        def rate(c, cut):
            vals = [r[c] for r in g if r[c] is not None]
            return None if not vals else sum(1 for v in vals if math.isnan(v) or v > cut) / n

        fast = sum(1 for r in g if r["speed_kmh"] is not None and (math.isnan(r["speed_kmh"]) or r["speed_kmh"] > 100))
        mv, hv, mb, hb = mean("vibration_g"), rate("vibration_g", 2.0), mean("braking_force"), rate("braking_force", 3.0)
        susp = None if mv is None or hv is None else clamp(2 * mv + 5 * hv + 1.5 * fast / n)
        brake = None if mb is None or hb is None else clamp(1.5 * mb + 8 * hb)
        rpm, thr = mean("engine_rpm"), mean("throttle_pct")
        eng = None if rpm is None or thr is None else clamp(rpm / 1000 + thr / 20)
        top = vote(votes_by_vehicle[vid]) if vid in votes_by_vehicle else None
        out[vid] = (
            top,
            vote([r["predicted_surface"] for r in g]),
            vote([r["predicted_style"] for r in g]),
            susp,
            brake,
            eng,
        )
    return out


def test_durability_targets_brute_force(spark, odd_dir):
    t = _labelled(read_telemetry(spark, odd_dir))
    arche = fe.vehicle_features(t).select(
        "vehicle_id", F.when(F.col("max_speed") > 120, "highway_cruiser").otherwise("city_commuter").alias("predicted_archetype")
    )
    got = {r[0]: tuple(r[1:]) for r in du.durability_targets(t, arche).collect()}
    want = _brute_force_targets(t.collect(), arche.collect())
    assert got.keys() == want.keys()
    for k in want:
        g, w = got[k], want[k]
        assert g[:3] == w[:3], k
        for a, b in zip(g[3:], w[3:]):
            assert (a is None and b is None) or a == pytest.approx(b, rel=1e-9), k


def test_top_suspension_wear_orders_and_limits(spark, odd_dir):
    t = _labelled(read_telemetry(spark, odd_dir))
    arche = t.select("vehicle_id", F.lit("mixed_use").alias("predicted_archetype")).distinct()
    targets = du.durability_targets(t, arche)
    top = du.top_suspension_wear(targets).collect()
    ranked = sorted(
        (r for r in targets.collect()),
        key=lambda r: (r.suspension_wear_idx is None, -(r.suspension_wear_idx or 0), r.vehicle_id),
    )[:10]
    assert [r.position for r in top] == list(range(1, 11))
    assert [r.vehicle_id for r in top] == [r.vehicle_id for r in ranked]


def test_wear_by_archetype_half_even(spark):
    df = spark.createDataFrame(
        [("a", 0.0005, 1.0), ("a", 0.0005, None), ("b", None, None)],
        "predicted_archetype string, suspension_wear_idx double, brake_wear_idx double",
    )
    got = {r[0]: (r[1], r[2]) for r in du.wear_by_archetype(df).collect()}
    assert got == {"a": (0.0, 1.0), "b": (None, None)}


def test_approx_wear_percentiles_rank_error(spark, odd_dir):
    feats = fe.vehicle_features(read_telemetry(spark, odd_dir))
    out = {r["archetype"]: r for r in du.approx_wear_percentiles(feats).collect()}
    vals = {}
    for r in du.suspension_wear_table(feats).collect():
        v = r["suspension_wear_idx"]
        if v is not None and not math.isnan(v):
            vals.setdefault(r["archetype"], []).append(v)
    assert out.keys() == vals.keys()
    for k, vs in vals.items():
        vs.sort()
        n = len(vs)
        assert out[k]["rows"] == n
        for q, c in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i + 1 for i, v in enumerate(vs) if v == out[k][c]]
            assert min(abs(r - math.ceil(q * n)) for r in ranks) <= 0.01 * n + 1e-9
