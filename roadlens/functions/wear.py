"""Durability indices computed from per-vehicle feature measures.

Each index is a weighted sum clamped to [0, 10].  A NULL or NaN input makes the index
NULL rather than a clamp bound.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadlens.functions.numeric import at_least_one, clamp_or_null
from roadlens.settings import DEFAULT_WEAR, WearWeights


def suspension_wear(
    mean_vibration: Column | None = None,
    high_vib_rate: Column | None = None,
    secs_over_100: Column | None = None,
    total_seconds: Column | None = None,
    w: WearWeights = DEFAULT_WEAR,
) -> Column:
    """2*mean_vibration + 5*high_vib_rate + 1.5*secs_over_100/max(total_seconds, 1), clamped."""
    mv = F.col("mean_vibration") if mean_vibration is None else mean_vibration
    hv = F.col("high_vib_rate") if high_vib_rate is None else high_vib_rate
    fast = F.col("secs_over_100") if secs_over_100 is None else secs_over_100
    n = F.col("total_seconds") if total_seconds is None else total_seconds
    raw = (
        mv * F.lit(w.susp_vibration)
        + hv * F.lit(w.susp_high_vib_rate)
        + (fast.cast("double") / at_least_one(n).cast("double")) * F.lit(w.susp_fast_share)
    )
    return clamp_or_null(raw, w.low, w.high)


def brake_wear(
    mean_brake: Column | None = None,
    hard_brake_rate: Column | None = None,
    w: WearWeights = DEFAULT_WEAR,
) -> Column:
    """1.5*mean_brake + 8*hard_brake_rate, clamped."""
    mb = F.col("mean_brake") if mean_brake is None else mean_brake
    hb = F.col("hard_brake_rate") if hard_brake_rate is None else hard_brake_rate
    return clamp_or_null(mb * F.lit(w.brake_mean) + hb * F.lit(w.brake_hard_rate), w.low, w.high)


def engine_stress(
    mean_rpm: Column | None = None,
    mean_throttle: Column | None = None,
    w: WearWeights = DEFAULT_WEAR,
) -> Column:
    """mean_rpm/1000 + mean_throttle/20, clamped."""
    rpm = F.col("mean_rpm") if mean_rpm is None else mean_rpm
    thr = F.col("mean_throttle") if mean_throttle is None else mean_throttle
    raw = rpm / F.lit(w.engine_rpm_divisor) + thr / F.lit(w.engine_throttle_divisor)
    return clamp_or_null(raw, w.low, w.high)


def wear_columns(w: WearWeights = DEFAULT_WEAR) -> dict[str, Column]:
    """The three indices by output name, over a vehicle_features-shaped frame."""
    return {
        "suspension_wear_idx": suspension_wear(w=w),
        "brake_wear_idx": brake_wear(w=w),
        "engine_stress_idx": engine_stress(w=w),
    }
