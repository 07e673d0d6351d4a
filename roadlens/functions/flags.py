"""Per-sample predicates: event flags and speed bands.

All comparisons are strict.  Spark orders NaN above every number, so a NaN signal
fires every ``>`` test; that is the intended behaviour, not an accident.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadlens.settings import DEFAULT_THRESHOLDS, Thresholds


def hard_brake(th: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """1 if braking_force > cut-off, else 0; NULL signal gives NULL."""
    return (F.col("braking_force") > F.lit(th.hard_brake)).cast("int")


def harsh_accel(th: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """1 if acceleration > cut-off, else 0; NULL signal gives NULL."""
    return (F.col("acceleration") > F.lit(th.harsh_accel)).cast("int")


def high_vibration(th: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """1 if vibration_g > cut-off, else 0; NULL signal gives NULL."""
    return (F.col("vibration_g") > F.lit(th.high_vibration)).cast("int")


def fast(th: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """1 if speed_kmh > high-speed cut-off, else 0; NULL speed gives 0."""
    return F.when(F.col("speed_kmh") > F.lit(th.high_speed), 1).otherwise(0)


def idle(th: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """1 if speed_kmh < idle cut-off, else 0; NULL speed gives 0."""
    return F.when(F.col("speed_kmh") < F.lit(th.idle_speed), 1).otherwise(0)


def event_flag_columns(th: Thresholds = DEFAULT_THRESHOLDS) -> dict[str, Column]:
    """The three event flags by output name."""
    return {"hard_brake": hard_brake(th), "harsh_accel": harsh_accel(th), "high_vibration": high_vibration(th)}


def speed_band_columns(th: Thresholds = DEFAULT_THRESHOLDS) -> dict[str, Column]:
    """The two speed bands by output name."""
    return {"fast": fast(th), "idle": idle(th)}
