"""Null- and NaN-aware numeric helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def zero_if_missing(c: Column | str) -> Column:
    """The value as a double, with NULL and NaN replaced by 0 (model inputs)."""
    col = F.col(c) if isinstance(c, str) else c
    col = col.cast("double")
    return F.when(col.isNull() | F.isnan(col), F.lit(0.0)).otherwise(col)


def clamp_or_null(x: Column, low: float, high: float) -> Column:
    """Clamp ``x`` to [low, high]; NULL or NaN give NULL.

    ``least(greatest(x, low), high)`` would turn NULL into ``low`` and NaN into
    ``high``, because Spark's greatest/least skip NULLs and order NaN last.
    """
    return F.when(x.isNull() | F.isnan(x), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(x, F.lit(float(low))), F.lit(float(high)))
    )


def at_least_one(n: Column) -> Column:
    """max(n, 1) that keeps NULL as NULL."""
    return F.when(n.isNull(), F.lit(None)).otherwise(F.greatest(n, F.lit(1)))
