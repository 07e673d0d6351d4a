"""Tunable cut-offs, wear weights and model settings.

Every default is the value the fleet analytics were specified with; callers pass their
own ``Thresholds`` (or other settings objects) to change them without touching code.
"""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, fields, replace


@dataclass(frozen=True)
class Thresholds:
    """Strict cut-offs for per-sample event flags and speed bands."""

    hard_brake: float = 3.0  # braking_force above this is a hard brake
    harsh_accel: float = 2.5  # acceleration above this is harsh
    high_vibration: float = 2.0  # vibration_g above this is high
    high_speed: float = 100.0  # speed_kmh above this counts to secs_over_100
    idle_speed: float = 5.0  # speed_kmh below this counts to secs_idle


DEFAULT_THRESHOLDS = Thresholds()


@dataclass(frozen=True)
class WearWeights:
    """Weights of the three durability indices, each clamped to [low, high]."""

    susp_vibration: float = 2.0
    susp_high_vib_rate: float = 5.0
    susp_fast_share: float = 1.5
    brake_mean: float = 1.5
    brake_hard_rate: float = 8.0
    engine_rpm_divisor: float = 1000.0
    engine_throttle_divisor: float = 20.0
    low: float = 0.0
    high: float = 10.0


DEFAULT_WEAR = WearWeights()


@dataclass(frozen=True)
class ForestSettings:
    """Random forest settings (tree count and seed as specified; depth and bins are Spark's)."""

    num_trees: int = 100
    seed: int = 42
    max_depth: int = 10
    max_bins: int = 32
    feature_subset: str = "sqrt"
    min_instances_per_node: int = 1
    # Training knobs that change speed, not the model: memory for node statistics per
    # pass (fewer passes over the data) and node ids kept with the cached rows.
    max_memory_mb: int = 1024
    cache_node_ids: bool = True
    # Most training rows of each label; None takes all.
    rows_per_label: int | None = None


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting settings for the multiclass surface model."""

    rounds: int = 80
    seed: int = 42
    max_depth: int = 3
    step_size: float = 0.1
    max_bins: int = 32
    subsample: float = 1.0
    # Without effect: the trees of all classes are grown together.  Kept for settings files that name them.
    parallelism: int = 8
    cache_node_ids: bool = False
    rows_per_label: int | None = None


@dataclass(frozen=True)
class RunSettings:
    """What one fleet run can change: cut-offs, wear weights and the three models."""

    thresholds: Thresholds = DEFAULT_THRESHOLDS
    wear: WearWeights = DEFAULT_WEAR
    archetype: ForestSettings = ForestSettings()
    surface: BoostingSettings = BoostingSettings()
    style: ForestSettings = ForestSettings()

    @classmethod
    def from_toml(cls, text: str) -> RunSettings:
        """Settings from a file with a table for each field; what it leaves out keeps its default.

        An unknown table or name is an error, so that a misspelt cut-off is noticed.
        """
        given, defaults = tomllib.loads(text), cls()
        known = {f.name for f in fields(cls)}
        if set(given) - known:
            raise ValueError(f"Unknown settings {sorted(set(given) - known)}; known are {sorted(known)}")
        changed = {}
        for name, values in given.items():
            part = getattr(defaults, name)
            names = {f.name for f in fields(part)}
            if set(values) - names:
                raise ValueError(f"Unknown settings {sorted(set(values) - names)} in [{name}]; known are {sorted(names)}")
            changed[name] = replace(part, **values)
        return replace(defaults, **changed)


@dataclass(frozen=True)
class SplitSettings:
    """Holdout split: share of keys held out and the seed of the hash that assigns them."""

    holdout_fraction: float = 0.2
    seed: int = 42


DEFAULT_SPLIT = SplitSettings()

# Time bucket (seconds) used to spread one vehicle's history over many tasks when a
# computation needs the vehicle's samples in time order.
DEFAULT_TIME_BUCKET_SECONDS = 3600
