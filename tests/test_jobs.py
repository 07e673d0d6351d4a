import os
from dataclasses import replace

import duckdb
import pytest
from roadlens.schema import VEHICLE_FEATURE_COLUMNS
from roadlens.settings import BoostingSettings, ForestSettings, RunSettings


FOREST = ForestSettings(num_trees=10, max_depth=5)
SMALL_MODELS = RunSettings(archetype=FOREST, surface=BoostingSettings(rounds=3), style=FOREST)


def test_settings_file():
    read = RunSettings.from_toml("[thresholds]\nhard_brake = 2.5\n[style]\nnum_trees = 7\nrows_per_label = 10")
    assert (read.thresholds.hard_brake, read.thresholds.high_speed, read.style.num_trees, read.style.rows_per_label) == (2.5, 100.0, 7, 10)
    assert read.archetype == ForestSettings() and RunSettings.from_toml("") == RunSettings()
    for wrong in ("[threshold]\nhard_brake = 2", "[thresholds]\nhard_brakes = 2"):
        with pytest.raises(ValueError, match="Unknown"):
            RunSettings.from_toml(wrong)
