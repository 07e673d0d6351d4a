import math

import pytest

from roadlens.models.boosting import BoostedTrees, fit_trees, quantile_cuts
from roadlens.settings import BoostingSettings


def _rows(spark, classes, each=5):
    return spark.createDataFrame([(float(k), 0.0, float(k)) for k in range(classes) for _ in range(each)], "x double, z double, y double")


def test_one_round_worked_example(spark, scratch_dir):
    # Three equal classes apart in x: residuals 2/3 and -1/3, curvature 2/9, so leaves of 2 and -1 before the step.
    trees = fit_trees(_rows(spark, 3), ["x", "z"], "y", 3, BoostingSettings(rounds=1))
    own, other = math.exp(0.2), math.exp(-0.1)
    trees.save(spark, f"{scratch_dir}/trees")
    for model in (trees, BoostedTrees.load(spark, f"{scratch_dir}/trees")):
        for row in _rows(spark, 3).select("y", model.column(["x", "z"]).alias("p")).collect():
            want = [(own if k == row.y else other) / (own + 2 * other) for k in range(3)]
            assert row.p == pytest.approx(want, abs=1e-6)


def test_more_classes_take_no_more_jobs(spark):
    def jobs(classes):
        data = _rows(spark, classes)
        data.count()
        before = max(spark.sparkContext.statusTracker().getJobIdsForGroup(None))
        fit_trees(data, ["x", "z"], "y", classes, BoostingSettings(rounds=2))
        return max(spark.sparkContext.statusTracker().getJobIdsForGroup(None)) - before

    assert jobs(12) == jobs(2)


def test_frequent_value_has_an_interval_of_its_own(spark):
    rows = spark.range(200).selectExpr("double(greatest(id - 100, 0)) as x")  # 101 zeros, then 1 to 99
    (cuts,) = quantile_cuts(rows, ["x"], 8, single_values=True)
    assert cuts[0] == 0 and 0 < cuts[1] < 1 and len(cuts) < 8
