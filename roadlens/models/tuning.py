"""Compare forests of several sizes on vehicles they have not seen, and keep the best."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import product

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.models.classifiers import Fitted, fit_archetype, forest_estimator, indexed_matrix, label_classes
from roadlens.schema import ARCHETYPE_INPUTS
from roadlens.settings import ForestSettings, SplitSettings

#: Forests fitted at the same time.
PARALLEL_FITS = 6


def vehicle_fold(folds: int, seed: int):
    """The fold of a vehicle: all its rows share it, and vehicles without an id form one."""
    return F.pmod(F.xxhash64(F.lit(seed), "vehicle_id"), F.lit(folds)).cast("int")


def compare_archetype_forests(
    features: DataFrame,
    matrix_path: str,
    trees: Sequence[int] = (50, 100, 200),
    depths: Sequence[int] = (5, 10),
    folds: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Rows predicted and their accuracy for each setting; ``chosen`` marks the best.

    Every fold of vehicles is predicted by a forest fitted on the others.  The model inputs are
    written to ``matrix_path`` once, and all fits read them from there.
    """
    spark = features.sparkSession
    labelled = features.where("archetype is not null")
    classes = label_classes(labelled, "archetype")
    _, matrix = indexed_matrix(labelled.withColumn("fold", vehicle_fold(folds, seed)), "archetype", ARCHETYPE_INPUTS, classes, keep=["fold"])
    matrix.write.mode("overwrite").parquet(matrix_path)
    matrix = spark.read.parquet(matrix_path)
    sizes = {row["fold"]: row["count"] for row in matrix.groupBy("fold").count().collect()}  # one row for each fold

    def correct(trial: tuple[int, int, int]) -> int:
        n_trees, depth, fold = trial
        if sizes[fold] == sum(sizes.values()):
            return 0  # no other vehicles to learn from
        forest = forest_estimator(ForestSettings(num_trees=n_trees, max_depth=depth, seed=seed))
        model = PipelineModel([forest.fit(matrix.where(F.col("fold") != fold))])
        scored = model.transform(matrix.where(F.col("fold") == fold))
        return scored.where(F.col(forest.getPredictionCol()) == F.col(forest.getLabelCol())).count()

    trials = list(product(trees, depths, sizes))
    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        hits = dict(zip(trials, pool.map(correct, trials), strict=True))
    total = sum(sizes.values())
    right = {(t, d): sum(hits[t, d, fold] for fold in sizes) for t, d in product(trees, depths)}
    best = min(right, key=lambda setting: (-right[setting], *setting))
    rows = [(t, d, total, n / total if total else None, (t, d) == best) for (t, d), n in right.items()]
    return spark.createDataFrame(rows, "trees int, max_depth int, evaluated_rows long, accuracy double, chosen boolean")


def fit_chosen(features: DataFrame, comparison: DataFrame, seed: int = 42) -> Fitted:
    """The chosen forest, fitted on all labelled rows."""
    best = comparison.where("chosen").first()
    forest = ForestSettings(num_trees=best["trees"], max_depth=best["max_depth"], seed=seed)
    return fit_archetype(features, forest, SplitSettings(holdout_fraction=0.0))

