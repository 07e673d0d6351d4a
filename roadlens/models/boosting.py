"""Multiclass gradient boosting: in every round one small tree per class, grown together.

Inputs are cut into at most ``max_bins`` intervals, and training rows that agree in all
intervals and in the class become one weighted row, which loses nothing a tree could use.
Each level of a round's trees then takes one pass: tasks sum residuals by class, node and
interval, and only these sums reach Spark's driver, which picks the splits.  The cost of a
fit therefore grows with the rows, not with the number of jobs for each class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.settings import BoostingSettings

_TREES_SCHEMA = "round int, class_id int, start double, inputs array<int>, thresholds array<double>, leaves array<double>"


def _leaf_index(codes: np.ndarray, inputs: np.ndarray, cuts: np.ndarray, levels: int, node: int = 0) -> np.ndarray:
    """Which of the ``2 ** levels`` nodes below ``node`` each row reaches; right where its code is above the cut."""
    if levels == 0:
        return np.zeros(codes.shape[1], np.uint8)
    right = codes[inputs[node]] > int(cuts[node])
    if levels == 1:
        return right.view(np.uint8)
    low, high = (_leaf_index(codes, inputs, cuts, levels - 1, child) for child in (2 * node + 1, 2 * node + 2))
    # Picks by bits, several times faster than np.where.
    return low ^ ((low ^ (high | (1 << (levels - 1)))) & -right.view(np.uint8))


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=0))
    return e / e.sum(axis=0)


@dataclass
class BoostedTrees:
    """Fitted trees by round and class: nodes in heap order, a NaN threshold for a node without a split."""

    start: np.ndarray  # (class)
    inputs: np.ndarray  # (round, class, node)
    thresholds: np.ndarray  # (round, class, node); a row goes right from its threshold on
    leaves: np.ndarray  # (round, class, leaf)
    _used: list[np.ndarray] = field(init=False)
    _cuts: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self._used, self._cuts = [], np.zeros(self.inputs.shape, np.int64)
        for i in range(int(self.inputs.max(initial=0)) + 1):
            mine = self.inputs == i
            used = np.unique(self.thresholds[mine & ~np.isnan(self.thresholds)])
            self._cuts[mine] = np.searchsorted(used, self.thresholds[mine])  # NaN comes after all
            self._used.append(used)

    def probabilities(self, values: list[np.ndarray]) -> np.ndarray:
        """Class probabilities, one row per class, of samples given as one array per input."""
        kind = np.min_scalar_type(max(len(used) for used in self._used))
        codes = np.stack([np.searchsorted(used, v, side="right").astype(kind) for used, v in zip(self._used, values)])
        levels = self.leaves.shape[2].bit_length() - 1
        scores = np.repeat(self.start[:, None], codes.shape[1], axis=1)
        for inputs, cuts, leaves in zip(self.inputs, self._cuts, self.leaves):
            for k in range(len(scores)):
                scores[k] += leaves[k][_leaf_index(codes, inputs[k], cuts[k], levels)]
        return _softmax(scores)

    def column(self, inputs: list[str]) -> Column:
        """The class probabilities of each row as an array, by class id."""

        @F.arrow_udf("array<double>")
        def probabilities(*columns: pa.Array) -> pa.Array:
            p = self.probabilities([c.to_numpy(zero_copy_only=False) for c in columns])
            ends = pa.array(np.arange(p.shape[1] + 1) * len(p), pa.int32())
            return pa.ListArray.from_arrays(ends, pa.array(p.T.ravel()))

        return probabilities(*inputs)

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [
            (r, k, float(self.start[k]), self.inputs[r, k].tolist(), self.thresholds[r, k].tolist(), self.leaves[r, k].tolist())
            for r in range(len(self.inputs))
            for k in range(len(self.start))
        ]
        spark.createDataFrame(rows, _TREES_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedTrees:
        rows = spark.read.parquet(path).orderBy("round", "class_id").collect()  # one small row per tree
        classes = rows[-1]["class_id"] + 1
        parts = [np.array([r[c] for r in rows]).reshape(-1, classes, len(rows[0][c])) for c in ("inputs", "thresholds", "leaves")]
        return cls(np.array([r["start"] for r in rows[:classes]]), *parts)


def quantile_cuts(data: DataFrame, inputs: list[str], max_bins: int, single_values: bool = False) -> list[list[float]]:
    """Cuts that deal the rows into at most ``max_bins`` intervals of each input, about equal in size.

    With ``single_values`` a value that fills more than an interval by itself, such as 0 for
    brakes at rest, is cut off on both sides.
    """
    cuts = []
    for found in data.approxQuantile(inputs, [i / max_bins for i in range(1, max_bins)], 0.001):
        finite = [c for c in found if np.isfinite(c)]
        above = {float(np.nextafter(c, np.inf)) for c in finite if single_values and finite.count(c) > 1}
        cuts.append(sorted(above.union(finite)) or [0.0])
    return cuts


def interval_stage(inputs: list[str], outputs: list[str], cuts: list[list[float]]) -> Bucketizer:
    """Numbers the interval that each input falls in; a value equal to a cut is above it."""
    edges = [[-np.inf, *map(float, c), np.inf] for c in cuts]
    return Bucketizer(splitsArray=edges, inputCols=inputs, outputCols=outputs)


def _weighted_cells(data: DataFrame, inputs: list[str], label: str, cuts: list[list[float]]) -> RDD:
    """Training rows counted by interval and class, as blocks of (codes by input, class ids, counts)."""
    names = [f"_c{i}" for i in range(len(inputs))]
    binned = interval_stage(inputs, names, cuts).transform(data)
    kind = np.min_scalar_type(max(len(c) for c in cuts))
    keys = [*[F.col(c).cast("int").alias(c) for c in names], F.col(label).cast("int").alias("_y")]
    cells = binned.select(*keys).groupBy(*names, "_y").agg(F.count("*").cast("double").alias("_n"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                *codes, y, n = [c.to_numpy() for c in batch.columns]
                block = [np.stack(codes).astype(kind).tobytes(), y.tobytes(), n.tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([b], pa.binary()) for b in block], ["codes", "y", "n"])

    def unpack(row) -> tuple:
        y = np.frombuffer(row["y"], np.int32)
        return np.frombuffer(row["codes"], kind).reshape(-1, len(y)), y, np.frombuffer(row["n"])

    # Sums are taken in a fixed order, so that a fit can be repeated.
    return cells.sortWithinPartitions(*names, "_y").mapInArrow(pack, "codes binary, y binary, n binary").rdd.map(unpack)


def _sums(blocks: RDD, trees: tuple, level: int, levels: int, bins: int, turn: int, boosting: BoostingSettings) -> np.ndarray:
    """Counts, residuals and (on the last level) curvatures by class, node, input and interval."""

    def of_partition(part: int, rows: Iterator[tuple]) -> Iterator[np.ndarray]:
        total = None
        for i, (codes, y, n, scores) in enumerate(rows):
            if boosting.subsample < 1:
                n = np.random.default_rng([boosting.seed, turn, part, i]).binomial(n.astype(np.int64), boosting.subsample).astype(float)
            if total is None:
                pairs = [(c, min(c + 1, len(codes) - 1)) for c in range(0, len(codes), 2)]
                total = np.zeros((3 if level == levels - 1 else 2, len(scores), len(pairs), bins * bins << level))
            p = _softmax(scores)
            # Two inputs are counted at a time and told apart at the end.
            joint = [codes[a].astype(np.intp) * bins + codes[b] for a, b in pairs]
            for k in range(len(scores)):
                residual = n * ((y == k) - p[k])
                weights = [n, residual, n * p[k] * (1 - p[k])][: len(total)]
                node = _leaf_index(codes, trees[0][k], trees[1][k], level).astype(np.intp) * (bins * bins)
                for c, place in enumerate(joint):
                    at = place + node
                    for s, w in enumerate(weights):
                        total[s, k, c] += np.bincount(at, w, bins * bins << level)
        if total is not None:
            total = total.reshape(*total.shape[:3], 1 << level, bins, bins)
            single = np.stack([total.sum(axis=5), total.sum(axis=4)], axis=3)  # of the first and second input
            yield single.reshape(*total.shape[:2], -1, 1 << level, bins)[:, :, : len(codes)]

    return blocks.mapPartitionsWithIndex(of_partition).reduce(np.add).transpose(0, 1, 3, 2, 4)


def _best_splits(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each class and node: whether a split helps, its input and cut, and the sums on its left and right."""
    left = sums.cumsum(axis=4)[..., :-1]
    whole = sums[:, :, :, :1].sum(axis=4, keepdims=True)
    right = whole - left
    usable = (left[0] > 0) & (right[0] > 0)
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = left[0] * right[0] / whole[0] * (left[1] / left[0] - right[1] / right[0]) ** 2
    gain = np.where(usable, gain, 0.0).reshape(*sums.shape[1:3], -1)
    best = gain.argmax(axis=2)
    helps = np.take_along_axis(gain, best[..., None], 2)[..., 0] > 1e-12
    sides = []
    for side, otherwise in ((left, whole[:, :, :, 0, 0]), (right, np.zeros(sums.shape[:3]))):
        picked = np.take_along_axis(side.reshape(*sums.shape[:3], -1), best[None, ..., None], 3)[..., 0]
        sides.append(np.where(helps, picked, otherwise))
    cuts = np.where(helps, best % (sums.shape[4] - 1), sums.shape[4])
    return best // (sums.shape[4] - 1), cuts, sides[0], sides[1]


def fit_trees(data: DataFrame, inputs: list[str], label: str, classes: int, boosting: BoostingSettings) -> BoostedTrees:
    """Boost trees on ``data``: numeric inputs without NULL or NaN, and class ids from 0 in ``label``."""
    cuts = quantile_cuts(data, inputs, boosting.max_bins)
    bins, levels = max(len(c) for c in cuts) + 1, boosting.max_depth
    nodes = (1 << levels) - 1

    cells = _weighted_cells(data, inputs, label, cuts).persist(StorageLevel.MEMORY_AND_DISK)
    sizes = cells.map(lambda b: np.bincount(b[1], b[2], classes)).reduce(np.add)
    start = np.log(np.maximum(sizes, 1e-9) / sizes.sum())
    blocks = cells.map(lambda b: (*b, np.repeat(start[:, None].astype(np.float32), len(b[1]), axis=1)))
    held = [cells]
    fitted: list[tuple] = []
    try:
        for turn in range(boosting.rounds):
            blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
            held.append(blocks)
            chosen, at = np.zeros((classes, nodes), np.int64), np.full((classes, nodes), bins)
            for level in range(levels):
                sums = _sums(blocks, (chosen, at), level, levels, bins, turn, boosting)
                here = slice((1 << level) - 1, (2 << level) - 1)
                chosen[:, here], at[:, here], left, right = _best_splits(sums)
                if level == 0 and len(held) > 2:
                    held.pop(1).unpersist()  # the new scores are stored now
            ends = np.stack([left, right], axis=3).reshape(3, classes, -1)
            leaves = np.divide(ends[1], ends[2], out=np.zeros_like(ends[1]), where=ends[2] > 1e-150)
            leaves *= boosting.step_size * (classes - 1) / classes
            fitted.append((chosen, at, leaves))

            def scored(block: tuple, chosen=chosen, at=at, leaves=leaves.astype(np.float32)) -> tuple:
                codes, y, n, scores = block
                moved = [s + leaves[k][_leaf_index(codes, chosen[k], at[k], levels)] for k, s in enumerate(scores)]
                return codes, y, n, np.stack(moved)

            blocks = blocks.map(scored)
    finally:
        for rdd in held:
            rdd.unpersist()
    values = np.full((len(inputs), bins + 1), np.nan)
    for i, c in enumerate(cuts):
        values[i, : len(c)] = c
    chosen, at, leaves = (np.stack(part) for part in zip(*fitted))
    return BoostedTrees(start, chosen, values[chosen, at], leaves)
