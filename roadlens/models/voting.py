"""Votes of a fitted forest over interval numbers, for whole batches of rows at a time.

Spark walks every tree for one row after the other and looks each interval up in a set.  Here
all rows of a batch take a step together, and a table gives the next node for each interval.
Votes are summed in Spark's order, so the predictions are the same.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


@dataclass
class VotingForest:
    """``trees`` holds for each tree, by node: its input, the next node for each interval, and its class shares."""

    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    intervals: int
    depth: int

    @classmethod
    def read(cls, spark: SparkSession, path: str, intervals: int) -> VotingForest:
        """The forest that Spark saved at ``path``, over inputs numbered below ``intervals``."""
        # Model state, bounded by the number and depth of the trees.
        saved = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").toArrow()
        nodes = saved.sort_by([("treeID", "ascending"), ("id", "ascending")]).combine_chunks()
        node, left, right = (nodes[c].to_numpy() for c in ("id", "leftChild", "rightChild"))
        split = pa.concat_arrays(nodes["split"].chunks)

        # To Spark intervals are categories, and a split names those that go left.  A leaf is followed by itself.
        following = np.repeat(np.where(left < 0, node, right)[:, None], intervals, axis=1).astype(np.intp)
        goes_left = split.field("leftCategoriesOrThreshold")
        owner = pc.list_parent_indices(goes_left).to_numpy()
        following[owner, pc.list_flatten(goes_left).to_numpy().astype(np.intp)] = left[owner]

        counts = pc.list_flatten(nodes["impurityStats"]).to_numpy().reshape(len(node), -1)
        total = counts.cumsum(axis=1)[:, -1:]
        shares = np.divide(counts, total, out=np.zeros_like(counts), where=total != 0)
        inputs = np.maximum(split.field("featureIndex").to_numpy(), 0).astype(np.intp)

        starts = np.flatnonzero(node == 0)
        first, here, depth = np.repeat(starts, np.diff([*starts, len(node)])), starts, 0
        while len(here := here[left[here] >= 0]):
            here, depth = np.concatenate([first[here] + left[here], first[here] + right[here]]), depth + 1
        bounds = zip(starts, [*starts[1:], len(node)])
        return cls([(inputs[a:b], following[a:b].ravel(), shares[a:b]) for a, b in bounds], intervals, depth)

    def classes(self, places: list[np.ndarray]) -> np.ndarray:
        """The class with most votes for each row; ``places`` holds the interval numbers by input."""
        rows = len(places[0])
        flat, row = np.concatenate(places).astype(np.intp), np.arange(rows)
        votes = np.zeros((rows, self.trees[0][2].shape[1]))
        for inputs, following, shares in self.trees:
            start, node = inputs * rows, np.zeros(rows, np.intp)
            for _ in range(self.depth):
                node = following.take(node * self.intervals + flat.take(start.take(node) + row))
            votes += shares.take(node, axis=0)
        return votes.argmax(axis=1)

    def column(self, inputs: list[str]) -> Column:
        """The predicted class id of each row."""

        @F.arrow_udf("int")
        def predicted(*columns: pa.Array) -> pa.Array:
            return pa.array(self.classes([c.to_numpy(zero_copy_only=False) for c in columns]), pa.int32())

        return predicted(*inputs)
