"""Short codes for vectors: every part of a vector becomes the number of its nearest codebook entry.

Components are taken as integers, floor(256 * x), so codes, errors and codebooks are exact and
the same on every run.  Codebooks are refined by k-means: each pass over the vectors sums the
parts of every entry inside the tasks, and only those sums, as many as the codebooks have
components, are shuffled and reach Spark's driver.

The nearest entry is found by equal-average search.  Entries lie sorted by the sum of their
components.  From the place of a part's own sum the search moves outward both ways, and a side
ends once the squared gap of the sums over the number of components exceeds the best distance:
no entry farther out can be as near (Cauchy-Schwarz).

Defined results: a vector that is null, empty, or holds a null, NaN, infinite or larger than
LARGEST component is left out, as is one of another length than the first vector kept; null
ids come after all others; repeated rows each get their code; an empty table gives none.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Components beyond this, either way, could overflow the sums of squares.
LARGEST = 65_536.0


@dataclass
class Codebooks:
    """One array of entries (entry, component) for each part of a vector."""

    entries: list[np.ndarray]

    @property
    def cuts(self) -> list[int]:
        return [0, *np.cumsum([book.shape[1] for book in self.entries]).tolist()]

    @property
    def dimension(self) -> int:
        return self.cuts[-1]

    def sha256(self) -> str:
        """Digest of all components by part, entry and place, as comma-separated decimals."""
        return hashlib.sha256(",".join(str(x) for book in self.entries for x in book.ravel().tolist()).encode()).hexdigest()

    def assign(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry numbers and squared distances, both (vector, part)."""
        found = [nearest(vectors[:, a:b], book) for a, b, book in zip(self.cuts, self.cuts[1:], self.entries, strict=False)]
        return np.stack([index for index, _ in found], axis=1), np.stack([distance for _, distance in found], axis=1)


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part and its squared distance; ties go to the lower number."""
    order = np.argsort(entries.sum(axis=1), kind="stable")
    sums, width = entries.sum(axis=1)[order], max(1, parts.shape[1])
    own = parts.sum(axis=1)
    best = np.full(len(parts), np.iinfo(np.int64).max // width)
    index = np.full(len(parts), len(entries))
    place = np.searchsorted(sums, own)
    sides = [(place, 1, np.arange(len(parts))), (place - 1, -1, np.arange(len(parts)))]
    while sides:
        farther = []
        for at, step, rows in sides:
            inside = (at >= 0) & (at < len(entries))
            at, rows = at[inside], rows[inside]
            near = (sums[at] - own[rows]) ** 2 <= best[rows] * width
            at, rows = at[near], rows[near]
            entry = order[at]
            distance = ((parts[rows] - entries[entry]) ** 2).sum(axis=1)
            better = (distance < best[rows]) | ((distance == best[rows]) & (entry < index[rows]))
            best[rows[better]], index[rows[better]] = distance[better], entry[better]
            if len(rows):
                farther.append((at + step, step, rows))
        sides = farther
    return index, best


def _usable(vector: Column) -> Column:
    """Whether all components are there and small enough; NaN exceeds every number."""
    return (F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False)))


def _whole(column: pa.Array, dimension: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(256 * values).astype(np.int64).reshape(-1, dimension)


def _partial_sums(books: Codebooks, column: str):
    """Per task: how many parts each entry has, and their sums by component."""

    def run(batches):
        counts = [np.zeros(len(book), dtype=np.int64) for book in books.entries]
        sums = [np.zeros(book.shape, dtype=np.int64) for book in books.entries]
        for batch in batches:
            vectors = _whole(batch[column], books.dimension)
            index, _ = books.assign(vectors)
            for part, (a, b) in enumerate(zip(books.cuts, books.cuts[1:], strict=False)):
                counts[part] += np.bincount(index[:, part], minlength=len(counts[part]))
                np.add.at(sums[part], index[:, part], vectors[:, a:b])
        for part, (n, total) in enumerate(zip(counts, sums, strict=True)):
            entry, place = np.indices(total.shape).reshape(2, -1)
            rows = (np.full(total.size, part), entry, place, n[entry], total.ravel())
            yield pa.RecordBatch.from_arrays([pa.array(r, pa.int64()) for r in rows], ["part", "entry", "place", "n", "total"])

    return run


def fit_codebooks(
    vectors: DataFrame, id_column: str = "vec_id", column: str = "embedding", parts: int = 16, size: int = 64, rounds: int = 2
) -> Codebooks:
    """Codebooks that start from the ``size`` (256 at most) smallest ids and are refined ``rounds`` times."""
    kept = vectors.where(_usable(F.col(column))).select(F.col(id_column).alias("id"), F.col(column).cast("array<double>").alias("vector"))
    first = [row["vector"] for row in kept.orderBy(F.col("id").asc_nulls_last(), "vector").limit(min(size, 256)).collect()]
    first = [vector for vector in first if len(vector) == len(first[0])]
    dimension = len(first[0]) if first else 0
    start = np.floor(256 * np.array(first, dtype=np.float64)).astype(np.int64).reshape(len(first), dimension)
    cuts = [dimension * part // parts for part in range(parts + 1)]
    books = Codebooks([start[:, a:b].copy() for a, b in zip(cuts, cuts[1:], strict=False)])
    kept = kept.where(F.size("vector") == dimension).select("vector")
    for _ in range(rounds if first else 0):
        sums = kept.mapInArrow(_partial_sums(books, "vector"), "part long, entry long, place long, n long, total long")
        sums = sums.groupBy("part", "entry", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        refined = [book.copy() for book in books.entries]
        for row in sums.where("n > 0").collect():  # one row for each component of the codebooks
            refined[row["part"]][row["entry"], row["place"]] = row["total"] // row["n"]
        books = Codebooks(refined)
    return books


def with_codes(vectors: DataFrame, books: Codebooks, column: str = "embedding") -> DataFrame:
    """Usable vectors with ``code``, two hex digits for each part, and ``error``, in place of ``column``.

    ``error`` is the squared distance between the vector and what its code stands for.
    """
    kept = vectors.where(_usable(F.col(column)) & (F.size(column) == books.dimension)).drop("code", "error")
    others = [name for name in kept.columns if name != column]

    def run(batches):
        for batch in batches:
            index, distance = books.assign(_whole(batch[column], books.dimension))
            codes = [row.tobytes().hex() for row in index.astype(np.uint8)]
            made = [pa.array(codes, pa.string()), pa.array(distance.sum(axis=1), pa.int64())]
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in others), *made], [*others, "code", "error"])

    fields = [kept.schema[name] for name in others]
    schema = T.StructType([*fields, T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    return kept.mapInArrow(run, schema)


def with_group_total(rows: DataFrame, group: str, value: str, name: str, salt_by: str, salts: int = 64) -> DataFrame:
    """Add ``name``, the sum of ``value`` over rows of the same ``group``, nulls together.

    Sums are aggregated before they meet the rows, and every group is dealt over ``salts``
    tasks, so one group may hold any share of the rows.
    """
    totals = rows.groupBy(F.col(group).alias("_group")).agg(F.sum(value).alias(name))
    totals = totals.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    salted = rows.drop(name).withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(salts)).cast("int"))
    return salted.join(totals, F.col(group).eqNullSafe(F.col("_group")) & (salted["_salt"] == totals["_salt"])).select(
        *[c for c in rows.columns if c != name], name
    )
