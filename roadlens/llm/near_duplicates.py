"""Near-duplicate documents by bottom-k MinHash sketches.

A document's set is its distinct word shingles, hashed with one hash function.  The
smallest values of a set are its sketch.  Documents whose sketches retain the same run of
neighbouring values meet in an inverted list; the sketch of their union estimates how alike
they are, and only pairs that may pass are compared on their full sets.  Groups of linked
documents are found by distributed union-find.

A group of many near copies is not compared pair by pair.  Each document is first compared with
one partner; what that links is one group, and only documents still apart go on, with more
partners in every round, until no pair that may pass is left open.

Defined results: a null text and an empty text have an empty set and are linked with nothing;
a text with fewer words than a shingle is one shingle; documents with equal sets are linked.
A row without an id is its own group.  An id is expected to name one text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm import wordscan
from roadlens.llm.stages import connected, small_enough_to_broadcast, stored

#: Smallest values kept of each set, by their upper half, and how many make the inverted lists.
SKETCH, LISTED = 256, 32
#: Neighbouring values that two documents must share to meet in a list.  Sets of up to
#: TINY shingles also use shorter runs, which no allowed difference can break up.
RUN, TINY_RUN, TINY = 4, 2, 16
#: Partners that a document still apart is compared with in one round, and how many times more
#: in the next one.
PARTNERS = 64
#: Documents of an inverted list that one task compares with as many others.
BLOCK = 1000
#: A value held by this many documents of a block is common there.
COMMON = 24
#: How far an estimate may lie below the limit, in standard errors, before a pair is dropped.
MARGIN = 4.0
#: Documents with candidates are broadcast as a filter up to this many ids.
BROADCAST_IDS = 2_000_000


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text of a column, in order."""
    for part in wordscan.scan(column, wordscan.LOWERED):
        runs = wordscan.shingle_hashes(part.hash, size)
        for begin, end in zip(part.at[:-1], part.at[1:], strict=True):
            if end - begin >= size:
                yield np.unique(runs[begin : end - size + 1])
            elif end > begin:
                yield wordscan.shingle_hashes(part.hash[begin:end], end - begin)
            else:
                yield np.zeros(0, dtype=np.uint64)


def _list_keys(sketch: np.ndarray, n: int) -> np.ndarray:
    values = sketch[:LISTED]
    keys = [wordscan.shingle_hashes(values, RUN)] if n >= TINY // 2 else []
    if n <= TINY:
        keys.append(wordscan.shingle_hashes(values, min(TINY_RUN, max(1, n))) + np.uint64(1))
    return np.concatenate(keys)


def _sketches(size: int):
    def run(batches):
        for batch in batches:
            counts, sets, sketches, keys = [], [], [], []
            for values in shingle_sets(batch["text"], size):
                counts.append(len(values))
                sets.append(int(wordscan.mix(values + np.uint64(len(values))).sum().view(np.int64)))
                sketches.append((values[:SKETCH] >> np.uint64(32)).astype(np.uint32).view(np.int32))
                keys.append(_list_keys(values, len(values)).view(np.int64) if len(values) else [])
            yield pa.RecordBatch.from_pydict(
                {
                    "id": batch["id"],
                    "n": pa.array(counts, pa.int64()),
                    "content": pa.array(sets, pa.int64()),
                    "sketch": pa.array(sketches, pa.list_(pa.int32())),
                    "keys": pa.array(keys, pa.list_(pa.int64())),
                }
            )

    return run


def _overlap(a: np.ndarray, b: np.ndarray) -> int:
    both = np.concatenate([a, b])
    both.sort()
    return int((both[1:] == both[:-1]).sum())


def _may_link(a: np.ndarray, n_a: int, b: np.ndarray, n_b: int, percent: int) -> bool:
    """Whether two sketches allow a similarity of ``percent``; certain for sets that fit a sketch."""
    if 100 * min(n_a, n_b) < percent * max(n_a, n_b):
        return False
    if max(n_a, n_b) <= SKETCH:
        shared = _overlap(a, b)
        return 100 * shared >= percent * (n_a + n_b - shared)
    both = np.concatenate([a, b])
    both.sort()
    repeated = both[1:] == both[:-1]
    distinct = len(both) - int(repeated.sum())
    k = min(SKETCH, distinct)
    last = both[np.concatenate([[True], ~repeated])][k - 1]
    limit = percent / 100
    least = limit - MARGIN * (limit * (1 - limit) / k) ** 0.5
    return int((repeated & (both[1:] <= last)).sum()) >= least * k


def _pairs_allowed(percent: int):
    def run(batches):
        for batch in batches:
            n_a, n_b = batch["n_a"].to_numpy(), batch["n_b"].to_numpy()
            a, b = (_lists(batch[c]) for c in ("sketch_a", "sketch_b"))
            keep = [_may_link(a[i], n_a[i], b[i], n_b[i], percent) for i in range(len(n_a))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _lists(column: pa.Array) -> list[np.ndarray]:
    values, at = column.values.to_numpy(), column.offsets.to_numpy()
    return [values[at[i] : at[i + 1]].view(np.uint32) for i in range(len(at) - 1)]


def shared_counts(sketches: list[np.ndarray]) -> np.ndarray:
    """How many values each two sketches share."""
    owner = np.repeat(np.arange(len(sketches)), [len(s) for s in sketches])
    _, value, times = np.unique(np.concatenate(sketches), return_inverse=True, return_counts=True)
    m = len(sketches)
    shared = np.zeros((m, m), dtype=np.float32)
    # Common values are multiplied as a dense table of who holds what.
    common = times >= COMMON
    column = np.where(common, np.cumsum(common) - 1, -1)[value]
    for first in range(0, int(common.sum()), 1024):
        now = (column >= first) & (column < first + 1024)
        held = np.zeros((m, min(1024, int(common.sum()) - first)), dtype=np.float32)
        held[owner[now], column[now] - first] = 1
        shared += held @ held.T
    # Rare ones are paired one by one: holders of a value stand next to each other.
    rare = np.flatnonzero((times[value] > 1) & (column < 0))
    rare = rare[np.argsort(value[rare], kind="stable")]
    value, owner, pairs = value[rare], owner[rare], []
    for apart in range(1, COMMON):
        same = value[apart:] == value[:-apart]
        pairs.append(owner[:-apart][same] * m + owner[apart:][same])
        if not same.any():
            break
    found = np.bincount(np.concatenate([*pairs, np.zeros(0, np.int64)]), minlength=m * m).reshape(m, m)
    return shared + found + found.T


def _apart_but_alike(part, side, n, sketches, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of two documents of different components whose sketches allow a link."""
    shared = shared_counts(sketches)
    full = n <= SKETCH
    if full.all():
        seen = n[:, None] + n[None, :] - shared
    else:
        seen = _seen_by_both(sketches, full) - shared
    limit = percent / 100
    slack = np.where(full[:, None] & full[None, :], 1e-6, MARGIN * np.sqrt(limit * (1 - limit) / np.maximum(seen, 1)))
    ok = (shared >= (limit - slack) * seen) & (100 * np.minimum.outer(n, n) >= percent * np.maximum.outer(n, n))
    ok &= (part[:, None] != part[None, :]) & ((side[:, None] != side[None, :]) | (side[:, None] == 2))
    return np.nonzero(np.triu(ok, 1))


def _seen_by_both(sketches, full: np.ndarray) -> np.ndarray:
    """Values of either sketch up to where the shorter-reaching of the two ends, both counted."""
    reach = np.array([np.uint32(2**32 - 1) if f else s[-1] for s, f in zip(sketches, full, strict=True)])
    below = np.stack([np.searchsorted(s, reach, side="right") for s in sketches])  # values of i up to the reach of j
    low = np.where(reach[:, None] <= reach[None, :], below.T, below)
    own = np.broadcast_to(below.diagonal(), below.shape)
    return low + np.where(reach[:, None] <= reach[None, :], own.T, own)


def _compared_blocks(percent: int, width: int):
    """Pairs that may link between different components, inside each block of a list.

    Rows of a block follow each other, and a block is bounded by twice BLOCK documents.  Each
    document names up to ``width`` smaller ids; ``more`` tells whether it has others.
    """

    def of_block(rows: list[tuple]) -> list[tuple[int, int, bool]]:
        if len(rows) < 2:
            return []
        side, part, n, sketches, ids = zip(*rows, strict=True)
        i, j = _apart_but_alike(np.array(part), np.array(side), np.array(n), sketches, percent)
        ids = np.array(ids)
        low, high = np.minimum(ids[i], ids[j]), np.maximum(ids[i], ids[j])
        order = np.lexsort((low, high))
        low, high = low[order], high[order]
        first = np.searchsorted(high, high)
        named = np.arange(len(high)) - first < width
        more = np.searchsorted(high, high, side="right") - first > width
        return list(zip(low[named].tolist(), high[named].tolist(), more[named].tolist(), strict=True))

    def run(batches):
        held, now = [], None
        for batch in batches:
            keys = zip(batch["key"].to_pylist(), batch["block"].to_pylist(), strict=True)
            columns = (batch[c].to_pylist() for c in ("side", "component", "n"))
            found = []
            for key, row in zip(keys, zip(*columns, _lists(batch["sketch"]), batch["id"].to_pylist(), strict=True), strict=True):
                if key != now:
                    found += of_block(held)
                    held, now = [], key
                held.append(row)
            yield _pair_batch(sorted(set(found)))
        yield _pair_batch(of_block(held))

    return run


def _pair_batch(pairs: list[tuple[int, int, bool]]) -> pa.RecordBatch:
    a, b, more = zip(*pairs, strict=True) if pairs else ([], [], [])
    return pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "more": pa.array(more, pa.bool_())})


def _smallest_partners(pairs: DataFrame, width: int) -> DataFrame:
    """Up to ``width`` partners ``a`` of each document ``b``; ``more`` is kept or set if others remain."""
    order, all_of_b = Window.partitionBy("b").orderBy("a"), Window.partitionBy("b")
    pairs = pairs.withColumns({"_rank": F.row_number().over(order), "_all": F.count("*").over(all_of_b)})
    return pairs.where(F.col("_rank") <= width).select("a", "b", (F.col("more") | (F.col("_all") > width)).alias("more"))


def _open_pairs(listed: DataFrame, distinct: DataFrame, parts: DataFrame, percent: int, width: int) -> DataFrame:
    """Pairs that may link and whose documents are still in different components."""
    members = listed.join(parts, "id", "left").withColumn("component", F.coalesce("component", "id"))
    apart = members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    blocks = F.ceil(F.col("length") / BLOCK).cast("int")
    mine = F.pmod(F.xxhash64("id"), blocks).cast("int")
    # Every two blocks of a list meet once; side 2 marks a block that meets itself.
    members = members.join(apart, "key", "left_semi").select("key", "id", "component", mine.alias("mine"), blocks.alias("blocks"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "key",
        "id",
        "component",
        (F.least("mine", "other") * F.col("blocks") + F.greatest("mine", "other")).alias("block"),
        F.when(F.col("mine") == F.col("other"), 2).otherwise((F.col("mine") > F.col("other")).cast("int")).alias("side"),
    )
    members = members.join(distinct.select("id", "n", "sketch"), "id").repartition("key", "block").sortWithinPartitions("key", "block")
    pairs = members.mapInArrow(_compared_blocks(percent, width), "a long, b long, more boolean")
    return _smallest_partners(pairs.groupBy("a", "b").agg(F.bool_or("more").alias("more")), width)


def _confirmed(size: int, percent: int):
    def run(batches):
        for batch in batches:
            keep = []
            for a, b in zip(shingle_sets(batch["text_a"], size), shingle_sets(batch["text_b"], size), strict=True):
                shared = _overlap(a, b)
                keep.append(shared > 0 and 100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _confirm(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are alike enough."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    if small_enough_to_broadcast(ids, BROADCAST_IDS):
        ids = F.broadcast(ids)
    texts = stored(docs.join(ids, "id", "left_semi").dropDuplicates(["id"]), "compared-texts")
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return both.mapInArrow(_confirmed(size, percent), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group near-duplicate texts.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Two documents are
    linked when their shingle sets share at least ``percent`` of their union.  Returns one
    row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id of the
    group) and ``kept`` (true for that document).
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    schema = "id long, n long, content long, sketch array<int>, keys array<long>"
    sketches = stored(docs.mapInArrow(_sketches(shingle_words), schema), "sketches")
    # Equal sets are one document from here on, so exact copies cost nothing.
    content = sketches.where("n > 0 and id is not null").groupBy("content").agg(F.min("id").alias("first"))
    # An id that names several texts stands for one of them.  Sketches are wide and cross the network once.
    chosen = content.groupBy("first").agg(F.min("content").alias("content"))
    distinct = sketches.join(chosen, "content").where("id = first").dropDuplicates(["content"])
    distinct = stored(distinct.select("id", "n", "sketch", "keys"), "distinct-sets")

    listed = distinct.select("id", "n", F.explode(F.array_distinct("keys")).alias("key"))
    lists = listed.groupBy("key").agg(F.min(F.struct("id", "n")).alias("first"), F.count("*").alias("length")).where("length > 1")
    listed = stored(listed.join(lists, "key"), "lists")
    # Most groups gather around the first documents of their lists.  Sets of too different size cannot be linked.
    alike = 100 * F.least("n", "first.n") >= percent * F.greatest("n", "first.n")
    pairs = listed.where(alike).select(F.col("first.id").alias("a"), F.col("id").alias("b")).where("a < b").distinct()
    a, b = (distinct.select(F.col("id").alias(x), F.col("n").alias(f"n_{x}"), F.col("sketch").alias(f"sketch_{x}")) for x in "ab")
    near = pairs.join(a, "a").join(b, "b").mapInArrow(_pairs_allowed(percent), "a long, b long")
    tested = stored(_smallest_partners(near.withColumn("more", F.lit(True)), 1), "pairs")
    links = stored(_confirm(tested.select("a", "b"), docs, shingle_words, percent), "links")

    parts, width, more = stored(connected(links), "parts"), PARTNERS, True
    while more:
        still_open = stored(_open_pairs(listed, distinct, parts, percent, width), "pairs")
        more = not still_open.where("more").isEmpty()
        untested = still_open.select("a", "b").join(tested, ["a", "b"], "left_anti")
        found = stored(_confirm(untested, docs, shingle_words, percent), "links")
        if not found.isEmpty():
            links = links.union(found)
            parts = stored(connected(links), "parts")
        tested, width = tested.union(still_open), width * PARTNERS
    parts = parts.toDF("first", "component")

    groups = content.join(parts, "first", "left").select("content", F.coalesce("component", "first").alias("component"))
    return (
        sketches.join(groups, "content", "left")
        .withColumn("component", F.when(F.col("n") > 0, F.col("component")))
        .select(
            F.col("id").alias("doc_id"),
            F.col("n").alias("n_shingles"),
            F.coalesce("component", "id").alias("component_id"),
            (F.col("id").isNull() | (F.col("id") == F.coalesce("component", "id"))).alias("kept"),
        )
    )
