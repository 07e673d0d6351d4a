"""Fuzzy duplicate lines by MinHash.

A line's set is its character shingles: LENGTH characters from every position of the line, or
the whole of a shorter line.
The smallest hashes of a set are its signature, neighbouring values of it are bands, and
lines that share a band are compared on their full sets.  Linked lines form groups by
distributed union-find, and the first line of each group, by document and place, stays.

Lines with the same text are one line until the end, so a line repeated in every document
costs no more than a rare one.  In a band of many different lines, each is first compared with
the two at its ends, which links most copies; then all lines of the band that are still in
different groups are compared with each other, in blocks, and each block names only the links
that join groups.  Splitting, joining and grouping are DataFrame work; shingles are hashed and
counted in numpy, a batch of lines at once.

Defined results: a null text has no lines; blank lines are always kept; lines with equal
shingles are linked; repeated rows are copies of each other; columns other than ``doc_id``
and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm import wordscan
from roadlens.llm.near_duplicates import shared_counts
from roadlens.llm.stages import connected, small_enough_to_broadcast, stored

#: Characters of a shingle, values of a signature, and the similarity that links two lines.
LENGTH, SIGNATURE, PERCENT = 9, 14, 80
#: Neighbouring values of a signature that make a band.  Sets of up to SMALL shingles also use
#: runs of two, which one shingle that differs cannot all break up.
RUN, SMALL = 3, 5
#: Bands of up to this many lines are compared in full at once, longer ones by their ends first.
SHORT_BAND = 6
#: Lines of a long band that one task compares with as many others, and shingles they may hold
#: on average together.
BLOCK, BLOCK_SHINGLES = 500, 500_000
#: Lines and bytes hashed in one go; a line's number takes the upper 16 bits of a sort key.
SLICE_LINES, SLICE_BYTES = 1 << 16, 200_000
BROADCAST_IDS = 2_000_000


def _distinct_shingles(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each line, smallest first, and where each line's begin."""
    chars = np.flatnonzero((data & 0xC0) != 0x80)
    first = np.searchsorted(chars, at)
    line = np.repeat(np.arange(len(at) - 1), np.diff(first))
    place, stop = np.arange(len(chars)), first[1:][line]
    begins = np.flatnonzero((place + LENGTH <= stop) | (place == first[:-1][line]))
    ends = np.append(chars, len(data))[np.minimum(begins + LENGTH, stop[begins])]
    hashes = wordscan.span_hashes(data, chars[begins], ends)
    keys = (line[begins].astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16))
    keys.sort()
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    lines = np.arange(len(at), dtype=np.uint64)
    return keys & np.uint64(2**48 - 1), np.searchsorted(keys >> np.uint64(48), lines)


def _shingles(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The sets of a column of lines, slice by slice: first row, hashes, and where each set begins."""
    data, at = wordscan.text_buffers(column)
    first = 0
    while first < len(at) - 1:
        last = int(np.searchsorted(at, at[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), first + SLICE_LINES, len(at) - 1)
        yield first, *_distinct_shingles(data[at[first] : at[last]], at[first : last + 1] - at[first])
        first = last


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """The sorted hashes of the distinct shingles of every line of a column."""
    return [hashes[a:b] for _, hashes, begin in _shingles(column) for a, b in zip(begin[:-1], begin[1:], strict=True)]


def _band_rows(batches):
    for batch in batches:
        for first, hashes, begin in _shingles(batch["line"]):
            n = np.diff(begin)
            left = np.minimum(n, SIGNATURE)[:, None] - np.arange(SIGNATURE)
            line, place = np.nonzero(left > 0)
            left, signatures = left[line, place], hashes[begin[line] + place]
            for run, largest in ((RUN, len(hashes)), (2, SMALL), (1, 1)):
                at = np.flatnonzero((left >= run) & (n[line] <= largest))
                bands = wordscan.shingle_hashes(signatures, run)[at] + np.uint64(run)
                ids = batch["line_id"].take(pa.array(line[at] + first))
                yield pa.RecordBatch.from_arrays([ids, pa.array(n[line[at]], pa.int32()), pa.array(bands.view(np.int64))], ["line_id", "n", "band"])


def _lines(docs: DataFrame) -> DataFrame:
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.where(F.trim("line") != "").withColumn("line_id", F.xxhash64("line"))


def _texts(lines: DataFrame, ids: DataFrame) -> DataFrame:
    """``line_id`` and ``line`` of the lines named in ``ids``, each once.

    Shingles take many times the room of their text, so they are made where lines meet.
    """
    if small_enough_to_broadcast(ids, BROADCAST_IDS):
        ids = F.broadcast(ids)
    return stored(lines.select("line_id", "line").join(ids, "line_id", "left_semi").dropDuplicates(["line_id"]), "compared-lines")


def _alike(shared, n_a, n_b, percent: int):
    """Whether sets of ``n_a`` and ``n_b`` shingles share at least ``percent`` of their union."""
    return (100 + percent) * shared >= percent * (n_a + n_b)


def _confirmed(percent: int):
    def run(batches):
        for batch in batches:
            keep = []
            for a, b in zip(shingle_sets(batch["line_a"]), shingle_sets(batch["line_b"]), strict=True):
                both = np.concatenate([a, b])
                both.sort()
                keep.append(bool(_alike(int((both[1:] == both[:-1]).sum()), len(a), len(b), percent)))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _joining(pairs: np.ndarray) -> list[int]:
    """Places of the pairs of groups that join what the pairs before them left apart."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    joining = []
    for i, (a, b) in enumerate(pairs.tolist()):
        a, b = root(a), root(b)
        if a != b:
            parent[a] = b
            joining.append(i)
    return joining


def _links_of_blocks(percent: int):
    """Links between different groups, inside each block of a band.

    Rows of a block follow each other.  Lines of one side are compared with those of the other.
    """

    def of_block(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        block = pa.Table.from_batches(parts).combine_chunks()
        ids, group, side = (block[c].to_numpy() for c in ("line_id", "component", "side"))
        links = np.zeros((0, 2), np.int64)
        if 0 < side.sum() < len(side):
            sets = [part for chunk in block["line"].chunks for part in shingle_sets(chunk)]
            n = np.array([len(s) for s in sets])
            i, j = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
            linked = _alike(shared_counts(sets)[np.ix_(i, j)], n[i][:, None], n[j][None, :], percent)
            a, b = np.nonzero(linked & (group[i][:, None] != group[j][None, :]))
            _, once = np.unique(np.stack([group[i[a]], group[j[b]]], axis=1), axis=0, return_index=True)
            a, b = i[a[once]], j[b[once]]
            keep = _joining(np.stack([group[a], group[b]], axis=1))
            links = np.stack([ids[a[keep]], ids[b[keep]]], axis=1)
        return pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])

    def run(batches):
        held, now = [], None
        for batch in batches:
            keys = np.stack([batch[c].to_numpy() for c in ("band", "row", "column")], axis=1)
            edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
            for begin, end in zip(edges[:-1], edges[1:], strict=True):
                if begin == end:
                    continue
                if held and tuple(keys[begin]) != now:
                    yield of_block(held)
                    held = []
                now = tuple(keys[begin])
                held.append(batch.slice(begin, end - begin))
        if held:
            yield of_block(held)

    return run


def _links_across_groups(lines: DataFrame, banded: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links that join groups which share a long band and are apart so far."""
    long = banded.groupBy("band").count().where(F.col("count") > SHORT_BAND).select("band")
    members = banded.select("band", "line_id", "n").join(long, "band").join(groups, "line_id", "left")
    members = stored(members.withColumn("component", F.coalesce("component", "line_id")), "long-bands")
    sizes = members.groupBy("band", "component").agg(F.count("*").alias("count"), F.sum("n").alias("n")).groupBy("band")
    sizes = sizes.agg(F.sum("count").alias("lines"), F.sum("n").alias("n"), F.max(F.struct("count", "component", "n")).alias("most"))

    def blocks(count, n):
        return F.ceil(F.greatest(count / BLOCK, n / BLOCK_SHINGLES)).cast("int")

    # Of two lines in different groups, one at least is outside the band's largest group.
    sizes = sizes.where("lines > most.count").select(
        "band",
        F.col("most.component").alias("largest"),
        blocks(F.col("lines") - F.col("most.count"), F.col("n") - F.col("most.n")).alias("rows"),
        blocks(F.col("lines"), F.col("n")).alias("columns"),
    )
    members = stored(members.drop("n").join(sizes, "band"), "groups-apart")
    members = members.join(_texts(lines, members.select("line_id").distinct()), "line_id")

    def side(rows: DataFrame, number: int, own: str, other: str) -> DataFrame:
        """Each line in its own block, once for every block of the other side."""
        mine = F.pmod(F.xxhash64("line_id"), f"{own}s").cast("int").alias(own)
        rows = rows.select("band", "line_id", "component", "line", mine, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)).alias(other))
        return rows.withColumn("side", F.lit(number))

    both = side(members.where("component <> largest"), 0, "row", "column").unionByName(side(members, 1, "column", "row"))
    both = both.repartition("band", "row", "column").sortWithinPartitions("band", "row", "column")
    return both.mapInArrow(_links_of_blocks(percent), "a long, b long")


def duplicate_lines(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Every line that is not blank, the first line of its group, and whether it is that line.

    Returns ``doc_id``, ``line_no`` (from 0), ``first_doc_id``, ``first_line_no``, ``kept``.
    """
    lines = _lines(docs)
    banded = stored(lines.select("line_id", "line").mapInArrow(_band_rows, "line_id long, n int, band long"), "bands")
    # Copies of a line are merged before the shuffle, and most bands hold one line only.
    shared = banded.groupBy("band").agg(F.min("line_id").alias("low"), F.max("line_id").alias("high")).where("low < high")
    shared = stored(shared, "shared-bands")
    if small_enough_to_broadcast(shared, BROADCAST_IDS):
        shared = F.broadcast(shared)
    banded = stored(banded.join(shared, "band").distinct(), "banded-lines")
    short = banded.groupBy("band").count().where(F.col("count").between(3, SHORT_BAND))
    short = banded.join(short, "band", "left_semi").select("band", "line_id")
    ends = banded.select(F.explode(F.array(F.struct(F.col("low").alias("a"), F.col("line_id").alias("b")), F.struct(F.col("line_id").alias("a"), F.col("high").alias("b")))).alias("pair"))
    within = short.withColumnRenamed("line_id", "a").join(short.withColumnRenamed("line_id", "b"), "band").select("a", "b")
    pairs = ends.select("pair.*").union(within).where("a < b").distinct()
    # Sets of very different sizes cannot be alike enough.
    n = banded.select("line_id", "n").distinct()
    pairs = pairs.join(n.toDF("a", "n_a"), "a").join(n.toDF("b", "n_b"), "b")
    pairs = stored(pairs.where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")), "line-pairs")

    compared = _texts(lines, pairs.select(F.explode(F.array("a", "b")).alias("line_id")).distinct())
    both = pairs.join(compared.toDF("a", "line_a"), "a").join(compared.toDF("b", "line_b"), "b")
    links = stored(both.mapInArrow(_confirmed(percent), "a long, b long"), "line-links")

    groups = stored(connected(links).toDF("line_id", "component"), "line-groups")
    more = stored(_links_across_groups(lines, banded, groups, percent), "line-links")
    if not more.isEmpty():
        groups = connected(links.union(more)).toDF("line_id", "component")
    places = lines.select("doc_id", "line_no", "line_id").join(groups, "line_id", "left")
    places = stored(places.select("doc_id", "line_no", F.coalesce("component", "line_id").alias("component")), "line-places")
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "line_no")
    first = places.groupBy("component").agg(F.min(order).alias("first"))
    kept = F.col("first.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("first.line_no") == F.col("line_no"))
    return places.join(first, "component").select(
        "doc_id", "line_no", F.col("first.doc_id").alias("first_doc_id"), F.col("first.line_no").alias("first_line_no"), kept.alias("kept")
    )


def without_duplicate_lines(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id`` and ``text`` of every document, with only the kept and the blank lines."""
    dropped = duplicate_lines(docs, percent).where("not kept").groupBy("doc_id").agg(F.collect_set("line_no").alias("dropped"))
    dropped = dropped.withColumnRenamed("doc_id", "of_doc")
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains(F.coalesce("dropped", F.array().cast("array<int>")), i))
    found = docs.select("doc_id", "text").join(dropped, F.col("doc_id").eqNullSafe(F.col("of_doc")), "left")
    return found.select("doc_id", F.array_join(kept, "\n").alias("text"))
