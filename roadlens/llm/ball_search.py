"""Ranked search of documents by their words: exact inner products, pruned by ball trees.

A document scores the sum of weight times saturated frequency over the terms it shares with an
item, so it is a sparse vector, and so is the item.  Each task arranges its documents in trees
of balls.  A ball's centre and radius bound what any document inside can score: the product of
item and centre, plus the item's length times the radius.  Sparse vectors make that bound loose,
so a ball also keeps its radius along each term, and the lower bound of the two counts.  Balls
are opened best first, and one that cannot reach an item's last place any more is skipped for
that item.  Bounds are floating-point numbers rounded up by more than their error; scores
themselves are integers, computed at the leaves.

Both vectors carry the square root of a term's weight, which leaves products as they are and
makes common words, which nearly all documents share, hardly widen a ball.

One pass over the texts keeps only the counts of the terms that some item asks for, together
with the length of each document.  Items are searched some hundreds at a time, so Spark's
driver and the tasks hold a bounded part of them, however many there are.

Defined results: documents without terms count for nothing and are never found; an item without
terms finds nothing; item rows with the same id form one item with the terms of all; repeated
documents are found each; equal scores are ordered by id, missing ids last.
"""

from __future__ import annotations

import heapq
import itertools
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from roadlens.llm.stages import stored
from roadlens.llm.wordscan import LETTERS, Words, scan

#: Runs of letters and digits; every character beyond ASCII is a letter.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Items searched together, documents in one tree, and in one leaf.
ITEMS_TOGETHER, TREE, LEAF = 400, 4096, 64

_NO_ID = np.iinfo(np.int64).max


def _places(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... of every stretch, one after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


class Rows(NamedTuple):
    """Sparse vectors, none of them empty: row i holds places at[i] to at[i + 1]."""

    at: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def pick(self, rows: np.ndarray) -> Rows:
        sizes = np.diff(self.at)[rows]
        places = _places(self.at[rows], sizes)
        return Rows(np.append(0, np.cumsum(sizes)), self.terms[places], self.values[places])

    def dot(self, dense: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.values * dense[self.terms], self.at[:-1])

    def squares(self) -> np.ndarray:
        return np.add.reduceat(self.values * self.values, self.at[:-1])

    def dense(self, row: int, width: int) -> np.ndarray:
        out = np.zeros(width)
        part = slice(self.at[row], self.at[row + 1])
        out[self.terms[part]] = self.values[part]
        return out


class Ball(NamedTuple):
    centre: np.ndarray
    radius: float
    radii: np.ndarray  # how far beyond the centre any row reaches along each term
    rows: np.ndarray
    halves: tuple[Ball, ...]


def ball_tree(vectors: Rows, rows: np.ndarray, width: int) -> Ball:
    """A ball around some rows, halved along the line between two far-apart ones."""
    part = vectors.pick(rows)
    centre = np.bincount(part.terms, part.values, width) / len(rows)
    squares = part.squares()

    def gaps(point: np.ndarray) -> np.ndarray:
        return np.maximum(squares - 2 * part.dot(point) + point @ point, 0)

    largest = np.zeros(width)
    np.maximum.at(largest, part.terms, part.values)
    from_centre = gaps(centre)
    # Cancellation may lose about one part in 10^15 of the squares themselves.
    radius = math.sqrt(from_centre.max() + 1e-12 * squares.max()) * (1 + 1e-9)
    halves = ()
    if len(rows) > LEAF and from_centre.max() > 1e-9 * squares.max():
        one = part.dense(int(from_centre.argmax()), width)
        other = part.dense(int(gaps(one).argmax()), width)
        order = rows[np.argsort(part.dot(one - other), kind="stable")]
        halves = tuple(ball_tree(vectors, half, width) for half in np.array_split(order, 2))
    return Ball(centre, radius, largest - centre, rows, halves)


class Best:
    """The best documents of every item so far: scores fall, equal ones by rising id."""

    def __init__(self, items: int, most: int):
        self.scores = np.zeros((items, most), dtype=np.int64)
        self.ids = np.full((items, most), _NO_ID)
        self.least = np.ones(items, dtype=np.int64)  # what a further document must reach

    def add(self, items: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """``scores`` is (item, document)."""
        better = (scores >= self.least[items, None]).any(axis=1)
        items = items[better]
        scores = np.concatenate([self.scores[items], scores[better]], axis=1)
        ids = np.concatenate([self.ids[items], np.broadcast_to(ids, (len(items), len(ids)))], axis=1)
        order = np.lexsort((ids, -scores), axis=1)[:, : self.scores.shape[1]]
        self.scores[items] = np.take_along_axis(scores, order, axis=1)
        self.ids[items] = np.take_along_axis(ids, order, axis=1)
        self.least[items] = np.maximum(self.scores[items, -1], 1)


class Items(NamedTuple):
    """Weighted terms of some items, one row each."""

    weights: Rows  # integer weights, for scores
    roots: Rows  # their square roots, for bounds
    lengths: np.ndarray  # of the vectors of roots
    width: int


def search_tree(top: Ball, counts: Rows, ids: np.ndarray, items: Items, best: Best) -> int:
    """Add a tree's documents to ``best``; the number of item and document pairs scored."""
    number, scored = itertools.count(), 0

    def bounds(ball: Ball) -> np.ndarray:
        farthest = np.minimum(items.lengths * ball.radius, items.roots.dot(ball.radii))
        return (items.roots.dot(ball.centre) + farthest) * (1 + 1e-9) + 1

    heap = [(0.0, next(number), top, bounds(top))]
    while heap:
        _, _, ball, reach = heapq.heappop(heap)
        alive = np.flatnonzero(reach >= best.least)
        if not len(alive):
            continue
        if ball.halves:
            for half in ball.halves:
                reach_half = np.minimum(bounds(half), reach)
                heapq.heappush(heap, (-float((reach_half / best.least).max()), next(number), half, reach_half))
            continue
        # A ball of equal documents may be large, so leaves are scored in slices.
        for first in range(0, len(ball.rows), LEAF):
            rows = ball.rows[first : first + LEAF]
            part, asked = counts.pick(rows), items.weights.pick(alive)
            table = np.zeros((items.width, len(rows)), dtype=np.int64)
            table[part.terms, np.repeat(np.arange(len(rows)), np.diff(part.at))] = part.values
            scores = np.add.reduceat(table[asked.terms] * asked.values[:, None], asked.at[:-1], axis=0)
            best.add(alive, scores, ids[rows])
            scored += scores.size
    return scored


def _same_text(words: Words, at: np.ndarray, term: np.ndarray, text: np.ndarray, text_at: np.ndarray) -> np.ndarray:
    """Whether words really are the terms that their hashes stand for."""
    sizes = words.end[at] - words.start[at]
    same = sizes == np.diff(text_at)[term]
    at, term, sizes = at[same], term[same], sizes[same]
    if len(at):
        ours, theirs = words.data[_places(words.start[at], sizes)], text[_places(text_at[term], sizes)]
        ours = ours + 32 * ((ours >= 65) & (ours <= 90)).astype(np.uint8)
        same[same] = np.logical_and.reduceat(ours == theirs, np.cumsum(sizes) - sizes)
    return same


def _count_terms(terms: list[str]):
    """Per document: its number of terms, and how often each of ``terms`` occurs."""

    def run(batches):
        (known,) = scan(pa.array([" ".join(terms)]), LETTERS, 1)
        order = np.argsort(known.hash)
        hashes, sizes = known.hash[order], known.end - known.start
        text, text_at = known.data[_places(known.start, sizes)], np.append(0, np.cumsum(sizes))
        for batch in batches:
            for words in scan(batch["text"], LETTERS):
                place = np.minimum(np.searchsorted(hashes, words.hash), len(hashes) - 1)
                hit = np.flatnonzero(hashes[place] == words.hash)
                term = order[place[hit]]
                same = _same_text(words, hit, term, text, text_at)
                hit, term = hit[same], term[same]
                doc = np.searchsorted(words.at, hit, side="right") - 1
                pairs, counts = np.unique(doc * len(terms) + term, return_counts=True)
                ends = np.searchsorted(pairs, np.arange(len(words.counts) + 1) * len(terms)).astype(np.int32)
                lists = (pa.ListArray.from_arrays(pa.array(ends), pa.array(v.astype(np.int32))) for v in (pairs % len(terms), counts))
                ids = batch["doc_id"].slice(words.first, len(words.counts))
                yield pa.RecordBatch.from_arrays([ids, pa.array(words.counts, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])

    return run


def _search(items: Items, most: int, all_docs: int, all_terms: int):
    """Per task: the best documents of each item, as (item, doc_id, score)."""

    def run(batches):
        best = Best(len(items.lengths), most)
        root = np.zeros(items.width)
        root[items.roots.terms] = items.roots.values
        for whole in batches:
            for start in range(0, len(whole), TREE):
                batch = whole.slice(start, TREE)
                ids = batch["doc_id"].fill_null(_NO_ID).to_numpy()
                length = 10 + (90 * batch["n"].to_numpy() * all_docs) // all_terms
                at = np.append(0, np.cumsum(batch["terms"].value_lengths().to_numpy()))
                terms, tf = (batch[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
                values = (1_000_000_000 * tf) // (1000 * tf + 8 * np.repeat(length, np.diff(at)))
                counts = Rows(at, terms, values)
                tree = ball_tree(Rows(at, terms, values * root[terms]), np.arange(len(ids)), items.width)
                search_tree(tree, counts, ids, items, best)
        item, place = np.nonzero(best.scores)
        ids = best.ids[item, place]
        found = [pa.array(item, pa.int32()), pa.array(ids, pa.int64(), mask=ids == _NO_ID), pa.array(best.scores[item, place])]
        yield pa.RecordBatch.from_arrays(found, ["item", "doc_id", "score"])

    return run


def _ranked(found: DataFrame, most: int, *group: str) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _best_of_block(docs: DataFrame, wanted: dict, most: int, id_type) -> DataFrame:
    """The best documents of some items, given as {item_id: terms}."""
    vocabulary = sorted(set().union(*wanted.values()))
    number = {term: i for i, term in enumerate(vocabulary)}
    counted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _count_terms(vocabulary), "doc_id long, n long, terms array<int>, counts array<int>"
    )
    counted = stored(counted.where("n > 0"), "term-counts")
    total = counted.agg(F.count("*").alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    holders = counted.select(F.explode("terms").alias("term")).groupBy("term").count()  # one row for each term asked for
    weight = {row["term"]: math.floor(1000 * math.log((2 * total["docs"] + 2) / (2 * row["count"] + 1))) for row in holders.collect()}

    # Terms that no document holds, or that weigh nothing, add to no score.
    rows = {item: sorted(n for n in map(number.get, terms) if weight.get(n)) for item, terms in wanted.items()}
    rows = {item: terms for item, terms in rows.items() if terms}
    at = np.append(0, np.cumsum([len(terms) for terms in rows.values()])).astype(np.int64)
    terms = np.array([n for terms in rows.values() for n in terms], dtype=np.int64)
    weights = np.array([weight[n] for n in terms.tolist()], dtype=np.int64)
    roots = Rows(at, terms, np.sqrt(weights))
    items = Items(Rows(at, terms, weights), roots, np.sqrt(roots.squares()) if rows else at[:0], len(vocabulary))

    session, names = docs.sparkSession, pa.array(list(rows), to_arrow_type(id_type))
    names = session.createDataFrame(pa.table({"item": pa.array(range(len(rows)), pa.int32()), "item_id": names}))
    held = counted.where(F.size("terms") > 0) if rows else counted.limit(0)
    found = held.mapInArrow(_search(items, most, total["docs"], total["terms"]), "item int, doc_id long, score long")
    # Tasks are many, so their results are ranked in groups of tasks first.
    found = _ranked(found.withColumn("tasks", F.spark_partition_id() % 256), most, "item", "tasks")
    return _ranked(found, most, "item").join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def best_documents(docs: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` best documents of each item: item_id, rank from 1, doc_id, score."""
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = items.select("item_id", F.explode(F.regexp_extract_all(lowered, F.lit(TERM), F.lit(0))).alias("term"))
    terms = stored(terms.groupBy("item_id").agg(F.collect_set("term").alias("terms")), "items")
    blocks = max(1, math.ceil(terms.count() / ITEMS_TOGETHER))
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = None
    for b in range(blocks):
        wanted = {row["item_id"]: row["terms"] for row in terms.where(block == b).collect()}
        if wanted:
            best = _best_of_block(docs, wanted, most, items.schema["item_id"].dataType)
            best = stored(best, "found") if blocks > 1 else best
            found = best if found is None else found.union(best)
    if found is None:
        found = items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
        found = found.limit(0)
    return found
