"""Find test items inside training documents with a stored positional index.

``build_index`` writes the index once.  Each of its rows covers a few megabytes of documents and
holds their terms with the positions of each.  ``search`` reads that table and no text, so any
number of test sets can be searched.  A phrase is looked up from its rarest term: the places of
that term, shifted by its offset in the phrase, are kept only where every other term stands at
its own offset.  A proximity search asks for all terms within some distance instead.

Test items travel to the tasks in blocks of a bounded number of words, one pass over the index
per block, and only what they hit is kept between passes.

Defined results: a null text has no words; an item without words matches nothing; an item
shorter than a window is one window; rows are judged one by one, so repeated rows agree;
columns named ``n_words``, ``matches`` or ``nearby`` are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from roadlens.llm import wordscan
from roadlens.llm.stages import stored

#: Words of test items that one pass searches for.
BLOCK_WORDS = 2_000_000
_HITS = "segment long, row int, item_id string, begin int, end int, near boolean"


class Phrases(NamedTuple):
    """Phrases of one length: ``terms`` has a row each, ``item`` the item it comes from."""

    terms: np.ndarray
    item: np.ndarray


def phrases_of(texts: list[str | None], window: int) -> tuple[np.ndarray, list[Phrases]]:
    """The sorted terms of all texts, and every run of ``window`` words as places among them."""
    runs: dict[int, list[tuple[np.ndarray, int]]] = {}
    for part in wordscan.scan(pa.array(texts, pa.string()), wordscan.LETTERS):
        for i, (begin, end) in enumerate(zip(part.at[:-1], part.at[1:], strict=True)):
            if end > begin:
                size = min(window, end - begin)
                windows = np.lib.stride_tricks.sliding_window_view(part.hash[begin:end], size)
                runs.setdefault(int(size), []).append((windows, part.first + i))
    terms = np.unique(np.concatenate([w.ravel() for found in runs.values() for w, _ in found] or [np.zeros(0, np.uint64)]))
    return terms, [
        Phrases(np.searchsorted(terms, np.concatenate([w for w, _ in found])), np.repeat([i for _, i in found], [len(w) for w, _ in found]))
        for found in runs.values()
    ]


class PositionalIndex:
    """Positions of the wanted terms in the documents of one index row, which lie one after another.

    ``known`` are the terms of that row, ``counts`` how often each occurs and ``places`` where,
    term after term; ``sizes`` are the words of each document.
    """

    def __init__(self, sizes: np.ndarray, known: np.ndarray, counts: np.ndarray, places: np.ndarray, wanted: np.ndarray):
        at = np.minimum(np.searchsorted(known, wanted), max(0, len(known) - 1))
        self.counts = np.where(known[at] == wanted, counts[at], 0) if len(known) else np.zeros(len(wanted), np.int64)
        self.starts = np.cumsum(self.counts) - self.counts
        if len(known):
            there = (np.cumsum(counts) - counts)[at] - self.starts
            places = places[np.repeat(there, self.counts) + np.arange(self.counts.sum())]
        self.positions = places.astype(np.int64)
        self.document = np.repeat(np.arange(len(sizes)), sizes)
        self.term = np.full(len(self.document), -1)
        self.term[self.positions] = np.repeat(np.arange(len(wanted)), self.counts)

    def _rarest(self, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Phrases whose terms all occur, as often as their rarest term; its offset; its positions."""
        counts = self.counts[phrases.terms]
        offset = counts.argmin(axis=1)
        times = counts[np.arange(len(offset)), offset]
        phrase = np.repeat(np.arange(len(offset)), times)
        rank = np.arange(len(phrase)) - np.repeat(np.cumsum(times) - times, times)
        offset = offset[phrase]
        return phrase, offset, self.positions[self.starts[phrases.terms[phrase, offset]] + rank]

    def exact(self, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every occurrence: item, first word, end."""
        size = phrases.terms.shape[1]
        phrase, offset, begin = self._rarest(phrases)
        begin = begin - offset
        keep = (begin >= 0) & (begin + size <= len(self.term))
        phrase, begin = phrase[keep], begin[keep]
        for k in range(size):
            keep = self.term[begin + k] == phrases.terms[phrase, k]
            phrase, begin = phrase[keep], begin[keep]
        keep = self.document[begin] == self.document[begin + size - 1]
        return phrases.item[phrase[keep]], begin[keep], begin[keep] + size

    def within(self, phrases: Phrases, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of a phrase's rarest term that have all its other terms at most ``reach`` words away."""
        phrase, _, centre = self._rarest(phrases)
        by_count = np.argsort(self.counts[phrases.terms], axis=1, kind="stable")
        begin, end = centre.copy(), centre + 1
        apart = len(self.term) + reach + 1  # neighbours of different terms are never in reach
        key = self.term[self.positions] * apart + self.positions
        for k in range(1, phrases.terms.shape[1]):
            wanted = phrases.terms[phrase, by_count[phrase, k]] * apart + centre
            after = np.minimum(np.searchsorted(key, wanted), len(key) - 1)
            choices = np.stack([after, np.maximum(after - 1, 0)])
            far = np.abs(key[choices] - wanted)
            far[self.document[self.positions[choices]] != self.document[centre]] = apart
            best = far.argmin(axis=0)
            keep = far[best, np.arange(len(best))] <= reach
            near = self.positions[choices[best, np.arange(len(best))]]
            begin, end = np.minimum(begin, near)[keep], np.maximum(end, near + 1)[keep]
            phrase, centre = phrase[keep], centre[keep]
        return phrases.item[phrase], begin, end


def _joined(item: np.ndarray, begin: np.ndarray, end: np.ndarray, document: np.ndarray):
    """Occurrences of the same item that touch or overlap, as one stretch each."""
    order = np.lexsort((begin, item, document))
    item, begin, end, document = item[order], begin[order], end[order], document[order]
    new = np.ones(len(item), dtype=bool)
    new[1:] = (item[1:] != item[:-1]) | (document[1:] != document[:-1]) | (begin[1:] > end[:-1])
    first = np.flatnonzero(new)
    return item[first], begin[first], np.maximum.reduceat(end, first) if len(first) else end, document[first]


def _index_rows(batches):
    segment = TaskContext.get().partitionId() << 32
    for batch in batches:
        for words in wordscan.scan(batch["text"], wordscan.LETTERS):
            places = np.argsort(words.hash, kind="stable")
            terms, counts = np.unique(words.hash, return_counts=True)
            of_documents = [batch["document"].slice(words.first, len(words.counts)), pa.array(words.counts, pa.int64())]
            documents = pa.StructArray.from_arrays(of_documents, ["document", "n_words"])
            lists = [terms.astype("<u8"), counts.astype("<u4"), places.astype("<u4")]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([segment], pa.int64()),
                    pa.ListArray.from_arrays(pa.array([0, len(documents)], pa.int32()), documents),
                    *[pa.array([values.tobytes()], pa.binary()) for values in lists],
                ],
                ["segment", "documents", "terms", "counts", "places"],
            )
            segment += 1


def build_index(docs: DataFrame) -> DataFrame:
    """Store the positions of all terms of ``docs``, which has a ``text`` and at least one more column.

    The index keeps the other columns, to name the documents that a search finds.
    """
    others = [c for c in docs.columns if c not in ("text", "n_words", "matches", "nearby")]
    docs = docs.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("document"), "text")
    documents = StructType([docs.schema["document"]]).add("n_words", "long")
    schema = StructType().add("segment", "long").add("documents", ArrayType(documents))
    for name in ("terms", "counts", "places"):
        schema = schema.add(name, "binary")
    return stored(docs.mapInArrow(_index_rows, schema), "phrase-index")


def _hits(item_ids: list, terms: np.ndarray, phrases: list[Phrases], reach: int | None):
    names = pa.array([None if i is None else str(i) for i in item_ids], pa.string())

    def run(batches):
        for batch in batches:
            for segment, sizes, *lists in zip(*batch.columns, strict=True):
                known, counts, places = (np.frombuffer(v.as_buffer(), k) for v, k in zip(lists, ("<u8", "<u4", "<u4"), strict=True))
                if not len(known) or not len(terms):
                    continue
                sizes = sizes.values.to_numpy()
                index = PositionalIndex(sizes, known, counts.astype(np.int64), places, terms)
                first = np.cumsum(sizes) - sizes
                for near in (False, True) if reach is not None else (False,):
                    found = [index.within(p, reach) if near else index.exact(p) for p in phrases]
                    item, begin, end = (np.concatenate(x) for x in zip(*found, strict=True))
                    item, begin, end, row = _joined(item, begin, end, index.document[begin])
                    places_in_text = [pa.array(x - first[row], pa.int32()) for x in (begin, end)]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(len(row), segment.as_py()), pa.int64()),
                            pa.array(row, pa.int32()),
                            names.take(pa.array(item, pa.int64())),
                            *places_in_text,
                            pa.array(np.full(len(row), near)),
                        ],
                        ["segment", "row", "item_id", "begin", "end", "near"],
                    )

    return run


def _blocks(items: DataFrame) -> Iterator[tuple[list, list]]:
    """Ids and texts of the items, in blocks of about ``BLOCK_WORDS`` words; at least one block."""
    ids, texts, words = [], [], 0
    for item in items.select("item_id", "text").toLocalIterator():
        if words >= BLOCK_WORDS:
            yield ids, texts
            ids, texts, words = [], [], 0
        ids.append(item["item_id"]), texts.append(item["text"])
        words += len(item["text"] or "") // 2 + 1
    yield ids, texts


def search(index: DataFrame, items: DataFrame, window: int = 10, reach: int | None = None) -> DataFrame:
    """All indexed documents with ``n_words``, ``matches`` and ``nearby``.

    ``items`` has ``item_id`` and ``text``.  ``matches`` lists where runs of ``window`` words of
    an item occur: item, first word and end, in words of the document, with touching runs of
    an item joined.  With ``reach``, ``nearby`` lists in the same way where the words of a run
    stand in any order, all within that many words of the rarest one.
    """
    lists = index.select("segment", F.col("documents.n_words").alias("sizes"), "terms", "counts", "places")
    hits = None
    for ids, texts in _blocks(items):
        found = stored(lists.mapInArrow(_hits(ids, *phrases_of(texts, window), reach), _HITS), "phrase-hits")
        hits = found if hits is None else hits.union(found)
    match = F.struct("item_id", "begin", "end")
    hits = hits.groupBy("segment", "row").agg(
        F.collect_list(F.when(~F.col("near"), match)).alias("matches"), F.collect_list(F.when(F.col("near"), match)).alias("nearby")
    )
    none = F.array().cast(hits.schema["matches"].dataType)
    documents = index.select("segment", F.posexplode("documents").alias("row", "at"))
    return documents.join(hits, ["segment", "row"], "left").select(
        "at.document.*", "at.n_words", *[F.coalesce(c, none).alias(c) for c in ("matches", "nearby")]
    )


def words_covered(matches: Column) -> Column:
    """How many words lie in at least one of the matches."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["begin"].alias("begin"), m["end"].alias("end"))))
    start = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("reached"))

    def add(so_far: Column, span: Column) -> Column:
        more = F.greatest(F.lit(0), span["end"] - F.greatest(span["begin"], so_far["reached"]))
        return F.struct((so_far["covered"] + more).alias("covered"), F.greatest(so_far["reached"], span["end"]).alias("reached"))

    return F.aggregate(spans, start, add, lambda end: end["covered"]).cast("long")
