"""Remove passages that repeat an earlier one, word for word.

A window is SIZE consecutive words.  Every window picks the word run with the smallest hash
inside it as its anchor, so equal windows have equal anchors wherever they stand.  Only
windows whose anchor occurs more than once can repeat; they alone are hashed, the first
occurrence of each is found, and words covered by a later one are removed.  All windows are
judged on the texts as they came.

Defined results: a null text has no words; a text shorter than a window keeps all its words;
documents follow each other by id, and a row without an id takes no part and keeps its words;
an id is expected to name one text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm import wordscan
from roadlens.llm.stages import stored

#: Words of a window, and of the anchor inside it.
SIZE, ANCHOR = 20, 6


def _anchors(words: wordscan.Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start of every window, the place of its anchor, and the hashes of all word runs."""
    runs = wordscan.shingle_hashes(words.hash, ANCHOR)
    starts = np.concatenate([np.arange(a, b - size + 1) for a, b in zip(words.at[:-1], words.at[1:], strict=True)] or [[]]).astype(np.int64)
    if not len(starts):
        return starts, starts, runs
    inside = np.lib.stride_tricks.sliding_window_view(runs, size - ANCHOR + 1)
    return starts, starts + inside[starts].argmin(axis=1), runs


def _anchor_rows(size: int):
    def run(batches):
        for batch in batches:
            for words in wordscan.scan(batch["text"], wordscan.PLAIN):
                starts, anchor, runs = _anchors(words, size)
                place = np.unique(anchor)
                document = np.searchsorted(words.at, place, side="right") - 1
                ids = batch["doc_id"].take(pa.array(document + words.first))
                inside = pa.array((place - words.at[document]).astype(np.int32))
                yield pa.RecordBatch.from_arrays([pa.array(runs[place].view(np.int64)), ids, inside], ["anchor", "doc_id", "place"])

    return run


def _window_rows(size: int):
    def run(batches):
        for batch in batches:
            places = batch["places"]
            for words in wordscan.scan(batch["text"], wordscan.PLAIN):
                rows = [np.array(places[words.first + i].as_py() or [], np.int64) + words.at[i] for i in range(len(words.counts))]
                starts, anchor, _ = _anchors(words, size)
                shared = np.zeros(len(words.hash) + 1, dtype=bool)
                shared[np.concatenate(rows)] = True
                starts = starts[shared[anchor]]
                document = np.searchsorted(words.at, starts, side="right") - 1
                ids = batch["doc_id"].take(pa.array(document + words.first))
                hashes = wordscan.shingle_hashes(words.hash, size)[starts].view(np.int64)
                inside = pa.array((starts - words.at[document]).astype(np.int32))
                yield pa.RecordBatch.from_arrays([pa.array(hashes), ids, inside], ["window", "doc_id", "start"])

    return run


def _kept_rows(size: int):
    def run(batches):
        for batch in batches:
            rows, repeats = [], batch["repeats"]
            for words in wordscan.scan(batch["text"], wordscan.PLAIN):
                data = words.data.tobytes()
                for i, (a, b) in enumerate(zip(words.at[:-1], words.at[1:], strict=True)):
                    change = np.zeros(b - a + 1, dtype=np.int64)
                    begin = np.array(repeats[words.first + i].as_py() or [], np.int64)
                    np.add.at(change, begin, 1), np.add.at(change, begin + size if len(begin) else begin, -1)
                    keep = a + np.flatnonzero(np.cumsum(change)[:-1] == 0)
                    text = b" ".join(data[s:e] for s, e in zip(words.start[keep].tolist(), words.end[keep].tolist(), strict=True))
                    rows.append((int(b - a), int(b - a - len(keep)), text.decode("utf-8", "replace")))
            n, removed, text = zip(*rows, strict=True) if rows else ((), (), ())
            arrays = [batch["doc_id"], pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(text, pa.string())]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_words", "n_removed", "text"])

    return run


def without_repeated_passages(docs: DataFrame, size: int = SIZE) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the kept words of each text, joined by spaces."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = docs.where("doc_id is not null")
    anchors = stored(known.mapInArrow(_anchor_rows(size), "anchor long, doc_id long, place int"), "anchors")
    shared = anchors.groupBy("anchor").count().where("count > 1").select("anchor")
    places = anchors.join(shared, "anchor").groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    windows = known.join(places, "doc_id").select("doc_id", "text", "places")
    windows = stored(windows.mapInArrow(_window_rows(size), "window long, doc_id long, start int"), "windows")
    first = windows.groupBy("window").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("times")).where("times > 1")
    later = windows.join(first, "window").where(F.struct("doc_id", "start") != F.col("first"))
    repeats = later.groupBy("doc_id").agg(F.collect_list("start").alias("repeats"))
    return docs.join(repeats, "doc_id", "left").select("doc_id", "text", "repeats").mapInArrow(
        _kept_rows(size), "doc_id long, n_words long, n_removed long, text string"
    )
