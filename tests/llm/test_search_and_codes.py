"""Ranked search, vector codes and word pieces against plain single-machine versions."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from roadlens.llm import ball_search, queries, vector_codes, word_pieces

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def ranked(docs: list[tuple], items: list[tuple], most: int = 10) -> list[tuple]:
    """Score every document for every item."""
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    counts = [(doc_id, c) for doc_id, c in counts if c]
    n_docs, n_terms = len(counts), sum(c.total() for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    asked: dict = {}
    for item_id, text in items:
        asked.setdefault(item_id, set()).update(terms(text))
    out = []
    for item_id, words in asked.items():
        scores = []
        for doc_id, c in counts:
            m = 10 + (90 * c.total() * n_docs) // n_terms
            score = 0
            for t in words & c.keys():
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                score += weight * ((1_000_000_000 * c[t]) // (1000 * c[t] + 8 * m))
            if score > 0:
                scores.append((-score, math.inf if doc_id is None else doc_id))
        best = enumerate(sorted(scores)[:most], 1)
        out += [(item_id, rank, None if doc_id == math.inf else doc_id, -score) for rank, (score, doc_id) in best]
    return out


def same(found, wanted) -> bool:
    return sorted(map(repr, (tuple(r) for r in found))) == sorted(map(repr, wanted))


@pytest.fixture(scope="module")
def texts():
    """Documents with common and rare words, copies, ties and odd rows."""
    draw = random.Random(3)
    words = [f"Wörd{i}" if i % 4 else f"w{i}" for i in range(400)]
    shares = [1 / (i + 1) for i in range(400)]
    docs = [(i, " ".join(draw.choices(words, shares, k=draw.randint(1, 90)))) for i in range(600)]
    docs += [(1000 + i, docs[5][1]) for i in range(150)]  # copies, all with the same scores
    docs += [(None, docs[7][1]), (7, docs[7][1]), (2000, None), (2001, ""), (2002, " .,- "), (2003, "w0 " * 30_000)]
    items = [(i, " ".join(draw.choices(words, k=12)) + "," + docs[i][1][:80].upper()) for i in range(12)]
    return docs, [*items, (50, None), (51, "?"), (52, "unheard"), (3, "w8 w12"), (None, "w4, w8")]


def test_search_equals_scoring_every_document(spark, texts, monkeypatch):
    docs, items = texts
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    wanted = ranked(docs, items)
    assert same(ball_search.best_documents(*frames).collect(), wanted)
    monkeypatch.setattr(ball_search, "ITEMS_TOGETHER", 5)
    assert same(ball_search.best_documents(*frames).collect(), wanted)
    for none in ((frames[0].limit(0), frames[1]), (frames[0], frames[1].limit(0))):
        assert ball_search.best_documents(*none).collect() == []


def test_registered_search_over_the_tables(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{tiny_dir}/benchmark.parquet").select("item_id", "text").collect()
    assert same(queries.best_documents(spark, tiny_dir).collect(), ranked(docs, items))


def test_balls_out_of_reach_are_not_scored():
    # Two far-apart groups of vectors; the item asks for one of them.
    draw = np.random.default_rng(1)
    terms_ = np.concatenate([draw.permutation(8)[:4] + 8 * (i % 2) for i in range(2000)])
    at, values = np.arange(0, 8001, 4), draw.integers(300_000, 400_000, 8000)
    counts = ball_search.Rows(at, terms_, values)
    weights = ball_search.Rows(np.array([0, 8]), np.arange(8), np.full(8, 100))
    roots = weights._replace(values=np.sqrt(weights.values))
    items = ball_search.Items(weights, roots, np.sqrt(roots.squares()), 16)
    tree = ball_search.ball_tree(counts._replace(values=values * 10.0), np.arange(2000), 16)
    best = ball_search.Best(1, 10)
    assert ball_search.search_tree(tree, counts, np.arange(2000), items, best) <= 1100
    every = np.where(np.arange(2000) % 2 == 0, 100 * np.add.reduceat(values, at[:-1]), 0)
    assert best.scores[0].tolist() == sorted(every.tolist(), reverse=True)[:10]


def coded(rows: list[tuple], parts: int = 16) -> tuple[dict, list]:
    """Codes and errors of whole-number vectors, comparing every part with every entry."""
    rows = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    rows.sort()
    width = len(rows[0][1]) // parts
    books = [[v[p * width : (p + 1) * width] for _, v in rows[:64]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), i) for i, entry in enumerate(book))

    def codes():
        return {i: [nearest(v[p * width : (p + 1) * width], books[p]) for p in range(parts)] for i, v in rows}

    for _ in range(2):
        now = codes()
        for p in range(parts):
            for entry in range(len(books[p])):
                own = [v[p * width : (p + 1) * width] for i, v in rows if now[i][p][1] == entry]
                if own:
                    books[p][entry] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    return {i: ("".join(f"{e:02x}" for _, e in c), sum(d for d, _ in c)) for i, c in codes().items()}, books


def test_codes_equal_full_comparison(spark):
    draw = random.Random(2)
    rows = [(i, [draw.gauss(0, 0.2) for _ in range(32)], draw.choice([1, 2, None])) for i in range(300)]
    rows += [(400 + i, rows[3][1], 1) for i in range(40)]
    odd = [None, [], [None] * 32, [float("nan")] * 32, [0.1] * 31 + [float("inf")]]
    rows += [(-1 - i, v, 2) for i, v in enumerate(odd)] + [(500, [0.5] * 32, None)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("code", F.lit("own"))
    wanted, books = coded([(i, v) for i, v, _ in rows])
    found = vector_codes.fit_codebooks(frame)
    assert [book.tolist() for book in found.entries] == books
    got = vector_codes.with_codes(frame, found)
    assert {r["vec_id"]: (r["code"], r["error"]) for r in got.collect()} == wanted
    label = {i: x for i, _, x in rows}
    totals = Counter()
    for i, (_, error) in wanted.items():
        totals[label[i]] += error
    summed = vector_codes.with_group_total(got, "label", "error", "label_error", "vec_id").collect()
    assert len(summed) == len(wanted) and all(r["label_error"] == totals[r["label"]] for r in summed)
    empty = frame.limit(0)
    assert vector_codes.with_codes(empty, vector_codes.fit_codebooks(empty)).count() == 0


def test_registered_codes_over_the_tables(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/embeddings.parquet").select("vec_id", "embedding").collect()
    wanted, books = coded([tuple(r) for r in rows])
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    found = queries.compressed_vectors(spark, odd_dir).collect()
    assert {r["vec_id"]: (r["code"], r["error"]) for r in found} == wanted
    assert {r["codebooks_sha256"] for r in found} == {digest}


@pytest.fixture(scope="module")
def model():
    return word_pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_pieces_equal_the_library(model):
    library, own = sentencepiece.SentencePieceProcessor(model_proto=model), word_pieces.PieceTokenizer(model)
    draw = random.Random(6)
    vocabulary = [library.id_to_piece(i).replace("▁", " ") for i in range(259, library.get_piece_size())]
    texts = ["", " ", "  a  b ", "a \n\n b", "▁▁x", "<s> </s> <0x41>", "\x00", "ﬁ ½ 😀", "a" * 999, "\n", " \n"]
    texts += ["".join(draw.choices(vocabulary, k=draw.randint(1, 15))) for _ in range(3000)]
    texts += ["".join(draw.choices("aehint \n▁=-", k=draw.randint(1, 80))) for _ in range(3000)]
    texts += ["".join(chr(draw.choice([draw.randint(0, 0xD7FF), draw.randint(0xE000, 0x10FFFF)])) for _ in range(9)) for _ in range(500)]
    texts += ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=20_000))]
    for text, ids in zip(texts, own.encode(texts), strict=True):
        ids = np.frombuffer(ids, dtype="<u4")
        assert ids.tolist() == library.encode(text, add_bos=True, add_eos=True), text
        assert own.decode(ids) == library.decode(ids.tolist()), text
    assert own.decode(np.array([3 + 0xE2, 3 + 0x82, 300])) == library.decode([3 + 0xE2, 3 + 0x82, 300])


def test_registered_pieces_over_the_tables(spark, model, odd_dir):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    wanted = []
    for doc_id, text in rows:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        digests = hashlib.sha256(np.array(ids, "<u4").tobytes()), hashlib.sha256(library.decode(ids).encode())
        wanted.append((doc_id, len(ids), *(d.hexdigest() for d in digests)))
    assert same(queries.piece_round_trip(spark, odd_dir).collect(), wanted)


def test_piece_columns_keep_others(spark, model):
    docs = spark.createDataFrame([(None, "a b", "x"), (1, None, "y"), (1, None, "y")], "doc_id long, text string, ids string")
    back = word_pieces.with_texts(word_pieces.with_ids(docs.withColumn("source", F.col("ids")), model), model)
    assert same(back.select("doc_id", "source", "text").collect(), [(None, "x", "a b"), (1, "y", ""), (1, "y", "")])
    assert word_pieces.with_ids(docs.limit(0), model).count() == 0
