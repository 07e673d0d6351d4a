"""Each stage of the corpus pipeline over small rows made up for these tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, source string, shard string"
DRAW = random.Random(12)
WORDS = [f"w{i}" for i in range(2000)]
PASSAGE = " ".join(DRAW.choices(WORDS, k=12))


def rows() -> list[tuple]:
    texts = [" ".join(DRAW.choices(WORDS, k=40)) for _ in range(60)]
    texts += [texts[0], texts[1] + " more", f"{texts[2]} {PASSAGE} {texts[3]}", None, "", None]
    found = [(i, text, "ab"[i % 2] if i % 5 else None, "own") for i, text in enumerate(texts)]
    return [*found, (None, f"no id but {PASSAGE}", "a", None), (None, "no id and clean", "a", None)]


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([("item", PASSAGE), ("none", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def ids(frame) -> list:
    return sorted((r["doc_id"] for r in frame.collect()), key=lambda i: (i is None, i))


def test_one_copy_stays(spark, data):
    kept = pipeline.one_of_each_group(spark, spark.createDataFrame(rows(), SCHEMA), data)
    assert ids(kept) == [i for i, *_ in rows() if i not in (60, 61)]
    assert kept.columns == ["doc_id", "text", "source", "shard"]


def test_documents_with_benchmark_passages_go(spark, data):
    docs = spark.createDataFrame(rows(), SCHEMA)
    kept = pipeline.without_benchmark_passages(spark, docs, data)
    assert ids(kept) == [*[i for i in range(66) if i != 62], None] and kept.columns == docs.columns
    assert [r["text"] for r in kept.where("doc_id is null").collect()] == ["no id and clean"]


def test_mixture_repeats_whole_documents_and_shards_hold_them_all(spark, data):
    docs = spark.createDataFrame(rows(), SCHEMA)
    mixed = pipeline.mixed_sources(spark, docs, data)
    assert mixed.columns == docs.columns
    taken = Counter(tuple(r) for r in mixed.collect())
    assert max(taken.values()) <= 3 and set(taken) <= {tuple(r) for r in docs.collect()}
    shards = pipeline.equal_shards(spark, mixed, data).collect()
    sizes = Counter(r["shard"] for r in shards)
    assert len(shards) == sum(taken.values()) and set(sizes) == set(range(40)) and max(sizes.values()) - min(sizes.values()) <= 1


def test_empty_tables_pass_through(spark, data):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in pipeline.STAGES[1:]:
        docs = stage(spark, docs, data)
        assert docs.count() == 0
