"""Ready-made corpus jobs over a folder of tables: functions of (spark, data_dir)."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm import (
    ball_search,
    byte_network,
    fingerprints,
    line_duplicates,
    mixing,
    near_duplicates,
    passages,
    phrase_index,
    sharding,
    token_store,
    toxicity,
    vector_codes,
    word_pieces,
)
from roadlens.llm.labelled import labelled_sample
from roadlens.llm.stages import scratch_path, stored, table


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document, and compare it with an edited copy and with its successor."""
    return fingerprints.compare_with_next(table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 85% of their three-word shingles."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"), shingle_words=3, percent=85)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mixture takes from each document."""
    docs = table(spark, data_dir, "documents")
    docs = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    mix = mixing.copies_to_take(stored(docs, "sizes"))
    taken = (F.col("copies") * F.col("size")).cast("long")
    return mix.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "source", "copies")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into 40 shards of equal row counts and equal source mixtures."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, data_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    shards = sharding.interleaved_shards(stored(docs, "sizes"), shards=40)
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot"), F.lit(None).cast("int").alias("grown_shard"), "source"
    )


def token_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents, store their packed ids, and describe them as read back."""
    path = scratch_path(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_store.write_tokens(table(spark, data_dir, "documents"), path, tokenizer)
    return token_store.document_digests(spark, path)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat ten consecutive words of a benchmark item, and how much of them.

    ``loose_items`` are items that never occur word for word, but with ten consecutive words
    close together in another order or with others between them.
    """
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = phrase_index.search(phrase_index.build_index(docs), table(spark, data_dir, "benchmark"), window=10, reach=10)
    items, loose = (F.array_sort(F.array_distinct(F.col(f"{places}.item_id"))) for places in ("matches", "nearby"))
    hit = phrase_index.words_covered(F.col("matches"))
    found = found.select("doc_id", "n_words", hit.alias("n_hit"), items.alias("items"), "matches", F.array_except(loose, items).alias("loose_items"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "matches",
        "loose_items",
    )


#: Labelled documents that a classifier is fitted on, and the longest of them, in characters.
FITTED_ON, LONGEST_FITTED = 6_000, 50_000


def quality_network(docs: DataFrame, labels: DataFrame) -> byte_network.ByteNetwork:
    """A quality network that has seen no held-out document."""
    texts, marks = labelled_sample(docs, labels.where(~held_out(F.col("doc_id"))), ["quality"], FITTED_ON, LONGEST_FITTED)
    return byte_network.fit(texts, [int(mark) for (mark,) in marks])


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all ids, on which the quality scores are judged."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    network = quality_network(docs, table(spark, data_dir, "labels"))
    scored = byte_network.with_score(docs, network, keep_text=False)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is junk, and then toxic.

    The labels mark these two categories.  The fixed fifth of ids that judges the quality
    scores is left out of fitting here as well.
    """
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    marks = labels.where(~held_out(F.col("doc_id"))).withColumn("junk", 1 - F.col("quality"))
    texts, known = labelled_sample(docs, marks, ["junk", "toxic"], FITTED_ON, LONGEST_FITTED)
    chain = toxicity.fit_chain(texts, np.array(known, dtype=float).reshape(-1, 2))
    scored = toxicity.with_categories(docs, chain, ["junk_score", "toxic_score"])
    return scored.withColumn("toxic", (F.col("toxic_score") >= 0.5).cast("int"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that repeat an earlier line exactly or nearly, over all documents."""
    return line_duplicates.duplicate_lines(table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats an earlier passage of twenty words or more."""
    kept = passages.without_repeated_passages(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that answer each benchmark item best, by the words they share."""
    return ball_search.best_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen-byte codes of all vectors, and how far each is from what its code stands for."""
    vectors = table(spark, data_dir, "embeddings").select("vec_id", "label", "embedding")
    books = vector_codes.fit_codebooks(vectors)
    coded = stored(vector_codes.with_codes(vectors, books), "vector-codes")
    coded = vector_codes.with_group_total(coded, "label", "error", "label_error", salt_by="vec_id")
    return coded.select("vec_id", "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256"), "label")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into word pieces and decode them again; digests of both."""
    model = word_pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    coded = word_pieces.with_ids(table(spark, data_dir, "documents").select("doc_id", "text"), model)
    back = word_pieces.with_texts(coded, model, keep_ids=True)
    return back.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
