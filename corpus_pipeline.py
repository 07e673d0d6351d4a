"""From raw documents to training shards.

Five stages, each a function of (spark, docs, data_dir) that works on what the one before it
kept: junk goes, one document of each near-duplicate group stays, documents that hold
benchmark passages go, sources are mixed to their target weights, and the mixture is cut into
equal shards.  Each result is written as a table, so a lost executor never repeats a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm import byte_network, mixing, near_duplicates, phrase_index, queries, sharding
from roadlens.llm.stages import stored, table

#: Documents less likely than this to be of good quality go.
LEAST_QUALITY = 0.3
SHARDS = 40


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    network = queries.quality_network(docs, table(spark, data_dir, "labels"))
    return byte_network.with_score(docs, network).where(F.col("score") >= LEAST_QUALITY).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    groups = near_duplicates.near_duplicates(docs, shingle_words=5, percent=80)
    return docs.join(groups.where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    # A row without an id is known by its text.
    key = F.struct("doc_id", F.xxhash64("text")).alias("key")
    found = phrase_index.search(phrase_index.build_index(docs.select(key, "text")), table(spark, data_dir, "benchmark"))
    leaked = stored(found.where(F.size("matches") > 0).select("key.*").toDF("leaked_id", "leaked_text").distinct(), "leaked")
    same = F.col("doc_id").eqNullSafe(F.col("leaked_id")) & (F.xxhash64("text") == F.col("leaked_text"))
    return docs.join(leaked, same, "left_anti")


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixing.mixed(docs)


def equal_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return sharding.interleaved_shards(docs, SHARDS)


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark_passages),
    ("source mixture", mixed_sources),
    ("sharding", equal_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
