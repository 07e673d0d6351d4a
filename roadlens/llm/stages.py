"""Intermediate tables and groups of connected ids, shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.sources.lake import Lake


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path in the session's shared folder, below a folder of this application's own."""
    app = spark.sparkContext.applicationId
    return f"{Lake.from_session(spark).root}/corpus/{app}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh table in the session's shared folder and read it back.

    The table cuts the lineage, so a lost executor costs a re-read and not a recomputation.
    Tables lie under ``<lake>/corpus/<application>`` and may be deleted once the
    application has ended.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _smaller_first(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def connected(links: DataFrame) -> DataFrame:
    """Groups of linked ids: columns ``id`` and ``component``, its smallest reachable id.

    ``links`` holds pairs ``a``, ``b``.  Distributed union-find by star contraction: in
    turn every id hands its larger, then its smaller neighbours to the smallest one it
    knows, until each group is a star around its smallest id.  Every step is two
    aggregating shuffles, so an id with very many links is never gathered in one place.
    Ids without a link are not listed.
    """
    edges = stored(_smaller_first(links), "links")
    seen = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.where("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b"))))
        )
        edges = stored(_smaller_first(smaller.select("col.*")), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    ends = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return ends.union(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def small_enough_to_broadcast(df: DataFrame, most_rows: int) -> bool:
    """Whether ``df`` holds at most ``most_rows`` rows; reads no more than that."""
    return df.limit(most_rows + 1).count() <= most_rows


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_id_ranges(docs: DataFrame, partitions: int | None = None) -> tuple[DataFrame, int]:
    """Number documents by ranges of ``doc_id``: column ``part``, from 0 for the smallest ids.

    Ranges hold about as many rows each; their number is returned too and defaults to the
    session's shuffle partitions.  Rows without an id come after all others.
    """
    partitions = partitions or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / partitions for i in range(1, partitions)]
    cuts = docs.where("doc_id is not null").approxQuantile("doc_id", shares, 0.2 / partitions) if shares else []
    cuts = F.lit(sorted({int(c) for c in cuts})).cast("array<long>") if cuts else F.array().cast("array<long>")
    passed = F.size(F.filter(cuts, lambda cut: F.coalesce(F.col("doc_id") >= cut, F.lit(True))))
    return docs.withColumn("part", passed), partitions
