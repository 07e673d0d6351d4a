"""Cut a corpus into shards that all hold the same mixture of sources.

Rows are shuffled within their source by a seeded hash and ranked; the rank as a fraction of
the source's rows puts all sources on one scale.  Sorted by that fraction, any stretch of
rows holds every source in proportion, so equal cuts give equal mixtures.  Ranks are counted
in buckets, so neither a large source nor the whole order passes through one task.

Defined results: shard sizes differ by one row at most; rows without a source form a source
of their own; a null text counts as empty; equal rows are placed separately; an empty table
stays empty; columns named ``shard`` or ``slot`` are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows ranked together in one task.
RANKED_TOGETHER = 50_000


def _numbered(rows: DataFrame, groups: list[str], bucket: Column, order: list[str], name: str) -> DataFrame:
    """Add the 1-based place of every row among its ``groups``, and their row count.

    ``bucket`` must rise with ``order``.  Only the counts of the buckets are ordered as a
    whole; rows are ordered inside their bucket.
    """
    rows = rows.withColumn("_bucket", bucket)
    keys = [*groups, "_bucket"]
    counts = rows.groupBy(*keys).agg(F.count("*").alias("_rows"))
    among = Window.partitionBy(*groups)
    before = among.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(
        *[F.col(k).alias(f"{k}_") for k in keys],
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"),
        F.sum("_rows").over(among).alias(f"{name}_of"),
    )
    same = [F.col(k).eqNullSafe(F.col(f"{k}_")) for k in keys]
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_place", place).join(counts, same).withColumn(name, F.col("_place") + F.col("_before")).drop(
        "_bucket", "_place", "_before", *[f"{k}_" for k in keys]
    )


def interleaved_shards(docs: DataFrame, shards: int = 40, seed: int = 11) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard) to documents.

    ``docs`` has ``doc_id`` and ``source`` and any other columns.
    """
    docs = docs.drop("shard", "slot")
    buckets = max(1, docs.count() // RANKED_TOGETHER)
    columns = [F.col(f"`{c}`") for c in docs.columns]
    content = F.xxhash64(*columns)
    number = F.pmod(F.xxhash64(F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), content)), F.lit(2**52))
    keys = [number.alias("_number"), content.alias("_content")]

    # Places are found without the texts, which then cross the network once.
    rows = docs.select(F.col("source").alias("_source"), *keys)
    rows = _numbered(rows, ["_source"], F.floor(F.col("_number") / 2**52 * buckets), ["_number", "_content"], "_rank")
    rows = rows.withColumn("_share", (F.col("_rank") - 0.5) / F.col("_rank_of"))
    rows = _numbered(rows, [], F.floor(F.col("_share") * buckets), ["_share", "_source", "_number", "_content"], "_position")
    shard = F.floor((F.col("_position") - 1) * shards / F.col("_position_of"))
    first = F.ceil(F.col("_shard") * F.col("_position_of") / shards)
    rows = rows.withColumn("_shard", shard.cast("int")).withColumn("_slot", (F.col("_position") - 1 - first).cast("long"))

    # Equal rows are sent as one, and each of their places takes it.
    documents = docs.select(F.struct(*columns).alias("document"), *keys).dropDuplicates(["_number", "_content"])
    placed = rows.select("_number", "_content", "_shard", "_slot").join(documents, ["_number", "_content"])
    return placed.select("document.*", F.col("_shard").alias("shard"), F.col("_slot").alias("slot"))
