"""Mix sources to target weights by repeating or thinning whole documents.

Tokens are counted per source, each source gets a target from its weight, and a document is
taken floor(rate) times, where rate is its source's target over its size, plus one more copy
with a probability equal to the remaining fraction.  That copy is a draw of the document's own,
made by hashing its id with a seed.  Each source tries a few seeds and keeps the one that lands
nearest to its target, so a few very long documents do not decide how near it comes.  A rerun
takes the same copies.

Defined results: a null or empty text has no words and changes no target; rows without a
source form a source of their own, the last in order; rows with the same id and size share
their draw; an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.stages import stored

#: A word is anything between white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in code-point order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: No source is repeated more often than this.
MOST_REPEATS = 3
#: Seeds that each source tries.
SEEDS = 64


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_REPEATS) -> DataFrame:
    """The words to take from each source.

    ``sizes`` has ``source`` and ``size``.  The targets share the total of all sizes by
    weight.  A target stops at ``most`` times its source's size, and what it leaves over is
    shared again by weight.  Sources are filled in the order in which they reach that cap,
    which gives the final shares in one pass over the table of sources.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights))) + 1
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place.cast("int")))
    sources = sources.withColumn("cap", most * F.col("source_size"))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    sources = sources.withColumn("level", left / F.sum("weight").over(onwards))
    sources = sources.withColumn("open", F.col("cap") > F.col("level") * F.col("weight"))
    level = F.max(F.when(F.col("open"), F.col("level"))).over(everything)
    target = F.when(F.col("open"), level * F.col("weight")).otherwise(F.col("cap"))
    return sources.select("source", "source_size", target.cast("double").alias("target"))


def _draw(number: Column) -> Column:
    """The draw of a document under a numbered seed, evenly spread from 0 to below 1."""
    return F.pmod(F.xxhash64(number, "doc_id", "size"), F.lit(2**52)) / 2**52


def _of_source(docs: DataFrame, sources: DataFrame) -> DataFrame:
    sources = sources.withColumnRenamed("source", "_of_source")
    return docs.join(sources, F.col("source").eqNullSafe(F.col("_of_source")), "left").drop("_of_source")


def copies_to_take(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 7) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to documents with ``doc_id``, ``source``, ``size``.

    The tables of sources are stored, so Spark knows their size when it picks the join.
    """
    sizes = docs.select("doc_id", "source", "size")
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    targets = source_targets(sizes, weights).withColumn("_whole", F.floor(rate)).withColumn("_part", rate - F.col("_whole"))
    targets = stored(targets, "source-targets")
    numbers = range(seed * SEEDS, (seed + 1) * SEEDS)
    extra = [F.sum(F.when(_draw(F.lit(n)) < F.col("_part"), F.col("size")).otherwise(0)).alias(f"_{n}") for n in numbers]
    tried = _of_source(sizes, targets).groupBy("source").agg(*extra)
    wanted = F.col("_part") * F.col("source_size")
    tries = F.array(*[F.struct(F.abs(F.col(f"_{n}") - wanted).alias("off"), F.lit(n).alias("seed")) for n in numbers])
    chosen = _of_source(tried, targets).select("source", "source_size", "target", "_whole", "_part", F.array_min(tries)["seed"].alias("_seed"))
    docs = _of_source(docs, stored(chosen, "source-seeds"))
    copies = F.col("_whole") + (_draw(F.col("_seed")) < F.col("_part")).cast("int")
    return docs.withColumn("copies", copies.cast("int")).drop("_whole", "_part", "_seed")


def mixed(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 7) -> DataFrame:
    """The mixture itself: every document as often as it is taken, with its own columns."""
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), whole)
    taken = copies_to_take(rows, weights, seed).where("copies > 0")
    return taken.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")
