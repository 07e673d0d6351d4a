"""A bounded sample of labelled texts for fitting small models on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, columns: list[str], rows: int, longest: int) -> tuple[list[str], list[tuple]]:
    """Texts and labels of at most ``rows`` labelled documents of up to ``longest`` characters.

    Which ones is decided by a hash of their id, so reruns agree.  Only the labels are
    ordered; the texts are read once and filtered by the few ids chosen.  Rows with a null
    among ``columns`` are not used.
    """
    known = labels.select(F.col("doc_id").alias("labelled_id"), *columns).dropna()
    chosen = F.broadcast(known.orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(rows))
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where(F.length("text") <= longest)
    found = found.join(chosen, F.col("doc_id") == F.col("labelled_id")).select("doc_id", "text", *columns).collect()
    found.sort(key=lambda row: (row["doc_id"], row["text"]))
    return [row["text"] for row in found], [tuple(row[2:]) for row in found]
