"""Classification report: per-class precision, recall, F1 and support, plus averages.

Works on any frame with a truth and a prediction column.  Only the (truth, prediction)
count table - at most K x K rows - is carried past the first aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ["row", "precision", "recall", "f1", "support"]


def _ratio(num, den):
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def _row(name: str, p: str, r: str, f1: str):
    return F.struct(
        F.lit(name).alias("row"),
        F.col(p).alias("precision"),
        F.col(r).alias("recall"),
        F.col(f1).alias("f1"),
        F.col("total").cast("long").alias("support"),
    )


def classification_report(df: DataFrame, truth: str, prediction: str) -> DataFrame:
    """Rows: one per class seen in truth or predictions, then accuracy, macro avg, weighted avg.

    Rows with a NULL truth are left out.  0/0 ratios are 0.  The accuracy row carries
    the share correct in ``f1`` and NULL precision and recall.
    """
    pairs = (
        df.where(F.col(truth).isNotNull())
        .groupBy(F.col(truth).alias("t"), F.col(prediction).alias("p"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_class = (
        pairs.select(
            F.explode(
                F.array(
                    F.struct(F.col("t").alias("c"), F.col("n").alias("true_n"), F.lit(0).cast("long").alias("pred_n"),
                             F.when(F.col("t") == F.col("p"), F.col("n")).otherwise(0).alias("tp")),
                    F.struct(F.col("p").alias("c"), F.lit(0).cast("long").alias("true_n"), F.col("n").alias("pred_n"),
                             F.lit(0).cast("long").alias("tp")),
                )
            ).alias("s")
        )
        .select("s.*")
        .where(F.col("c").isNotNull())
        .groupBy("c")
        .agg(F.sum("true_n").alias("support"), F.sum("pred_n").alias("pred_n"), F.sum("tp").alias("tp"))
        .withColumn("precision", _ratio(F.col("tp"), F.col("pred_n")))
        .withColumn("recall", _ratio(F.col("tp"), F.col("support")))
        .withColumn(
            "f1",
            F.when(F.col("precision") + F.col("recall") == 0, F.lit(0.0)).otherwise(
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))
            ),
        )
    )
    classes = per_class.select(
        F.col("c").alias("row"), "precision", "recall", "f1", F.col("support").cast("long").alias("support")
    )
    total = F.sum("support")
    summary = per_class.agg(
        total.alias("total"),
        F.sum("tp").alias("correct"),
        F.avg("precision").alias("macro_p"),
        F.avg("recall").alias("macro_r"),
        F.avg("f1").alias("macro_f1"),
        (F.sum(F.col("precision") * F.col("support")) / total).alias("w_p"),
        (F.sum(F.col("recall") * F.col("support")) / total).alias("w_r"),
        (F.sum(F.col("f1") * F.col("support")) / total).alias("w_f1"),
    )
    null = F.lit(None).cast("double")
    averages = summary.select(
        F.inline(
            F.array(
                F.struct(F.lit("accuracy").alias("row"), null.alias("precision"), null.alias("recall"),
                         _ratio(F.col("correct"), F.col("total")).alias("f1"), F.col("total").cast("long").alias("support")),
                _row("macro avg", "macro_p", "macro_r", "macro_f1"),
                _row("weighted avg", "w_p", "w_r", "w_f1"),
            )
        )
    )
    return classes.unionByName(averages)


def classification_report_sql(relation: str, truth: str, prediction: str) -> str:
    """SQL statement of the result (DuckDB dialect) of ``classification_report`` over ``relation``."""
    return f"""
WITH d AS (SELECT {truth} AS t, {prediction} AS p FROM ({relation}) WHERE {truth} IS NOT NULL),
c AS (SELECT t AS c FROM d UNION SELECT p FROM d WHERE p IS NOT NULL),
k AS (
  SELECT c.c,
         (SELECT count(*) FROM d WHERE d.t = c.c) AS support,
         (SELECT count(*) FROM d WHERE d.p = c.c) AS pred_n,
         (SELECT count(*) FROM d WHERE d.t = c.c AND d.p = c.c) AS tp
  FROM c),
m AS (
  SELECT c, support, tp,
         CASE WHEN pred_n = 0 THEN 0.0 ELSE tp / pred_n END AS precision,
         CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall
  FROM k),
r AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m)
SELECT c AS row, precision, recall, f1, support FROM r
UNION ALL SELECT 'accuracy', NULL, NULL, sum(tp) / sum(support), sum(support) FROM r
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM r
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), sum(support) FROM r
"""
