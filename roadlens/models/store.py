"""Where fitted models are kept, and fitting each model once per input."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roadlens.models.classifiers import Fitted, LabelModel, split_labelled
from roadlens.sources.lake import is_complete


def input_digest(spark: SparkSession, df: DataFrame, tag: str = "") -> str:
    """Short digest of a scan's files (paths, sizes, modification times)."""
    files = sorted(df.inputFiles())
    parts = [tag]
    try:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for f in files:
            path = jvm.org.apache.hadoop.fs.Path(f)
            st = path.getFileSystem(conf).getFileStatus(path)
            parts.append(f"{f}:{st.getLen()}:{st.getModificationTime()}")
    except Exception:
        parts.extend(files)
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:12]


def fit_once(
    spark: SparkSession,
    path: str,
    data: DataFrame,
    fit: Callable[[DataFrame], Fitted],
    label: str,
    keys: list[str],
) -> Fitted:
    """Load the model stored at ``path``, or fit it on ``data`` and store it there.

    The split is recomputed from ``data`` either way; it depends only on the keys.
    """
    if is_complete(spark, f"{path}/labels"):
        model = LabelModel.load(spark, path)
        train, holdout = split_labelled(data, label, keys)
        return Fitted(model, train, holdout)
    fitted = fit(data)
    fitted.model.save(path)
    return fitted
