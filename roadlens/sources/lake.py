"""Where tables, models and stream checkpoints live.

A ``Lake`` is one shared folder (on a cluster: HDFS, S3, ABFS, ...).  Its root comes
from the Spark session, so jobs never guess a machine-local path:

1. the runtime setting ``roadlens.lake.dir``, if the caller set one;
2. otherwise ``<spark.checkpoint.dir>/roadlens``, the shared folder the cluster names
   for checkpoints.

Tables are Parquet folders under ``<root>/tables/<name>``, models under
``<root>/models/<name>``, stream checkpoints under ``<root>/streams/<name>``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

LAKE_DIR_SETTING = "roadlens.lake.dir"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's shared checkpoint folder, or None when none is set."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


@dataclass(frozen=True)
class Lake:
    root: str

    @classmethod
    def from_session(cls, spark: SparkSession) -> Lake:
        root = spark.conf.get(LAKE_DIR_SETTING, None)
        if not root:
            base = checkpoint_dir(spark)
            if not base:
                raise RuntimeError(
                    "No shared folder for tables: set the Spark setting "
                    f"'{LAKE_DIR_SETTING}' or 'spark.checkpoint.dir'."
                )
            root = base.rstrip("/") + "/roadlens"
        return cls(root.rstrip("/"))

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def model(self, name: str) -> str:
        return f"{self.root}/models/{name}"

    def stream(self, name: str) -> str:
        return f"{self.root}/streams/{name}"

    def child(self, name: str) -> Lake:
        """A lake nested under this one (one per job run or per query)."""
        return Lake(f"{self.root}/{name}")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite a Parquet table folder; only the listed partitions are replaced when
    ``partition_by`` is given and dynamic partition overwrite is on."""
    if partition_by:
        # Rebalance on the partition columns first, so each partition value is written by
        # a few tasks (AQE splits large ones) rather than by every task.
        df.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table."""
    try:
        jvm = spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hadoop_path))
    except Exception:
        try:
            spark.read.parquet(path).schema
            return True
        except Exception:
            return False


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its ``_SUCCESS`` marker exists)."""
    return table_exists(spark, path.rstrip("/") + "/_SUCCESS")
