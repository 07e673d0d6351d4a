"""Helpers shared by the ready-made queries."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from roadlens.sources.lake import Lake, write_table


def session_lake(spark: SparkSession) -> Lake:
    """The area of the shared folder that belongs to this Spark application.

    Ready-made queries keep their tables, fitted models and stream checkpoints here, so
    queries of one application share them (a model is fitted once) while another
    application never resumes a stream or reuses a model made by different code.
    """
    app = spark.conf.get("spark.app.id", None) or "default"
    return Lake.from_session(spark).child(f"sessions/{app}")


def lake_for(spark: SparkSession, query: str) -> Lake:
    """The shared-folder area that one query writes to."""
    return session_lake(spark).child(query)


def fresh_lake(spark: SparkSession, query: str) -> Lake:
    """A new area for one run of a query, so that no later run replaces what it returned."""
    return lake_for(spark, query).child(uuid.uuid4().hex)


def written(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table below ``path`` and return the table read back.

    Reading back the written table also cuts the lineage: later steps scan stored files
    instead of recomputing the plan.
    """
    path = f"{path}/{uuid.uuid4().hex}"
    write_table(df, path, partition_by)
    return spark.read.parquet(path)
