"""roadlens: fleet telemetry analytics on Spark.

Per-second vehicle telemetry goes in; per-vehicle driving features, wear indices,
fleet reports, data-quality checks, Spark ML classifiers for usage archetype, road
surface and driving style, and live-feed streaming jobs come out.  Every step is a
Spark DataFrame plan, so the same code runs on a laptop and on a large cluster.

Layout:

* ``roadlens.schema`` / ``roadlens.settings`` - column lists, label domains, cut-offs.
* ``roadlens.functions`` - column expressions (event flags, wear indices, CSV cell parsing).
* ``roadlens.operators`` - DataFrame -> DataFrame building blocks (features, reports, ...).
* ``roadlens.sources`` - readers and writers (Parquet, CSV, uploaded CSV lines, tables).
* ``roadlens.models`` - Spark ML training, scoring and evaluation.
* ``roadlens.streaming`` - Structured Streaming jobs over the live feed.
* ``roadlens.jobs`` - batch jobs that chain the above and write their tables.
* ``roadlens.plans`` - ready-made queries over a folder of tables, ``(spark, data_dir) -> DataFrame``.
"""

__version__ = "0.1.0"
