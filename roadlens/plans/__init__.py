"""Ready-made queries over a folder of tables: ``fn(spark, data_dir) -> DataFrame``.

``data_dir`` holds ``telemetry.parquet``, ``telemetry_feed.parquet`` and
``telemetry_csv_lines.parquet``.  Queries that must leave tables behind write them
under the session's shared folder (see ``roadlens.sources.lake``), one sub-folder per
query, and return what they wrote.
"""
