"""Command-line entry point, for ``spark-submit`` (ship the package with ``--py-files``)
or ``python -m roadlens.cli``.

    spark-submit --py-files roadlens.zip roadlens/cli.py batch \
        --telemetry s3://fleet/telemetry --lake s3://fleet/lake
    spark-submit --py-files roadlens.zip roadlens/cli.py stream --job alerts \
        --feed s3://fleet/feed --lake s3://fleet/lake

``batch`` runs the selected fleet stages (features, training, scoring; always in that
order).  With ``--uploads`` it first loads uploaded CSV files, ``--settings`` names a TOML file
of cut-offs and model settings, and ``--changed-only`` skips stages that are up to date.  ``stream`` runs one live-feed job, either continuously with a processing-time
trigger or, with ``--until-caught-up``, over everything available and then stops.
Streams keep their checkpoints under ``<lake>/streams/<job>``, so a restarted job
resumes from its last committed micro-batch.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from roadlens.jobs.fleet import STAGES, FleetRun, read_settings
from roadlens.schema import TELEMETRY_SCHEMA
from roadlens.settings import RunSettings
from roadlens.sources.lake import Lake
from roadlens.streaming import feed as st

STREAM_JOBS = ("dedup", "alerts", "event_features", "latest_state", "surface_style", "vibration_windows", "upsert")


def _writer(job: str, spark: SparkSession, folder: str, lake: Lake, files_per_trigger: int):
    stream = st.feed_stream(spark, folder, files_per_trigger)
    if job == "dedup":
        return stream.writeStream.foreachBatch(st.feed_copy_sink(lake.table("kept_messages"), lake.table("seen_messages")))
    if job == "alerts":
        return (
            st.hard_brake_candidates(stream)
            .writeStream.outputMode("update")
            .foreachBatch(st.hard_brake_alert_sink(lake.table("alerts"), lake.table("alert_progress")))
        )
    if job == "event_features":
        return (
            st.event_feature_updates(stream)
            .writeStream.outputMode("update")
            .foreachBatch(st.change_log_sink(lake.table("event_features_log")))
        )
    if job == "latest_state":
        return (
            st.latest_state_updates(stream)
            .writeStream.outputMode("update")
            .foreachBatch(st.change_log_sink(lake.table("latest_state_log")))
        )
    if job == "surface_style":
        return (
            st.surface_style_partials(stream)
            .writeStream.outputMode("complete")
            .foreachBatch(st.surface_style_sink(lake.table("surface_style_summary")))
        )
    if job == "vibration_windows":
        return stream.writeStream.foreachBatch(
            st.vibration_window_sink(
                lake.table("window_partials"), lake.table("watermarks"), closed_windows=lake.table("closed_windows")
            )
        )
    if job == "upsert":
        return stream.writeStream.foreachBatch(st.feed_upsert_sink(lake.table("telemetry"), lake.table("merge_staging")))
    raise ValueError(f"unknown stream job {job!r}")


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="roadlens")
    sub = parser.add_subparsers(dest="command", required=True)
    batch = sub.add_parser("batch", help="run fleet stages")
    source = batch.add_mutually_exclusive_group(required=True)
    source.add_argument("--telemetry", help="telemetry Parquet table")
    source.add_argument("--uploads", help="folder of uploaded telemetry CSV files")
    batch.add_argument("--settings", help="TOML file of cut-offs, wear weights and model settings")
    batch.add_argument("--changed-only", action="store_true", help="run only stages that are missing or out of date")
    batch.add_argument("--lake", required=True, help="shared folder for tables and models")
    batch.add_argument("--stages", nargs="+", default=list(STAGES), choices=STAGES)
    stream = sub.add_parser("stream", help="run one live-feed job")
    stream.add_argument("--job", required=True, choices=STREAM_JOBS)
    stream.add_argument("--feed", required=True, help="folder the feed files land in")
    stream.add_argument("--lake", required=True, help="shared folder for outputs and checkpoints")
    stream.add_argument("--files-per-trigger", type=int, default=st.DEFAULT_FILES_PER_TRIGGER)
    stream.add_argument("--trigger", default="1 minute", help="processing-time trigger interval")
    stream.add_argument("--until-caught-up", action="store_true", help="process what is available, then stop")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName(f"roadlens-{args.command}").getOrCreate()
    lake = Lake(args.lake.rstrip("/"))
    if args.command == "batch":
        settings = read_settings(spark, args.settings) if args.settings else RunSettings()
        if args.uploads:
            run = FleetRun.from_uploads(spark, args.uploads, lake, settings)
        else:
            run = FleetRun(spark, args.telemetry, lake, settings)
        run.refresh(args.stages) if args.changed_only else run.run(args.stages)
        if "scoring" in args.stages:
            spark.read.parquet(lake.table("wear_by_archetype")).show(truncate=False)
        return 0
    if args.job == "upsert":
        # A new lake starts with an empty telemetry table, which the feed then fills.
        st.init_table(spark, spark.createDataFrame([], TELEMETRY_SCHEMA), lake.table("telemetry"))
    writer = _writer(args.job, spark, args.feed, lake, args.files_per_trigger)
    writer = writer.option("checkpointLocation", lake.stream(args.job))
    if args.until_caught_up:
        query = writer.trigger(availableNow=True).start()
    else:
        query = writer.trigger(processingTime=args.trigger).start()
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
