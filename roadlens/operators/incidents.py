"""Hard braking, harsh acceleration and high vibration as incidents instead of single seconds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.operators.features import time_bucket
from roadlens.settings import DEFAULT_THRESHOLDS, DEFAULT_TIME_BUCKET_SECONDS, Thresholds

#: Samples farther apart than this belong to different incidents.
LONGEST_GAP_SECONDS = 1


def drive_events(
    df: DataFrame,
    th: Thresholds = DEFAULT_THRESHOLDS,
    longest_gap: int = LONGEST_GAP_SECONDS,
    bucket_seconds: int = DEFAULT_TIME_BUCKET_SECONDS,
) -> DataFrame:
    """One row per incident: its type, first and last sample, number of samples and peak.

    An incident is a longest run of a vehicle's samples above the cut-off, without a pause.
    Rows of one vehicle and time are one sample, at the greatest value they give.  Runs are
    found within (vehicle, period), so a busy vehicle is spread over many tasks, and those that
    touch across a period's end are joined afterwards.
    """
    signals = {
        "hard_brake": ("braking_force", th.hard_brake),
        "harsh_accel": ("acceleration", th.harsh_accel),
        "high_vibration": ("vibration_g", th.high_vibration),
    }
    gap = F.make_dt_interval(secs=F.lit(longest_gap))
    rows = df.where("vehicle_id is not null and timestamp is not null").withColumn("_bucket", time_bucket(bucket_seconds))
    rows = rows.repartition("vehicle_id", "_bucket").groupBy("vehicle_id", "_bucket", "timestamp")
    samples = rows.agg(*[F.max(signal).alias(kind) for kind, (signal, _) in signals.items()])

    in_time = Window.partitionBy("vehicle_id", "_bucket").orderBy("timestamp")
    before = F.lag(F.struct("timestamp", *signals)).over(in_time)
    samples = samples.withColumns({"_before": before, "_last": F.lead("timestamp").over(in_time).isNull()})
    near = F.col("timestamp") <= F.col("_before.timestamp") + gap
    kinds = [
        F.struct(
            F.lit(kind).alias("event_type"),
            F.col(kind).alias("value"),
            F.coalesce(F.col(kind) > limit, F.lit(False)).alias("above"),
            F.coalesce(near & (F.col(f"_before.{kind}") > limit), F.lit(False)).alias("goes_on"),
        )
        for kind, (_, limit) in signals.items()
    ]
    above = samples.select("vehicle_id", "_bucket", "timestamp", F.col("_before").isNull().alias("_first"), "_last", F.inline(F.array(*kinds)))
    above = above.where("above")

    run = F.sum((~F.col("goes_on")).cast("int")).over(Window.partitionBy("vehicle_id", "_bucket", "event_type").orderBy("timestamp"))
    parts = above.withColumn("_run", run).groupBy("vehicle_id", "event_type", "_bucket", "_run")
    parts = parts.agg(
        F.min("timestamp").alias("start"),
        F.max("timestamp").alias("end"),
        F.count("*").alias("samples"),
        F.max("value").alias("peak"),
        F.bool_or("_first").alias("opens"),
        F.bool_or("_last").alias("closes"),
    )
    in_order = Window.partitionBy("vehicle_id", "event_type").orderBy("start")
    joined = F.col("opens") & F.lag("closes").over(in_order) & (F.col("start") <= F.lag("end").over(in_order) + gap)
    parts = parts.withColumn("_new", (~F.coalesce(joined, F.lit(False))).cast("int"))
    return (
        parts.withColumn("_event", F.sum("_new").over(in_order))
        .groupBy("vehicle_id", "event_type", "_event")
        .agg(
            F.min("start").alias("event_start"),
            F.max("end").alias("event_end"),
            F.sum("samples").alias("samples"),
            F.max("peak").alias("peak"),
        )
        .drop("_event")
    )


DRIVE_EVENTS_SQL = """
WITH samples AS (
    SELECT vehicle_id, timestamp, max(braking_force) AS hard_brake, max(acceleration) AS harsh_accel, max(vibration_g) AS high_vibration
    FROM telemetry WHERE vehicle_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY vehicle_id, timestamp
), long AS (
    SELECT vehicle_id, timestamp, 'hard_brake' AS event_type, hard_brake AS value, coalesce(hard_brake > 3.0, false) AS above FROM samples
    UNION ALL SELECT vehicle_id, timestamp, 'harsh_accel', harsh_accel, coalesce(harsh_accel > 2.5, false) FROM samples
    UNION ALL SELECT vehicle_id, timestamp, 'high_vibration', high_vibration, coalesce(high_vibration > 2.0, false) FROM samples
), marked AS (
    SELECT *, CASE WHEN lag(above) OVER w AND timestamp - lag(timestamp) OVER w <= INTERVAL 1 SECOND THEN 0 ELSE 1 END AS starts
    FROM long WINDOW w AS (PARTITION BY vehicle_id, event_type ORDER BY timestamp)
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY vehicle_id, event_type ORDER BY timestamp) AS run FROM marked WHERE above
)
SELECT vehicle_id, event_type, min(timestamp) AS event_start, max(timestamp) AS event_end, count(*) AS samples, max(value) AS peak
FROM numbered GROUP BY vehicle_id, event_type, run
"""
