"""A vehicle's driving over time: its trips, and its wear day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions import wear
from roadlens.operators.durability import most_frequent, sample_sums, summed_measures
from roadlens.operators.features import time_bucket
from roadlens.settings import DEFAULT_THRESHOLDS, DEFAULT_TIME_BUCKET_SECONDS, Thresholds

#: A pause longer than this ends a trip.
LONGEST_PAUSE_SECONDS = 300


def trip_segments(
    df: DataFrame, longest_pause: int = LONGEST_PAUSE_SECONDS, bucket_seconds: int = DEFAULT_TIME_BUCKET_SECONDS
) -> DataFrame:
    """One row per trip: its first and last sample time, samples and distance.

    Rows without a vehicle or a time belong to no trip.  Rows of one vehicle and time are one
    sample, at the greatest speed they name.  A sample stands for one second of driving.
    ``bucket_seconds`` bounds how much of one vehicle's history a single task sorts.
    """
    pause = F.make_dt_interval(secs=F.lit(longest_pause))
    rows = df.where("vehicle_id is not null and timestamp is not null")
    rows = rows.select("vehicle_id", "timestamp", "speed_kmh", time_bucket(bucket_seconds).alias("_bucket"))
    # Both the aggregate and the windows below can use this one partitioning.
    rows = rows.repartition("vehicle_id", "_bucket")
    samples = rows.groupBy("vehicle_id", "_bucket", "timestamp").agg(F.max("speed_kmh").alias("speed"))

    within = Window.partitionBy("vehicle_id", "_bucket").orderBy("timestamp")
    after_pause = F.col("timestamp") > F.lag("timestamp").over(within) + pause
    parts = samples.withColumn("_new", F.coalesce(after_pause.cast("int"), F.lit(0)))
    parts = parts.withColumn("_part", F.sum("_new").over(within)).groupBy("vehicle_id", "_bucket", "_part")
    parts = parts.agg(
        F.min("timestamp").alias("start"),
        F.max("timestamp").alias("end"),
        F.count("*").alias("samples"),
        F.sum(F.col("speed") / 3600).alias("distance"),
    )

    # Join the parts of a trip that runs over several buckets: a row per part, not per sample.
    in_order = Window.partitionBy("vehicle_id").orderBy("start")
    starts = F.coalesce(F.col("start") > F.lag("end").over(in_order) + pause, F.lit(True))
    trips = parts.withColumn("_new", starts.cast("int")).withColumn("_trip", F.sum("_new").over(in_order))
    return (
        trips.groupBy("vehicle_id", "_trip")
        .agg(
            F.min("start").alias("trip_start"),
            F.max("end").alias("trip_end"),
            F.sum("samples").alias("samples"),
            F.sum("distance").alias("distance_km"),
        )
        .drop("_trip")
    )


def trip_usage(
    samples: DataFrame,
    th: Thresholds = DEFAULT_THRESHOLDS,
    longest_pause: int = LONGEST_PAUSE_SECONDS,
    bucket_seconds: int = DEFAULT_TIME_BUCKET_SECONDS,
) -> DataFrame:
    """One row per trip: its most frequent predicted surface and style, and the wear it caused.

    ``samples`` carry ``predicted_surface`` and ``predicted_style``.  Trips are those of
    ``trip_segments``, over all their rows, repeats included.
    """
    labels = ["predicted_surface", "predicted_style"]
    pause = F.make_dt_interval(secs=F.lit(longest_pause))
    rows = samples.where("vehicle_id is not null and timestamp is not null").withColumn("_bucket", time_bucket(bucket_seconds))
    rows = rows.repartition("vehicle_id", "_bucket")
    within = Window.partitionBy("vehicle_id", "_bucket").orderBy("timestamp")
    after_pause = F.col("timestamp") > F.lag("timestamp").over(within) + pause
    rows = rows.withColumn("_new", F.coalesce(after_pause.cast("int"), F.lit(0))).withColumn("_part", F.sum("_new").over(within))
    groups = rows.groupBy("vehicle_id", "_bucket", "_part", *labels).agg(
        F.min("timestamp").alias("start"), F.max("timestamp").alias("end"), *sample_sums(th)
    )

    # A part of a trip has a group for each pair of labels; parts are numbered by trip.
    values = [c for c in groups.columns if c not in ("vehicle_id", "_bucket", "_part", "start", "end")]
    parts = groups.groupBy("vehicle_id", "_bucket", "_part").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.collect_list(F.struct(*values)).alias("_groups")
    )
    in_order = Window.partitionBy("vehicle_id").orderBy("start")
    starts = F.coalesce(F.col("start") > F.lag("end").over(in_order) + pause, F.lit(True))
    parts = parts.withColumn("_new", starts.cast("int")).withColumn("_trip", F.sum("_new").over(in_order))
    trips = parts.select("vehicle_id", "_trip", "start", "end", F.inline("_groups")).groupBy("vehicle_id", "_trip")
    trips = trips.agg(
        F.min("start").alias("trip_start"),
        F.max("end").alias("trip_end"),
        *summed_measures(),
        F.collect_list(F.struct(*labels, "n")).alias("_groups"),
    )
    return trips.select(
        "vehicle_id",
        "trip_start",
        "trip_end",
        F.col("total_seconds").alias("rows"),
        *[most_frequent(F.col("_groups"), label).alias(label) for label in labels],
        *[index.alias(name) for name, index in wear.wear_columns().items()],
    )


def vehicle_day_wear(df: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Suspension and brake wear of each vehicle on each calendar day it drove.

    An index is NULL on a day without a usable mean of its signal.
    """
    days = df.where("vehicle_id is not null and timestamp is not null").groupBy("vehicle_id", F.to_date("timestamp").alias("date"))
    days = days.agg(
        F.avg("vibration_g").alias("vibration"),
        F.avg("braking_force").alias("braking"),
        F.count_if(F.col("vibration_g") > th.high_vibration).alias("rough"),
        F.count_if(F.col("braking_force") > th.hard_brake).alias("hard"),
        F.count_if(F.col("speed_kmh") > th.high_speed).alias("fast"),
        F.count("*").alias("n"),
    )
    suspension = wear.suspension_wear(F.col("vibration"), F.col("rough") / F.col("n"), F.col("fast"), F.col("n"))
    brake = wear.brake_wear(F.col("braking"), F.col("hard") / F.col("n"))
    return days.select("vehicle_id", "date", suspension.alias("suspension_wear_idx"), brake.alias("brake_wear_idx"))


TRIP_SEGMENTS_SQL = """
WITH samples AS (
    SELECT vehicle_id, timestamp, max(speed_kmh) AS speed
    FROM telemetry
    WHERE vehicle_id IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY vehicle_id, timestamp
), marked AS (
    SELECT *, CASE WHEN timestamp - lag(timestamp) OVER (PARTITION BY vehicle_id ORDER BY timestamp)
                        <= INTERVAL 5 MINUTE THEN 0 ELSE 1 END AS starts
    FROM samples
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY vehicle_id ORDER BY timestamp) AS trip
    FROM marked
)
SELECT vehicle_id, min(timestamp) AS trip_start, max(timestamp) AS trip_end, count(*) AS samples,
       sum(speed / 3600) AS distance_km
FROM numbered
GROUP BY vehicle_id, trip
"""

VEHICLE_DAY_WEAR_SQL = """
WITH days AS (
    SELECT vehicle_id, CAST(timestamp AS DATE) AS date,
           2 * avg(vibration_g) + (5 * count(*) FILTER (vibration_g > 2.0) + 1.5 * count(*) FILTER (speed_kmh > 100)) / count(*) AS s,
           1.5 * avg(braking_force) + 8 * count(*) FILTER (braking_force > 3.0) / count(*) AS b
    FROM telemetry
    WHERE vehicle_id IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY 1, 2
)
SELECT vehicle_id, date,
       CASE WHEN s IS NOT NULL AND NOT isnan(s) THEN least(greatest(s, 0), 10) END AS suspension_wear_idx,
       CASE WHEN b IS NOT NULL AND NOT isnan(b) THEN least(greatest(b, 0), 10) END AS brake_wear_idx
FROM days
"""
