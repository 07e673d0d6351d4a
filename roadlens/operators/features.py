"""Per-sample flags, jerk, and per-vehicle trip and event features.

Grain and semantics:

* Labels and ids are compared as stored; a NULL key forms its own group.
* Every sample counts, repeated rows included.  One sample stands for one second.
* Jerk is a sample's acceleration minus that of the vehicle's previous sample in
  time order, over the vehicle's whole history (across label groups).

Scale notes.  A plain ``lag().over(partitionBy("vehicle_id"))`` sends one vehicle's
whole history to one task, which fails when one vehicle holds a large share of the
fleet's rows.  ``with_jerk`` instead windows over (vehicle, time bucket) and carries
the last sample of each bucket into the next non-empty bucket, so a hot vehicle is
spread over as many tasks as it has buckets and the big data crosses the network once.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions import flags
from roadlens.schema import (
    EVENT_FEATURE_COLUMNS,
    GROUP_KEYS,
    TELEMETRY_COLUMNS,
    TRIP_MEASURES,
    VEHICLE_FEATURE_COLUMNS,
)
from roadlens.settings import DEFAULT_THRESHOLDS, DEFAULT_TIME_BUCKET_SECONDS, Thresholds

# Order of a vehicle's samples: time first (NULL first), then the sample values, so
# that samples sharing a timestamp still get one reproducible order.
SAMPLE_ORDER = [
    "timestamp",
    "acceleration",
    "speed_kmh",
    "braking_force",
    "vibration_g",
    "engine_rpm",
    "throttle_pct",
    "fuel_rate_lph",
    "archetype",
    "road_surface",
    "driving_style",
]


def with_event_flags(df: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Add hard_brake, harsh_accel, high_vibration (0/1, NULL for a NULL signal)."""
    return df.withColumns(flags.event_flag_columns(th))


def with_speed_bands(df: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Add fast (speed > 100) and idle (speed < 5) as 0/1; NULL speed gives 0."""
    return df.withColumns(flags.speed_band_columns(th))


def with_flags_and_bands(df: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Event flags and speed bands together, with caller-chosen cut-offs."""
    return df.withColumns({**flags.event_flag_columns(th), **flags.speed_band_columns(th)})


def with_date(df: DataFrame) -> DataFrame:
    """Add the calendar date of the (zone-less) timestamp."""
    return df.withColumn("date", F.to_date(F.col("timestamp")))


_EPOCH = "1970-01-01 00:00:00"  # text, so that no time zone applies


def time_bucket(seconds: int = DEFAULT_TIME_BUCKET_SECONDS, column: str = "timestamp") -> Column:
    """Whole ``seconds``-long periods since 1970 of a zone-less timestamp (NULL stays NULL)."""
    elapsed = F.timestamp_diff("SECOND", F.lit(_EPOCH).cast("timestamp_ntz"), F.col(column))
    return F.floor(elapsed / F.lit(seconds))


def with_jerk(df: DataFrame, bucket_seconds: int = DEFAULT_TIME_BUCKET_SECONDS, out: str = "jerk") -> DataFrame:
    """Add ``out`` = acceleration minus the vehicle's previous acceleration in time order.

    NULL on a vehicle's first sample or when either value is NULL; NaN propagates.
    ``bucket_seconds`` bounds how much of one vehicle's history a single task sorts.
    """
    cols = df.columns
    b = df.withColumn("_bucket", time_bucket(bucket_seconds))

    # Last acceleration of each non-empty (vehicle, bucket) in sample order: the
    # largest (timestamp, acceleration) pair, the same row the window below puts last.
    # Partial aggregation keeps this cheap however many samples a bucket holds.
    last = b.groupBy("vehicle_id", "_bucket").agg(
        F.max_by("acceleration", F.struct("timestamp", "acceleration")).alias("acceleration")
    )
    # Carry it into the vehicle's next non-empty bucket.  This window holds one row
    # per bucket, so its size is bounded by the vehicle's time span, not its volume.
    by_bucket = Window.partitionBy("vehicle_id").orderBy(F.col("_bucket").asc_nulls_first())
    carry = (
        last.withColumn("_next", F.lead("_bucket").over(by_bucket))
        .where(F.col("_next").isNotNull())
        .select("vehicle_id", F.col("_next").alias("_bucket"), "acceleration", F.lit(True).alias("_carry"))
    )
    rows = b.withColumn("_carry", F.lit(False)).unionByName(carry, allowMissingColumns=True)
    # Rows that arrive partitioned by vehicle alone would satisfy the window below and leave
    # a busy vehicle in one task.
    rows = rows.repartition("vehicle_id", "_bucket")
    within = Window.partitionBy("vehicle_id", "_bucket").orderBy(
        F.col("_carry").desc(), *[F.col(c).asc_nulls_first() for c in SAMPLE_ORDER]
    )
    return (
        rows.withColumn(out, F.col("acceleration") - F.lag("acceleration").over(within))
        .where(~F.col("_carry"))
        .select(*cols, out)
    )


def _trip_measure_exprs(th: Thresholds) -> list[Column]:
    return [
        F.avg("speed_kmh").alias("mean_speed"),
        F.stddev_samp("speed_kmh").alias("std_speed"),
        F.max("speed_kmh").alias("max_speed"),
        F.avg("acceleration").alias("mean_accel"),
        F.stddev_samp("acceleration").alias("std_accel"),
        F.avg("braking_force").alias("mean_brake"),
        F.max("braking_force").alias("max_brake"),
        F.avg("vibration_g").alias("mean_vibration"),
        F.max("vibration_g").alias("max_vibration"),
        F.avg("engine_rpm").alias("mean_rpm"),
        F.avg("throttle_pct").alias("mean_throttle"),
        F.avg("fuel_rate_lph").alias("mean_fuel_rate"),
        F.count_if(F.col("speed_kmh") > F.lit(th.high_speed)).alias("secs_over_100"),
        F.count_if(F.col("speed_kmh") < F.lit(th.idle_speed)).alias("secs_idle"),
        F.avg("jerk").alias("mean_jerk"),
        F.stddev_samp("jerk").alias("std_jerk"),
    ]


def _event_sum_exprs(th: Thresholds) -> list[Column]:
    # sum() of a 0/1 flag is NULL when every value of the signal is NULL.
    return [
        F.sum(flags.hard_brake(th)).alias("hard_brake_events"),
        F.sum(flags.harsh_accel(th)).alias("harsh_accel_events"),
        F.sum(flags.high_vibration(th)).alias("high_vibration_events"),
        F.count(F.lit(1)).alias("total_seconds"),
    ]


def _rates(df: DataFrame) -> DataFrame:
    n = F.col("total_seconds").cast("double")
    return df.withColumns(
        {
            "hard_brake_rate": F.try_divide(F.col("hard_brake_events").cast("double"), n),
            "harsh_accel_rate": F.try_divide(F.col("harsh_accel_events").cast("double"), n),
            "high_vib_rate": F.try_divide(F.col("high_vibration_events").cast("double"), n),
        }
    )


def trip_features(
    df: DataFrame,
    th: Thresholds = DEFAULT_THRESHOLDS,
    keys: list[str] | None = None,
    bucket_seconds: int = DEFAULT_TIME_BUCKET_SECONDS,
) -> DataFrame:
    """Sixteen driving measures per (vehicle_id, archetype, road_surface, driving_style).

    Means and deviations skip NULLs; deviations are sample deviations (NULL below two
    values).  Jerk runs over each vehicle's whole history before grouping.
    """
    keys = keys or GROUP_KEYS
    return with_jerk(df, bucket_seconds).groupBy(*keys).agg(*_trip_measure_exprs(th))


def event_features(df: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Per vehicle: event counts, total samples and event rates."""
    return _rates(df.groupBy("vehicle_id").agg(*_event_sum_exprs(th))).select(
        "vehicle_id", *EVENT_FEATURE_COLUMNS
    )


def event_rates(df: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Per vehicle: the share of samples that are hard-brake, harsh-accel and high-vibration events."""
    return event_features(df, th).select("vehicle_id", "hard_brake_rate", "harsh_accel_rate", "high_vib_rate")


def vehicle_features(df: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS, bucket_seconds: int = DEFAULT_TIME_BUCKET_SECONDS) -> DataFrame:
    """The 27-column feature table: trip features plus the vehicle's event features.

    Planned as one scan: event counts are summed per label group inside the trip
    aggregate, then totalled per vehicle with a window over the (small) aggregated
    rows.  That equals a left join of trip features with per-vehicle event features,
    including NULL event columns for the NULL-id group.
    """
    per_group = with_jerk(df, bucket_seconds).groupBy(*GROUP_KEYS).agg(
        *_trip_measure_exprs(th), *_event_sum_exprs(th)
    )
    vehicle = Window.partitionBy("vehicle_id")
    no_id = F.col("vehicle_id").isNull()
    totals = {
        c: F.when(no_id, F.lit(None).cast("long")).otherwise(F.sum(c).over(vehicle))
        for c in ["hard_brake_events", "harsh_accel_events", "high_vibration_events", "total_seconds"]
    }
    return _rates(per_group.withColumns(totals)).select(*VEHICLE_FEATURE_COLUMNS)


def vehicle_features_by_join(
    df: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS, bucket_seconds: int = DEFAULT_TIME_BUCKET_SECONDS
) -> DataFrame:
    """Same table as ``vehicle_features``, built as trip features left-joined to event features."""
    trips = trip_features(df, th, bucket_seconds=bucket_seconds)
    events = event_features(df, th)
    return trips.join(events, "vehicle_id", "left").select(*VEHICLE_FEATURE_COLUMNS)


def daily_vehicle_activity(df: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Per vehicle and calendar day: samples, event counts and speed-band seconds.

    Counts treat a NULL signal as no event (0), unlike the per-vehicle event sums.
    """
    return (
        df.groupBy("vehicle_id", F.to_date("timestamp").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("total_seconds"),
            F.count_if(F.col("braking_force") > F.lit(th.hard_brake)).alias("hard_brake_events"),
            F.count_if(F.col("acceleration") > F.lit(th.harsh_accel)).alias("harsh_accel_events"),
            F.count_if(F.col("vibration_g") > F.lit(th.high_vibration)).alias("high_vibration_events"),
            F.count_if(F.col("speed_kmh") > F.lit(th.high_speed)).alias("secs_over_100"),
            F.count_if(F.col("speed_kmh") < F.lit(th.idle_speed)).alias("secs_idle"),
        )
    )


def telemetry_count(df: DataFrame) -> DataFrame:
    """One row: the number of samples, every row counted."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def project_telemetry(df: DataFrame) -> DataFrame:
    """The 12 telemetry columns in storage order."""
    return df.select(*TELEMETRY_COLUMNS)


__all__ = [
    "SAMPLE_ORDER",
    "TRIP_MEASURES",
    "daily_vehicle_activity",
    "event_features",
    "event_rates",
    "project_telemetry",
    "telemetry_count",
    "time_bucket",
    "trip_features",
    "vehicle_features",
    "vehicle_features_by_join",
    "with_date",
    "with_event_flags",
    "with_flags_and_bands",
    "with_jerk",
    "with_speed_bands",
]


# ---------------------------------------------------------------------------
# SQL statements of what the operators above return (DuckDB dialect, over a view
# named ``telemetry``).  The tests run these next to the Spark plans.
# ---------------------------------------------------------------------------

_SAMPLE_ORDER_SQL = ", ".join(f"{c} NULLS FIRST" for c in SAMPLE_ORDER)

JERK_SQL = f"""
SELECT *, acceleration - LAG(acceleration) OVER (
         PARTITION BY vehicle_id ORDER BY {_SAMPLE_ORDER_SQL}) AS jerk
FROM telemetry
"""

TRIP_FEATURES_SQL = f"""
WITH j AS ({JERK_SQL})
SELECT vehicle_id, archetype, road_surface, driving_style,
       avg(speed_kmh) AS mean_speed, stddev_samp(speed_kmh) AS std_speed, max(speed_kmh) AS max_speed,
       avg(acceleration) AS mean_accel, stddev_samp(acceleration) AS std_accel,
       avg(braking_force) AS mean_brake, max(braking_force) AS max_brake,
       avg(vibration_g) AS mean_vibration, max(vibration_g) AS max_vibration,
       avg(engine_rpm) AS mean_rpm, avg(throttle_pct) AS mean_throttle, avg(fuel_rate_lph) AS mean_fuel_rate,
       count(*) FILTER (WHERE speed_kmh > 100) AS secs_over_100,
       count(*) FILTER (WHERE speed_kmh < 5) AS secs_idle,
       avg(jerk) AS mean_jerk, stddev_samp(jerk) AS std_jerk
FROM j
GROUP BY vehicle_id, archetype, road_surface, driving_style
"""

EVENT_FEATURES_SQL = """
WITH c AS (
  SELECT vehicle_id,
         CAST(sum(CAST(braking_force > 3.0 AS INTEGER)) AS BIGINT) AS hard_brake_events,
         CAST(sum(CAST(acceleration > 2.5 AS INTEGER)) AS BIGINT) AS harsh_accel_events,
         CAST(sum(CAST(vibration_g > 2.0 AS INTEGER)) AS BIGINT) AS high_vibration_events,
         count(*) AS total_seconds
  FROM telemetry GROUP BY vehicle_id)
SELECT *, hard_brake_events / total_seconds AS hard_brake_rate,
       harsh_accel_events / total_seconds AS harsh_accel_rate,
       high_vibration_events / total_seconds AS high_vib_rate
FROM c
"""

EVENT_RATES_SQL = f"""
SELECT vehicle_id, hard_brake_rate, harsh_accel_rate, high_vib_rate FROM ({EVENT_FEATURES_SQL})
"""

VEHICLE_FEATURES_SQL = f"""
SELECT t.*, e.hard_brake_events, e.harsh_accel_events, e.high_vibration_events, e.total_seconds,
       e.hard_brake_rate, e.harsh_accel_rate, e.high_vib_rate
FROM ({TRIP_FEATURES_SQL}) t LEFT JOIN ({EVENT_FEATURES_SQL}) e ON t.vehicle_id = e.vehicle_id
"""

DERIVE_DATE_SQL = "SELECT *, CAST(timestamp AS DATE) AS date FROM telemetry"

EVENT_FLAGS_SQL = """
SELECT *, CAST(braking_force > 3.0 AS INTEGER) AS hard_brake,
       CAST(acceleration > 2.5 AS INTEGER) AS harsh_accel,
       CAST(vibration_g > 2.0 AS INTEGER) AS high_vibration
FROM telemetry
"""

SPEED_BANDS_SQL = """
SELECT *, CASE WHEN speed_kmh > 100 THEN 1 ELSE 0 END AS fast,
       CASE WHEN speed_kmh < 5 THEN 1 ELSE 0 END AS idle
FROM telemetry
"""

# Cut-offs of the custom run: brake 2.0, accel 1.5, vibration 1.0, high speed 90, idle 10.
EVENT_FLAGS_CUSTOM_SQL = """
SELECT *, CAST(braking_force > 2.0 AS INTEGER) AS hard_brake,
       CAST(acceleration > 1.5 AS INTEGER) AS harsh_accel,
       CAST(vibration_g > 1.0 AS INTEGER) AS high_vibration,
       CASE WHEN speed_kmh > 90 THEN 1 ELSE 0 END AS fast,
       CASE WHEN speed_kmh < 10 THEN 1 ELSE 0 END AS idle
FROM telemetry
"""

DAILY_VEHICLE_ACTIVITY_SQL = """
SELECT vehicle_id, CAST(timestamp AS DATE) AS date, count(*) AS total_seconds,
       count(*) FILTER (WHERE braking_force > 3.0) AS hard_brake_events,
       count(*) FILTER (WHERE acceleration > 2.5) AS harsh_accel_events,
       count(*) FILTER (WHERE vibration_g > 2.0) AS high_vibration_events,
       count(*) FILTER (WHERE speed_kmh > 100) AS secs_over_100,
       count(*) FILTER (WHERE speed_kmh < 5) AS secs_idle
FROM telemetry GROUP BY 1, 2
"""

TELEMETRY_COUNT_SQL = "SELECT count(*) AS rows FROM telemetry"

FEATURE_MATRIX_SQL = f"""
SELECT vehicle_id, archetype, road_surface, driving_style, archetype AS label,
       [{", ".join(f"CASE WHEN isnan(CAST({c} AS DOUBLE)) OR {c} IS NULL THEN 0.0 ELSE CAST({c} AS DOUBLE) END"
                   for c in [*TRIP_MEASURES, "hard_brake_rate", "harsh_accel_rate", "high_vib_rate"])}] AS features
FROM ({VEHICLE_FEATURES_SQL})
"""
