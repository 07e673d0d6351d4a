"""Model input preparation: matrices, label dictionaries, splits, scaling, row caps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.numeric import zero_if_missing
from roadlens.operators.features import SAMPLE_ORDER, time_bucket
from roadlens.schema import ARCHETYPE_INPUTS, GROUP_KEYS, KEY_COLUMNS, LABEL_COLUMNS, STYLE_INPUTS, TELEMETRY_COLUMNS
from roadlens.settings import DEFAULT_SPLIT, DEFAULT_TIME_BUCKET_SECONDS, SplitSettings


def feature_matrix(features: DataFrame, inputs: list[str] | None = None, label: str = "archetype") -> DataFrame:
    """Feature rows as (keys, label, features array) with NULL and NaN inputs as 0."""
    inputs = inputs or ARCHETYPE_INPUTS
    return features.select(
        *GROUP_KEYS,
        F.col(label).alias("label"),
        F.array(*[zero_if_missing(c) for c in inputs]).alias("features"),
    )


def label_encoding(df: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """Class ids 0..K-1 per label column: distinct non-NULL values as stored, in code-point order.

    The distinct values are found by aggregation, so the window only ever sees one
    row per (label, value).
    """
    labels = labels or LABEL_COLUMNS
    values = (
        df.select(*labels)
        .unpivot([], labels, "label", "value")
        .where(F.col("value").isNotNull())
        .distinct()
    )
    order = Window.partitionBy("label").orderBy("value")
    return values.withColumn("class_id", (F.row_number().over(order) - 1).cast("int"))


def sample_per_label(df: DataFrame, label: str, most: int, seed: int = 42) -> DataFrame:
    """All rows of labels that have at most ``most``, and ``most`` rows of each other label.

    The rows with the smallest seeded hashes stay, so the sample depends neither on partitioning
    nor on order.  Label counts give a cut that leaves hardly more rows than needed, and only
    those are ranked, so no label is ever sorted as a whole.
    """
    counts = df.groupBy(label).count().where(F.col("count") > most).collect()  # at most one row for each label value
    if not counts:
        return df
    place = F.xxhash64(F.lit(seed), *df.columns).cast("double") / 2.0**64 + 0.5
    cut = F.lit(1.0)
    for row in counts:
        spare = 1.1 * most + 100
        cut = F.when(F.col(label).eqNullSafe(F.lit(row[label])), F.lit(spare / row["count"])).otherwise(cut)
    kept = df.withColumns({"_place": place, "_whole": cut == 1.0}).where(F.col("_place") <= cut)
    crowded = kept.where(~F.col("_whole")).withColumn("_rank", F.row_number().over(Window.partitionBy(label).orderBy("_place")))
    return kept.where("_whole").select(*df.columns).union(crowded.where(F.col("_rank") <= most).select(*df.columns))


def decode_labels(encoded: DataFrame, dictionary: DataFrame, label: str) -> DataFrame:
    """Map ``class_id`` back to the label value using a ``label_encoding`` table."""
    d = dictionary.where(F.col("label") == label).select("class_id", F.col("value").alias(f"{label}_decoded"))
    return encoded.join(F.broadcast(d), "class_id", "left")


def holdout_flag(keys: list[str] | None = None, split: SplitSettings = DEFAULT_SPLIT):
    """True for rows on the holdout side.

    The side is a hash of the seed and the key columns only, so it does not depend on
    partitioning, row order or re-runs, and equal keys (NULL included) land together.
    """
    keys = keys or KEY_COLUMNS
    h = F.xxhash64(F.lit(split.seed), *[F.col(k) for k in keys])
    buckets = 1_000_000
    return F.pmod(h, F.lit(buckets)) < F.lit(int(round(split.holdout_fraction * buckets)))


def holdout_split(df: DataFrame, keys: list[str] | None = None, split: SplitSettings = DEFAULT_SPLIT) -> DataFrame:
    """Rows with a ``holdout`` boolean: about ``holdout_fraction`` of keys are held out."""
    return df.withColumn("holdout", holdout_flag(keys, split))


def standardize(df: DataFrame, inputs: list[str] | None = None) -> DataFrame:
    """Centring and scaling parameters: position, feature, mean, population stddev, scale.

    Inputs are taken with NULL and NaN as 0; scale is the deviation, or 1 when it is 0.
    One aggregate pass computes all of them.
    """
    inputs = inputs or STYLE_INPUTS
    filled = df.select(*[zero_if_missing(c).alias(c) for c in inputs])
    params = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(c).alias("feature"),
                F.avg(c).alias("mean"),
                F.stddev_pop(c).alias("stddev"),
            )
            for i, c in enumerate(inputs)
        ]
    )
    return (
        filled.agg(params.alias("p"))
        .select(F.inline("p"))
        .withColumn("scale", F.when(F.col("stddev") == 0, F.lit(1.0)).otherwise(F.col("stddev")))
    )


def first_rows_in_key_order(df: DataFrame, n: int = 50_000, bucket_seconds: int = DEFAULT_TIME_BUCKET_SECONDS) -> DataFrame:
    """The first ``n`` rows ordered by vehicle_id, then timestamp (NULL first), with position 1..n.

    A plain ``orderBy().limit(n)`` makes every input partition send up to ``n`` rows to
    one task.  Instead, per-vehicle row counts (a small aggregate) find the vehicles that
    hold the first ``n`` rows; if the last of them has more rows than needed, per-hour
    counts of that one vehicle find the cut hour.  Only rows up to the cut are sorted.
    """
    vehicle_order = F.col("vehicle_id").asc_nulls_first()
    per_vehicle = df.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("n"))
    # Only the first n vehicles can hold the first n rows (every vehicle has a row).
    before = F.coalesce(
        F.sum("n").over(Window.orderBy(vehicle_order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    head = per_vehicle.orderBy(vehicle_order).limit(n).withColumn("before", before).where(F.col("before") < n)
    last = head.orderBy(F.col("vehicle_id").desc_nulls_last()).limit(1).collect()  # the boundary vehicle
    if not last:
        return df.select(F.lit(1).alias("position"), *df.columns).limit(0)
    boundary = last[0]
    remaining = n - boundary["before"]

    is_boundary = F.col("vehicle_id").eqNullSafe(F.lit(boundary["vehicle_id"]))
    parts = df.where(is_boundary)
    if boundary["n"] > remaining:
        hours = (
            parts.groupBy(time_bucket(bucket_seconds).alias("h"))
            .agg(F.count(F.lit(1)).alias("n"))
            .withColumn(
                "before",
                F.coalesce(
                    F.sum("n").over(Window.orderBy(F.col("h").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)),
                    F.lit(0),
                ),
            )
            .where(F.col("before") < remaining)
        )
        last_hour = hours.orderBy(F.col("h").desc_nulls_last()).limit(1).collect()[0]["h"]
        if last_hour is None:
            parts = parts.where(F.col("timestamp").isNull())
        else:
            parts = parts.where(F.col("timestamp").isNull() | (time_bucket(bucket_seconds) <= F.lit(last_hour)))
    # Vehicles before the boundary are kept whole; there are fewer than n of them, so the
    # broadcast side of this semi-join is bounded by n rows.
    full = head.where(~F.col("vehicle_id").eqNullSafe(F.lit(boundary["vehicle_id"]))).select(
        F.col("vehicle_id").alias("_vid")
    )
    whole = df.join(F.broadcast(full), F.col("vehicle_id").eqNullSafe(F.col("_vid")), "left_semi")
    order = Window.orderBy(vehicle_order, *[F.col(c).asc_nulls_first() for c in SAMPLE_ORDER])
    return (
        whole.unionByName(parts)
        .withColumn("position", F.row_number().over(order).cast("int"))
        .where(F.col("position") <= n)
        .select("position", *df.columns)
    )


def training_prefix(df: DataFrame, n: int = 50_000) -> DataFrame:
    """The first ``n`` telemetry rows in key order, with their position."""
    return first_rows_in_key_order(df.select(*TELEMETRY_COLUMNS), n)


# SQL statement of the result (DuckDB dialect).

STANDARDIZE_SQL = """
WITH f AS (
  SELECT {cols} FROM telemetry),
p AS (
  {parts})
SELECT position, feature, mean, stddev, CASE WHEN stddev = 0 THEN 1.0 ELSE stddev END AS scale FROM p
""".format(
    cols=", ".join(
        f"CASE WHEN {c} IS NULL OR isnan(CAST({c} AS DOUBLE)) THEN 0.0 ELSE CAST({c} AS DOUBLE) END AS {c}"
        for c in STYLE_INPUTS
    ),
    parts="\n  UNION ALL ".join(
        f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS feature, avg({c}) AS mean, stddev_pop({c}) AS stddev FROM f"
        for i, c in enumerate(STYLE_INPUTS)
    ),
)

LABEL_ENCODING_SQL = """
WITH v AS (
  SELECT DISTINCT 'archetype' AS label, archetype AS value FROM telemetry WHERE archetype IS NOT NULL
  UNION ALL SELECT DISTINCT 'road_surface', road_surface FROM telemetry WHERE road_surface IS NOT NULL
  UNION ALL SELECT DISTINCT 'driving_style', driving_style FROM telemetry WHERE driving_style IS NOT NULL)
SELECT label, value, CAST(row_number() OVER (PARTITION BY label ORDER BY value) - 1 AS INTEGER) AS class_id FROM v
"""

TRAINING_PREFIX_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY vehicle_id NULLS FIRST, {order}) AS INTEGER) AS position, *
  FROM telemetry)
WHERE position <= 50000
""".format(order=", ".join(f"{c} NULLS FIRST" for c in SAMPLE_ORDER))
