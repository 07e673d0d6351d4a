"""Durability scoring: wear indices, prediction tables and vehicle-grain targets.

Inputs are feature rows (see ``features.vehicle_features``) and, where labels are
predicted, columns named ``predicted_archetype``, ``predicted_surface`` and
``predicted_style`` supplied by the models (or any other labeller).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions import flags
from roadlens.functions.wear import brake_wear, engine_stress, suspension_wear, wear_columns
from roadlens.operators.reports import with_position
from roadlens.schema import EVENT_COUNT_COLUMNS, GROUP_KEYS, WEAR_COLUMNS
from roadlens.settings import DEFAULT_THRESHOLDS, DEFAULT_WEAR, Thresholds, WearWeights


def with_wear(features: DataFrame, w: WearWeights = DEFAULT_WEAR) -> DataFrame:
    """Add suspension_wear_idx, brake_wear_idx and engine_stress_idx to feature rows."""
    return features.withColumns(wear_columns(w))


def suspension_wear_table(features: DataFrame, w: WearWeights = DEFAULT_WEAR) -> DataFrame:
    return features.select(*GROUP_KEYS, suspension_wear(w=w).alias("suspension_wear_idx"))


def brake_wear_table(features: DataFrame, w: WearWeights = DEFAULT_WEAR) -> DataFrame:
    return features.select(*GROUP_KEYS, brake_wear(w=w).alias("brake_wear_idx"))


def engine_stress_table(features: DataFrame, w: WearWeights = DEFAULT_WEAR) -> DataFrame:
    return features.select(*GROUP_KEYS, engine_stress(w=w).alias("engine_stress_idx"))


def prediction_table(scored: DataFrame, w: WearWeights = DEFAULT_WEAR) -> DataFrame:
    """Per feature row: id, true and predicted archetype, and the three wear indices.

    ``scored`` is a feature table that already carries ``predicted_archetype``.
    """
    return with_wear(scored, w).select("vehicle_id", "archetype", "predicted_archetype", *WEAR_COLUMNS)


def majority_label(df: DataFrame, key: str, label: str, weight: str | None = None) -> DataFrame:
    """Per ``key``: the most frequent ``label`` (ties to the alphabetically first).

    Counts are aggregated per (key, label) first, so the vote is cheap however many
    rows one key holds.
    """
    w = F.sum(weight) if weight else F.count(F.lit(1))
    counts = df.groupBy(key, label).agg(w.alias("_votes"))
    return counts.groupBy(key).agg(F.min_by(label, F.struct(-F.col("_votes"), F.col(label))).alias(label))


def sample_sums(th: Thresholds = DEFAULT_THRESHOLDS) -> list[Column]:
    """What a group of samples contributes to the wear of its vehicle; sums of groups add up."""
    return [
        F.count(F.lit(1)).alias("n"),
        F.sum("vibration_g").alias("s_vib"),
        F.count("vibration_g").alias("c_vib"),
        F.sum(flags.high_vibration(th)).alias("hv"),
        F.count_if(F.col("speed_kmh") > F.lit(th.high_speed)).alias("fast"),
        F.sum("braking_force").alias("s_brake"),
        F.count("braking_force").alias("c_brake"),
        F.sum(flags.hard_brake(th)).alias("hb"),
        F.sum("engine_rpm").alias("s_rpm"),
        F.count("engine_rpm").alias("c_rpm"),
        F.sum("throttle_pct").alias("s_thr"),
        F.count("throttle_pct").alias("c_thr"),
    ]


def summed_measures() -> list[Column]:
    """The measures that the wear indices need, over groups that carry ``sample_sums``."""

    def mean(s_col: str, c_col: str) -> Column:
        return F.try_divide(F.sum(s_col).cast("double"), F.sum(c_col).cast("double"))

    n = F.sum("n").cast("double")
    return [
        mean("s_vib", "c_vib").alias("mean_vibration"),
        (F.sum("hv") / n).alias("high_vib_rate"),
        F.sum("fast").alias("secs_over_100"),
        F.sum("n").alias("total_seconds"),
        mean("s_brake", "c_brake").alias("mean_brake"),
        (F.sum("hb") / n).alias("hard_brake_rate"),
        mean("s_rpm", "c_rpm").alias("mean_rpm"),
        mean("s_thr", "c_thr").alias("mean_throttle"),
    ]


def _votes(groups: Column, label: str, value: Column) -> Column:
    """Samples whose ``label`` is ``value``, from an array of groups with their ``n``."""
    of_value = F.filter(groups, lambda g: g[label].eqNullSafe(value))
    return F.aggregate(of_value, F.lit(0).cast("long"), lambda total, g: total + g["n"])


def most_frequent(groups: Column, label: str, skip_null: bool = False) -> Column:
    """The ``label`` that most samples carry, ties to the alphabetically first.

    ``groups`` is an array with an element for each combination of labels, so its length is
    bounded by the labels and not by the samples.
    """
    values = F.array_distinct(F.transform(groups, lambda g: g[label]))
    values = F.array_compact(values) if skip_null else values
    return F.array_min(F.transform(values, lambda v: F.struct((-_votes(groups, label, v)).alias("votes"), v.alias("label"))))["label"]


def durability_targets(
    samples: DataFrame,
    archetypes: DataFrame,
    th: Thresholds = DEFAULT_THRESHOLDS,
    w: WearWeights = DEFAULT_WEAR,
) -> DataFrame:
    """One row per vehicle: predicted archetype, majority surface and style, and wear at vehicle grain.

    ``samples``: telemetry rows with per-sample ``predicted_surface`` and ``predicted_style``.
    ``archetypes``: (vehicle_id, predicted_archetype) rows, possibly several per vehicle
    (one per feature row); the vehicle gets their majority.

    The samples, and with them the models that label them, are read once: they are summed by
    (vehicle, surface, style), and a vehicle's few groups give its means and both votes.
    """
    labels = ["predicted_surface", "predicted_style"]
    parts = samples.where(F.col("vehicle_id").isNotNull()).groupBy("vehicle_id", *labels).agg(*sample_sums(th))
    groups = F.collect_list(F.struct(*labels, "n")).alias("_groups")
    per_vehicle = parts.groupBy("vehicle_id").agg(*summed_measures(), groups)
    archetype = majority_label(archetypes.where(F.col("vehicle_id").isNotNull()), "vehicle_id", "predicted_archetype")
    return per_vehicle.join(archetype, "vehicle_id", "left").select(
        "vehicle_id",
        "predicted_archetype",
        *[most_frequent(F.col("_groups"), label).alias(label) for label in labels],
        *[c.alias(name) for name, c in wear_columns(w).items()],
    )


def vehicle_profiles(samples: DataFrame, archetypes: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """One row per vehicle: its most frequent labels, driving measures, event counts and predicted labels.

    ``samples`` and ``archetypes`` carry predicted labels as for ``durability_targets``.  Ties go
    to the alphabetically first label; a label that is never given is NULL.
    """
    labels = {c: F.mode(c, True).alias(c) for c in ("archetype", "road_surface", "driving_style", "predicted_surface", "predicted_style")}
    short = {"speed": "speed_kmh", "accel": "acceleration", "brake": "braking_force", "vibration": "vibration_g"}
    short |= {"rpm": "engine_rpm", "throttle": "throttle_pct", "fuel_rate": "fuel_rate_lph"}
    kinds = {"mean": F.avg, "std": F.stddev_samp, "max": F.max}
    names = ["mean_speed", "std_speed", "max_speed", "mean_accel", "std_accel", "mean_brake", "max_brake", "mean_vibration"]
    names += ["max_vibration", "mean_rpm", "mean_throttle", "mean_fuel_rate"]
    measures = [kinds[name.partition("_")[0]](short[name.partition("_")[2]]).alias(name) for name in names]
    counts = [
        F.count_if(F.col("speed_kmh") > th.high_speed).alias("secs_over_100"),
        F.count_if(F.col("speed_kmh") < th.idle_speed).alias("secs_idle"),
        F.sum(flags.hard_brake(th)).alias("hard_brake_events"),
        F.sum(flags.harsh_accel(th)).alias("harsh_accel_events"),
        F.sum(flags.high_vibration(th)).alias("high_vibration_events"),
    ]
    profiles = samples.where("vehicle_id is not null").groupBy("vehicle_id").agg(*labels.values(), *measures, *counts)
    archetype = majority_label(archetypes.where("vehicle_id is not null"), "vehicle_id", "predicted_archetype")
    order = ["vehicle_id", "archetype", "road_surface", "driving_style", *names, "secs_over_100", "secs_idle", *EVENT_COUNT_COLUMNS]
    return profiles.join(archetype, "vehicle_id", "left").select(*order, "predicted_archetype", "predicted_surface", "predicted_style")


def durability_correlations(df: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS, w: WearWeights = DEFAULT_WEAR) -> DataFrame:
    """How a vehicle's share of each road surface and driving style goes with its wear.

    One row per label value and wear index, with the Pearson correlation over all vehicles that
    have the index.  A vehicle names only the values it has; its zeros for all others enter
    through the totals over vehicles, so no table of vehicles times values is built.
    """
    labels = ["road_surface", "driving_style"]
    parts = df.where(F.col("vehicle_id").isNotNull()).groupBy("vehicle_id", *labels).agg(*sample_sums(th))
    groups = F.col("_groups")
    vehicles = parts.groupBy("vehicle_id").agg(*summed_measures(), F.collect_list(F.struct(*labels, "n")).alias("_groups"))

    def shares(label: str) -> Column:
        values = F.array_compact(F.array_distinct(F.transform(groups, lambda g: g[label])))
        return F.transform(
            values,
            lambda v: F.struct(F.lit(label).alias("label"), v.alias("value"), (_votes(groups, label, v) / F.col("total_seconds")).alias("x")),
        )

    # The element without a label stands for the vehicle itself and leads to the totals.
    everyone = F.array(F.struct(F.lit(None).cast("string").alias("label"), F.lit(None).cast("string").alias("value"), F.lit(1.0).alias("x")))
    rows = vehicles.select(F.inline(F.concat(everyone, *map(shares, labels))), *[c.alias(n) for n, c in wear_columns(w).items()])
    rows = rows.unpivot(["label", "value", "x"], WEAR_COLUMNS, "wear_index", "y")
    x, y = F.when(F.col("y").isNotNull(), F.col("x")), F.col("y")
    sums = rows.groupBy("label", "value", "wear_index").agg(
        F.count("y").alias("n"),
        F.coalesce(F.sum(x), F.lit(0.0)).alias("x"),
        F.coalesce(F.sum(x * x), F.lit(0.0)).alias("xx"),
        F.coalesce(F.sum(x * y), F.lit(0.0)).alias("xy"),
        F.sum(y).alias("y"),
        F.sum(y * y).alias("yy"),
        (F.min(x) == F.max(x)).alias("x_same"),
        (F.min(y) == F.max(y)).alias("y_same"),
    )
    total = F.max(F.when(F.col("label").isNull(), F.struct("n", "y", "yy", "y_same"))).over(Window.partitionBy("wear_index"))
    sums = sums.withColumn("all", total).where("label is not null")
    n = F.col("all.n")
    constant = F.col("all.y_same") | (F.col("n") == 0) | ((F.col("n") == n) & F.col("x_same"))
    together = F.col("xy") - F.col("x") * F.col("all.y") / n
    apart = F.sqrt((F.col("xx") - F.col("x") * F.col("x") / n) * (F.col("all.yy") - F.col("all.y") * F.col("all.y") / n))
    return sums.select("label", "value", "wear_index", n.alias("vehicles"), F.when((n >= 2) & ~constant, F.try_divide(together, apart)).alias("correlation"))


def wear_by_archetype(predictions: DataFrame) -> DataFrame:
    """Mean suspension and brake wear per predicted archetype, 3 dp, half to even."""
    return predictions.groupBy("predicted_archetype").agg(
        F.bround(F.avg("suspension_wear_idx"), 3).alias("suspension_wear_idx"),
        F.bround(F.avg("brake_wear_idx"), 3).alias("brake_wear_idx"),
    )


def top_suspension_wear(targets: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` vehicles with the highest (unrounded) suspension wear; indices shown at 3 dp."""
    top = targets.orderBy(F.col("suspension_wear_idx").desc_nulls_last(), F.col("vehicle_id").asc()).limit(n)
    ranked = with_position(top, F.col("suspension_wear_idx").desc_nulls_last(), F.col("vehicle_id").asc())
    return ranked.select(
        "position",
        "vehicle_id",
        "predicted_archetype",
        "predicted_surface",
        F.round("suspension_wear_idx", 3).alias("suspension_wear"),
        F.round("brake_wear_idx", 3).alias("brake_wear"),
        F.round("engine_stress_idx", 3).alias("engine_stress"),
    )


def wear_rank_by_archetype(features: DataFrame, k: int = 3, w: WearWeights = DEFAULT_WEAR) -> DataFrame:
    """The ``k`` most suspension-worn feature rows within each labelled archetype.

    ``row_number() <= k`` lets Spark run a per-partition top-k before the shuffle
    (window group limit), so a large archetype sends at most k rows per task.
    """
    scored = features.select(*GROUP_KEYS, suspension_wear(w=w).alias("suspension_wear_idx"))
    order = Window.partitionBy("archetype").orderBy(
        F.col("suspension_wear_idx").desc_nulls_last(),
        F.col("vehicle_id").asc_nulls_first(),
        F.col("road_surface").asc_nulls_first(),
        F.col("driving_style").asc_nulls_first(),
    )
    return (
        scored.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= k)
        .select("archetype", "rank", "vehicle_id", "road_surface", "driving_style", "suspension_wear_idx")
    )


def approx_wear_percentiles(features: DataFrame, accuracy: int = 10000, w: WearWeights = DEFAULT_WEAR) -> DataFrame:
    """Per archetype: count of defined suspension indices and their approximate p50, p90, p99."""
    idx = suspension_wear(w=w)
    valid = features.select("archetype", idx.alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy)
    return (
        valid.groupBy("archetype")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select("archetype", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


# SQL statement of the result (DuckDB dialect).  ``FEATURES`` stands for a vehicle_features relation.


def _clamp_sql(x: str) -> str:
    return f"CASE WHEN ({x}) IS NULL OR isnan({x}) THEN NULL ELSE least(greatest({x}, 0.0), 10.0) END"


SUSPENSION_SQL = _clamp_sql(
    "2.0 * mean_vibration + 5.0 * high_vib_rate + 1.5 * secs_over_100 / greatest(total_seconds, 1)"
)
BRAKE_SQL = _clamp_sql("1.5 * mean_brake + 8.0 * hard_brake_rate")
ENGINE_SQL = _clamp_sql("mean_rpm / 1000.0 + mean_throttle / 20.0")


def _over_features(select: str) -> str:
    from roadlens.operators.features import VEHICLE_FEATURES_SQL

    return f"SELECT {select} FROM ({VEHICLE_FEATURES_SQL})"


SUSPENSION_WEAR_SQL = _over_features(
    f"vehicle_id, archetype, road_surface, driving_style, {SUSPENSION_SQL} AS suspension_wear_idx"
)
BRAKE_WEAR_SQL = _over_features(f"vehicle_id, archetype, road_surface, driving_style, {BRAKE_SQL} AS brake_wear_idx")
ENGINE_STRESS_SQL = _over_features(
    f"vehicle_id, archetype, road_surface, driving_style, {ENGINE_SQL} AS engine_stress_idx"
)
WEAR_RANK_BY_ARCHETYPE_SQL = f"""
SELECT archetype, rank, vehicle_id, road_surface, driving_style, suspension_wear_idx FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY archetype ORDER BY suspension_wear_idx DESC NULLS LAST,
         vehicle_id NULLS FIRST, road_surface NULLS FIRST, driving_style NULLS FIRST) AS INTEGER) AS rank
  FROM ({SUSPENSION_WEAR_SQL}))
WHERE rank <= 3
"""

DURABILITY_CORRELATIONS_SQL = f"""
WITH v AS (
    SELECT vehicle_id, count(*) AS n,
           {_clamp_sql("2 * avg(vibration_g) + (5 * count(*) FILTER (vibration_g > 2.0) + 1.5 * count(*) FILTER (speed_kmh > 100)) / count(*)")} AS suspension_wear_idx,
           {_clamp_sql("1.5 * avg(braking_force) + 8 * count(*) FILTER (braking_force > 3.0) / count(*)")} AS brake_wear_idx,
           {_clamp_sql("avg(engine_rpm) / 1000 + avg(throttle_pct) / 20")} AS engine_stress_idx
    FROM telemetry WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id
), rows AS (
    SELECT vehicle_id, 'road_surface' AS label, road_surface AS value FROM telemetry
    UNION ALL SELECT vehicle_id, 'driving_style', driving_style FROM telemetry
), counted AS (
    SELECT vehicle_id, label, value, count(*) AS k FROM rows WHERE vehicle_id IS NOT NULL AND value IS NOT NULL GROUP BY ALL
), pairs AS (
    SELECT l.label, l.value, v.vehicle_id, coalesce(c.k, 0) / v.n AS share, suspension_wear_idx, brake_wear_idx, engine_stress_idx
    FROM (SELECT DISTINCT label, value FROM counted) l CROSS JOIN v
    LEFT JOIN counted c ON c.label = l.label AND c.value = l.value AND c.vehicle_id = v.vehicle_id
), long AS (
    {" UNION ALL ".join(f"SELECT label, value, '{c}' AS wear_index, share, {c} AS idx FROM pairs" for c in WEAR_COLUMNS)}
)
SELECT label, value, wear_index, count(idx) AS vehicles,
       CASE WHEN count(idx) >= 2 AND min(idx) < max(idx)
                 AND min(share) FILTER (idx IS NOT NULL) < max(share) FILTER (idx IS NOT NULL) THEN corr(idx, share) END AS correlation
FROM long GROUP BY label, value, wear_index
"""

VEHICLE_PROFILES_SQL = """
WITH votes AS (
    SELECT vehicle_id, label, value FROM (
        SELECT vehicle_id, label, value, count(*) AS n FROM (
            UNPIVOT (SELECT vehicle_id, archetype, road_surface, driving_style FROM telemetry)
            ON archetype, road_surface, driving_style INTO NAME label VALUE value)
        GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, label ORDER BY n DESC, value) = 1
)
SELECT t.vehicle_id,
       (SELECT value FROM votes v WHERE v.vehicle_id = t.vehicle_id AND label = 'archetype') AS archetype,
       (SELECT value FROM votes v WHERE v.vehicle_id = t.vehicle_id AND label = 'road_surface') AS road_surface,
       (SELECT value FROM votes v WHERE v.vehicle_id = t.vehicle_id AND label = 'driving_style') AS driving_style,
       avg(speed_kmh) AS mean_speed, stddev_samp(speed_kmh) AS std_speed, max(speed_kmh) AS max_speed,
       avg(acceleration) AS mean_accel, CASE WHEN bool_or(isnan(acceleration)) AND count(acceleration) > 1 THEN 'NaN'::DOUBLE
            ELSE stddev_samp(acceleration) FILTER (NOT isnan(acceleration)) END AS std_accel,
       avg(braking_force) AS mean_brake, max(braking_force) AS max_brake, avg(vibration_g) AS mean_vibration, max(vibration_g) AS max_vibration,
       avg(engine_rpm) AS mean_rpm, avg(throttle_pct) AS mean_throttle, avg(fuel_rate_lph) AS mean_fuel_rate,
       count(*) FILTER (speed_kmh > 100) AS secs_over_100, count(*) FILTER (speed_kmh < 5) AS secs_idle,
       CAST(sum((braking_force > 3.0)::INT) AS BIGINT) AS hard_brake_events, CAST(sum((acceleration > 2.5)::INT) AS BIGINT) AS harsh_accel_events,
       CAST(sum((vibration_g > 2.0)::INT) AS BIGINT) AS high_vibration_events
FROM telemetry t WHERE vehicle_id IS NOT NULL GROUP BY t.vehicle_id
"""
