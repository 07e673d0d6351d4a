"""Vehicle profiles, trip usage, bounded samples and forest comparison."""

import pytest
from pyspark.sql import functions as F

from roadlens.models import classifiers, tuning
from roadlens.models.prep import sample_per_label
from roadlens.operators import durability as du
from roadlens.operators import features as fe
from roadlens.operators import trips
from roadlens.settings import ForestSettings
from roadlens.sources.telemetry import read_telemetry

from . import oracle
from .test_durability import _labelled

# The labeller of test_durability in SQL.
LABELLED_SQL = """
SELECT *, CASE WHEN vibration_g > 1 THEN 'offroad' WHEN speed_kmh > 80 THEN 'highway' ELSE 'urban' END AS predicted_surface,
       CASE WHEN abs(acceleration) > 1.5 THEN 'aggressive' ELSE 'eco' END AS predicted_style
FROM telemetry WHERE vehicle_id IS NOT NULL AND timestamp IS NOT NULL
"""

TRIP_USAGE_SQL = f"""
WITH t AS ({LABELLED_SQL}), trips AS ({trips.TRIP_SEGMENTS_SQL}), r AS (
    SELECT t.*, trip_start, trip_end FROM t JOIN trips ON t.vehicle_id = trips.vehicle_id AND t.timestamp BETWEEN trip_start AND trip_end
), surface AS (
    SELECT vehicle_id, trip_start, predicted_surface FROM r GROUP BY vehicle_id, trip_start, predicted_surface
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, trip_start ORDER BY count(*) DESC, predicted_surface) = 1
), style AS (
    SELECT vehicle_id, trip_start, predicted_style FROM r GROUP BY vehicle_id, trip_start, predicted_style
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, trip_start ORDER BY count(*) DESC, predicted_style) = 1
), wear AS (
    SELECT vehicle_id, trip_start, trip_end, count(*) AS rows,
           2 * avg(vibration_g) + (5 * count(*) FILTER (vibration_g > 2.0) + 1.5 * count(*) FILTER (speed_kmh > 100)) / count(*) AS s,
           1.5 * avg(braking_force) + 8 * count(*) FILTER (braking_force > 3.0) / count(*) AS b,
           avg(engine_rpm) / 1000 + avg(throttle_pct) / 20 AS e
    FROM r GROUP BY ALL
)
SELECT vehicle_id, trip_start, trip_end, rows, predicted_surface, predicted_style,
       CASE WHEN NOT isnan(s) THEN least(greatest(s, 0), 10) END AS suspension_wear_idx,
       CASE WHEN NOT isnan(b) THEN least(greatest(b, 0), 10) END AS brake_wear_idx,
       CASE WHEN NOT isnan(e) THEN least(greatest(e, 0), 10) END AS engine_stress_idx
FROM wear JOIN surface USING (vehicle_id, trip_start) JOIN style USING (vehicle_id, trip_start)
"""


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_against_sql(spark, request, which):
    d = request.getfixturevalue(which)
    samples = _labelled(read_telemetry(spark, d))
    archetypes = spark.createDataFrame([], "vehicle_id string, predicted_archetype string")
    profiles = du.vehicle_profiles(samples, archetypes).drop("predicted_archetype", "predicted_surface", "predicted_style")
    oracle.check(profiles, d, du.VEHICLE_PROFILES_SQL, label="profiles")
    oracle.check(trips.trip_usage(samples), d, TRIP_USAGE_SQL, label="trips")
    oracle.check(trips.trip_usage(samples, bucket_seconds=60), d, TRIP_USAGE_SQL, label="trips over short periods")


def test_durability_targets_read_samples_once(spark, small_dir):
    archetypes = spark.createDataFrame([("VH1", "a")], "vehicle_id string, predicted_archetype string")
    plan = du.durability_targets(_labelled(read_telemetry(spark, small_dir)), archetypes)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1


def test_sample_keeps_rare_labels_whole(spark):
    rows = spark.range(20_000).select("id", F.when(F.col("id") % 1000 == 0, "rare").when(F.col("id") % 7 == 0, None).otherwise("common").alias("label"))
    found = sample_per_label(rows, "label", 500)
    assert {r["label"]: r["count"] for r in found.groupBy("label").count().collect()} == {"rare": 20, "common": 500, None: 500}
    again = sample_per_label(rows.repartition(7), "label", 500)
    assert found.exceptAll(again).count() == 0
    assert sample_per_label(rows, "label", 20_000).count() == 20_000


def test_fits_accept_a_bound(spark, tiny_dir):
    rows = read_telemetry(spark, tiny_dir).where("driving_style is not null")
    fitted = classifiers.fit_style(rows, ForestSettings(num_trees=5, max_depth=4, rows_per_label=50))
    assert fitted.model.classes == classifiers.label_classes(fitted.train, "driving_style")


def test_forests_are_judged_on_other_vehicles(spark, small_dir, scratch_dir):
    features = fe.vehicle_features(read_telemetry(spark, small_dir))
    features.write.parquet(f"{scratch_dir}/features")
    features = spark.read.parquet(f"{scratch_dir}/features")
    found = tuning.compare_archetype_forests(features, f"{scratch_dir}/matrix", trees=(3, 6), depths=(2,), folds=3)
    rows = found.collect()
    labelled = features.where("archetype is not null").count()
    assert [(r["trees"], r["max_depth"], r["evaluated_rows"]) for r in rows] == [(3, 2, labelled), (6, 2, labelled)]
    best = max(rows, key=lambda r: (r["accuracy"], -r["trees"]))
    assert [r["chosen"] for r in rows] == [r is best for r in rows]
    folds = features.select("vehicle_id", tuning.vehicle_fold(3, 42).alias("fold")).distinct()
    assert folds.count() == features.select("vehicle_id").distinct().count() and folds.select("fold").distinct().count() == 3
    model = tuning.fit_chosen(features, found)
    assert model.holdout.count() == 0 and model.train.count() == labelled
