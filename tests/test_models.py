import math

import pytest
from pyspark.sql import functions as F

from roadlens.models import prep
from roadlens.functions.numeric import zero_if_missing
from roadlens.models.classifiers import LabelModel, counted_matrix, fit_archetype, fit_style, fit_surface
from roadlens.models.evaluation import classification_report
from roadlens.operators import features as fe
from roadlens.schema import ARCHETYPE_INPUTS, GROUP_KEYS, STYLE_INPUTS, TELEMETRY_COLUMNS
from roadlens.settings import BoostingSettings, ForestSettings
from roadlens.sources.telemetry import read_telemetry

from . import oracle


def test_label_encoding_matches_sql(spark, odd_dir):
    oracle.check(prep.label_encoding(read_telemetry(spark, odd_dir)), odd_dir, prep.LABEL_ENCODING_SQL)


def test_standardize_matches_sql_and_law(spark, odd_dir):
    t = read_telemetry(spark, odd_dir)
    params = prep.standardize(t)
    oracle.check(params, odd_dir, prep.STANDARDIZE_SQL)
    p = {r.feature: (r.mean, r.scale) for r in params.collect()}
    scaled = t.select(*[((zero_if_missing(c) - m) / s).alias(c) for c, (m, s) in p.items()])
    stats = scaled.agg(*[F.avg(c).alias(f"m_{c}") for c in p], *[F.stddev_pop(c).alias(f"s_{c}") for c in p]).first()
    for c in p:
        assert abs(stats[f"m_{c}"]) < 1e-9
        assert stats[f"s_{c}"] == pytest.approx(1.0, abs=1e-9) or abs(stats[f"s_{c}"]) < 1e-12


def test_holdout_split_laws(spark, odd_dir):
    t = read_telemetry(spark, odd_dir)
    a = prep.holdout_split(t)
    b = prep.holdout_split(t.repartition(7, "engine_rpm"))
    key = F.concat_ws("|", F.coalesce("vehicle_id", F.lit("<null>")), F.coalesce(F.col("timestamp").cast("string"), F.lit("<null>")))
    sides_a = {r.k: r.holdout for r in a.select(key.alias("k"), "holdout").distinct().collect()}
    sides_b = {r.k: r.holdout for r in b.select(key.alias("k"), "holdout").distinct().collect()}
    assert sides_a == sides_b  # one side per key, whatever the partitioning
    n = len(sides_a)
    share = sum(sides_a.values()) / n
    assert abs(share - 0.2) <= 2 / math.sqrt(n)


@pytest.mark.parametrize("n", [1, 500, 5000, 100_000])
def test_training_prefix_matches_sql(spark, odd_dir, n):
    out = prep.first_rows_in_key_order(read_telemetry(spark, odd_dir), n)
    oracle.check(out, odd_dir, prep.TRAINING_PREFIX_SQL.replace("50000", str(n)), label=f"prefix {n}")


def test_classification_report_worked_example(spark):
    df = spark.createDataFrame(list(zip("aaabbc", "aabbba")), "t string, p string")
    got = {r.row: (r.precision, r.recall, r.f1, r.support) for r in classification_report(df, "t", "p").collect()}
    expect = {
        "a": (2 / 3, 2 / 3, 2 / 3, 3),
        "b": (2 / 3, 1.0, 0.8, 2),
        "c": (0.0, 0.0, 0.0, 1),
        "accuracy": (None, None, 4 / 6, 6),
        "macro avg": (4 / 9, 5 / 9, (2 / 3 + 0.8) / 3, 6),
        "weighted avg": (5 / 9, 4 / 6, 0.6, 6),
    }
    assert got.keys() == expect.keys()
    for k, vals in expect.items():
        for a, b in zip(got[k], vals):
            assert (a is None and b is None) or a == pytest.approx(b)


def test_classification_report_sql(spark, small_dir):
    from roadlens.models.evaluation import classification_report_sql

    feats = fe.vehicle_features(read_telemetry(spark, small_dir))
    rule = F.when(F.col("max_speed") > 100, "highway_cruiser").otherwise("city_commuter")
    rel = f"SELECT *, CASE WHEN max_speed > 100 THEN 'highway_cruiser' ELSE 'city_commuter' END AS p FROM ({fe.VEHICLE_FEATURES_SQL})"
    oracle.check(classification_report(feats.withColumn("p", rule), "archetype", "p"), small_dir, classification_report_sql(rel, "archetype", "p"))


@pytest.fixture(scope="module")
def archetype(spark, small_dir):
    feats = fe.vehicle_features(read_telemetry(spark, small_dir)).cache()
    return feats, fit_archetype(feats)


def test_archetype_model_invariants(spark, archetype, scratch_dir):
    feats, fitted = archetype
    classes = set(fitted.model.classes)
    assert classes == {r[0] for r in feats.select("archetype").distinct().collect() if r[0] is not None}
    pred = fitted.model.transform(feats)
    assert pred.count() == feats.count()
    assert {r[0] for r in pred.select("predicted_archetype").distinct().collect()} <= classes
    correct = pred.where(F.col("archetype") == F.col("predicted_archetype")).count()
    labelled = pred.where(F.col("archetype").isNotNull())
    top = labelled.groupBy("archetype").count().agg(F.max("count")).first()[0]
    assert correct >= top
    imp = fitted.model.importances(spark).collect()
    assert sorted(r.feature for r in imp) == sorted(ARCHETYPE_INPUTS)
    assert all(r.importance >= 0 for r in imp) and sum(r.importance for r in imp) == pytest.approx(1.0, abs=1e-6)
    assert [r.position for r in imp] == list(range(1, 20))
    report = {r.row: r for r in fitted.report().collect()}
    assert report["accuracy"].support == fitted.holdout.count()
    path = f"{scratch_dir}/archetype"
    fitted.model.save(path)
    loaded = LabelModel.load(spark, path)
    again = loaded.transform(feats.drop("archetype")).select(*[k for k in GROUP_KEYS if k != "archetype"], "predicted_archetype")
    first = pred.select(*[k for k in GROUP_KEYS if k != "archetype"], "predicted_archetype")
    oracle.assert_same_rows(oracle.rows_of_spark(first), oracle.rows_of_spark(again), label="round trip")


def test_surface_boosting_probabilities(spark, tiny_dir):
    t = read_telemetry(spark, tiny_dir)
    # Few rounds: this checks the plumbing of the per-class models, not accuracy.
    fitted = fit_surface(t, BoostingSettings(rounds=5, parallelism=4))
    out = fitted.model.transform(t, probabilities=True).collect()
    assert len(out) == t.count()
    classes = set(fitted.model.classes)
    for r in out[:500]:
        probs = r["probabilities"]
        assert set(probs) == classes
        assert sum(probs.values()) == pytest.approx(1.0, abs=1e-6)
        assert all(0 <= v <= 1 for v in probs.values())
        assert r["predicted_surface"] == max(sorted(probs), key=lambda k: probs[k])


def test_style_forest_predicts_known_classes(spark, tiny_dir):
    t = read_telemetry(spark, tiny_dir)
    fitted = fit_style(t, ForestSettings(num_trees=10))
    pred = fitted.model.transform(t)
    assert pred.columns == [*TELEMETRY_COLUMNS, "predicted_style"]
    assert {r[0] for r in pred.select("predicted_style").distinct().collect()} <= set(fitted.model.classes)
    rep = {r.row: r for r in fitted.report().collect()}
    holdout = fitted.holdout
    top = holdout.groupBy("driving_style").count().agg(F.max("count")).first()[0]
    assert rep["accuracy"].f1 >= top / holdout.count()


def test_style_forest_counts_like_rows(spark):
    # 4,000 samples of two kinds, told apart by speed: a forest needs one weighted row for each 16 of a kind.
    samples = spark.range(4000).selectExpr(
        "id % 4 = 0 as slow", *[f"if(id % 4 = 0, 10.0, 90.0) as {c}" for c in STYLE_INPUTS]
    ).selectExpr("if(slow, 'eco', 'aggressive') as driving_style", *STYLE_INPUTS)
    _, data = counted_matrix(samples, "driving_style", STYLE_INPUTS, ["aggressive", "eco"])
    got = {r["__label"]: (r["rows"], r["all"]) for r in data.groupBy("__label").agg(F.count("*").alias("rows"), F.sum("__weight").alias("all")).collect()}
    assert got[0.0] == (188, pytest.approx(3000)) and got[1.0] == (63, pytest.approx(1000))

    keyed = samples.selectExpr("uuid() as vehicle_id", "timestamp_ntz'2026-01-01' as timestamp", "*")
    model = fit_style(keyed, ForestSettings(num_trees=5)).model
    assert model.pipeline.stages[-2].getWeightCol() == "__weight"
    assert model.transform(samples).where("predicted_style <> driving_style").count() == 0


def test_saved_style_forest_votes_as_spark_does(spark, tiny_dir, scratch_dir):
    samples = read_telemetry(spark, tiny_dir)
    gaps = samples.limit(50).withColumn("speed_kmh", F.lit(None).cast("double")).withColumn("braking_force", F.lit(float("nan")))
    samples = samples.unionByName(gaps)
    model = fit_style(samples, ForestSettings(num_trees=7)).model
    by_spark = model.transform(samples)
    model.save(f"{scratch_dir}/voting_style")
    for saved in (model, LabelModel.load(spark, f"{scratch_dir}/voting_style")):
        assert saved.votes is not None and len(saved.votes.trees) == 7
        by_table = saved.transform(samples)
        assert by_table.columns == by_spark.columns
        assert by_table.exceptAll(by_spark).isEmpty() and by_spark.exceptAll(by_table).isEmpty()
