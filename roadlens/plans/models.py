"""Model queries: preparation, training reports, predictions, importances, round trips.

Fitted models are stored under the session's shared folder, keyed by the input they
were fitted on, so one fit serves every query over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.models import prep, tuning
from roadlens.models.classifiers import Fitted, LabelModel, fit_archetype, fit_style, fit_surface
from roadlens.models.store import fit_once, input_digest
from roadlens.operators import features as fe
from roadlens.operators import trips
from roadlens.operators.durability import vehicle_profiles as vehicle_profile_rows
from roadlens.schema import GROUP_KEYS, KEY_COLUMNS, TELEMETRY_COLUMNS
from roadlens.plans.common import fresh_lake, session_lake, written
from roadlens.sources.lake import Lake, is_complete, write_table
from roadlens.sources.telemetry import read_telemetry, table_path


def _cache(spark: SparkSession) -> Lake:
    return session_lake(spark).child("model-cache")


def _digest(spark: SparkSession, data_dir: str) -> str:
    return input_digest(spark, read_telemetry(spark, data_dir), table_path(data_dir, "telemetry"))


def _cached(spark: SparkSession, data_dir: str, name: str, data: DataFrame, fit, label: str, keys: list[str]) -> Fitted:
    path = _cache(spark).model(f"{name}-{_digest(spark, data_dir)}")
    return fit_once(spark, path, data, fit, label, keys)


def vehicle_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table of ``data_dir``, built once per input and stored.

    Training, scoring and reporting read it several times; reading the stored table
    avoids rebuilding features (and their jerk window) for each pass.
    """
    path = _cache(spark).table(f"vehicle_features-{_digest(spark, data_dir)}")
    if not is_complete(spark, path):
        write_table(fe.vehicle_features(read_telemetry(spark, data_dir)), path)
    return spark.read.parquet(path)


def archetype_model(spark: SparkSession, data_dir: str) -> Fitted:
    return _cached(spark, data_dir, "archetype", vehicle_feature_rows(spark, data_dir), fit_archetype, "archetype", GROUP_KEYS)


def surface_model(spark: SparkSession, data_dir: str) -> Fitted:
    return _cached(spark, data_dir, "road_surface", read_telemetry(spark, data_dir), fit_surface, "road_surface", KEY_COLUMNS)


def style_model(spark: SparkSession, data_dir: str) -> Fitted:
    return _cached(spark, data_dir, "driving_style", read_telemetry(spark, data_dir), fit_style, "driving_style", KEY_COLUMNS)


def label_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.label_encoding(read_telemetry(spark, data_dir))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.holdout_split(read_telemetry(spark, data_dir))


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.standardize(read_telemetry(spark, data_dir))


def training_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.training_prefix(read_telemetry(spark, data_dir))


def archetype_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return archetype_model(spark, data_dir).report()


def archetype_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted = archetype_model(spark, data_dir)
    return fitted.model.transform(vehicle_feature_rows(spark, data_dir)).select(*GROUP_KEYS, "predicted_archetype")


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    return archetype_model(spark, data_dir).model.importances(spark)


def top_features(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    return feature_importances(spark, data_dir).where(F.col("position") <= n)


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save, load in a fresh step, and predict every feature row with both models.

    The loaded model scores rows whose label column has been renamed away, showing that
    scoring needs no label.
    """
    rows = vehicle_feature_rows(spark, data_dir)
    fitted = fit_archetype(rows)
    path = session_lake(spark).child("model_roundtrip").model("archetype")
    fitted.model.save(path)
    loaded = LabelModel.load(spark, path)
    first = fitted.model.transform(rows).withColumnRenamed("predicted_archetype", "predicted_fitted")
    second = loaded.transform(first.withColumnRenamed("archetype", "truth_archetype"))
    return second.select(
        "vehicle_id",
        F.col("truth_archetype").alias("archetype"),
        "road_surface",
        "driving_style",
        "predicted_fitted",
        F.col("predicted_archetype").alias("predicted_loaded"),
    )


def surface_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return surface_model(spark, data_dir).report()


def surface_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    return surface_model(spark, data_dir).model.transform(read_telemetry(spark, data_dir)).select(
        *TELEMETRY_COLUMNS, "predicted_surface"
    )


def surface_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return surface_model(spark, data_dir).model.transform(read_telemetry(spark, data_dir), probabilities=True).select(
        *TELEMETRY_COLUMNS, "probabilities"
    )


def surface_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each road surface is taken for which, over all labelled samples."""
    labelled = read_telemetry(spark, data_dir).where("road_surface is not null")
    pairs = surface_model(spark, data_dir).model.transform(labelled).groupBy(F.col("road_surface").alias("true_surface"), "predicted_surface")
    return pairs.agg(F.count("*").alias("samples"))


def archetype_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare archetype forests on vehicles they have not seen; fit and save the best."""
    rows, lake = vehicle_feature_rows(spark, data_dir), fresh_lake(spark, "archetype_tuning")
    compared = tuning.compare_archetype_forests(rows, lake.table("matrix"))
    tuning.fit_chosen(rows, compared).model.save(lake.model("archetype"))
    return compared


def _with_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    samples = surface_model(spark, data_dir).model.transform(read_telemetry(spark, data_dir))
    return style_model(spark, data_dir).model.transform(samples)


def vehicle_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one row per vehicle: its labels, driving measures and predicted labels."""
    archetypes = archetype_model(spark, data_dir).model.transform(vehicle_feature_rows(spark, data_dir))
    profiles = vehicle_profile_rows(_with_predictions(spark, data_dir), archetypes)
    return written(spark, profiles, fresh_lake(spark, "vehicle_profiles").table("vehicles"))


def trip_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every trip with its predicted surface and style and the wear it caused."""
    return written(spark, trips.trip_usage(_with_predictions(spark, data_dir)), fresh_lake(spark, "trip_usage").table("trips"))


def style_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return style_model(spark, data_dir).report()


def style_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    return style_model(spark, data_dir).model.transform(read_telemetry(spark, data_dir)).select(
        *TELEMETRY_COLUMNS, "predicted_style"
    )
