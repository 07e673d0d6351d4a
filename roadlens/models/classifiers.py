"""Spark ML classifiers for usage archetype, road surface and driving style.

* Archetype: random forest over the 19 per-vehicle feature inputs.
* Driving style: per-sample population standardisation, then a random forest.
* Road surface: multiclass gradient boosting (``models.boosting``; Spark's own is binary only).

Every model is a ``PipelineModel`` (input filling, scaling, assembling, forest) plus a
label dictionary and any boosted trees, saved side by side, so a loaded model scores rows
that have no label column.  Class ids follow the code-point order of the labels as stored.  Training runs
as distributed Spark ML jobs; only model state and the K-entry label dictionary reach
Spark's driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import Bucketizer, IndexToString, SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.models.boosting import BoostedTrees, fit_trees, interval_stage, quantile_cuts
from roadlens.models.evaluation import classification_report
from roadlens.models.prep import holdout_flag, label_encoding, sample_per_label
from roadlens.models.voting import VotingForest
from roadlens.schema import ARCHETYPE_INPUTS, GROUP_KEYS, KEY_COLUMNS, STYLE_INPUTS, SURFACE_INPUTS
from roadlens.settings import BoostingSettings, DEFAULT_SPLIT, ForestSettings, SplitSettings

_FEATURES = "__features"
_LABEL = "__label"
_PRED = "__pred"
_WEIGHT = "__weight"
#: Most rows that one weighted row stands for, so that trees draw large groups of like rows in many parts.
_ROWS_IN_ONE = 16


def _filled_sql(c: str) -> str:
    return f"CASE WHEN `{c}` IS NULL OR isnan(CAST(`{c}` AS DOUBLE)) THEN 0.0 ELSE CAST(`{c}` AS DOUBLE) END"


def _input_stage(inputs: list[str], scaling: dict[str, tuple[float, float]] | None = None) -> SQLTransformer:
    """Copies of the inputs with NULL/NaN as 0, optionally centred and scaled (frozen constants)."""
    exprs = []
    for c in inputs:
        e = _filled_sql(c)
        if scaling:
            mean, scale = scaling[c]
            e = f"(({e}) - ({mean!r})) / ({scale!r})"
        exprs.append(f"{e} AS `__in_{c}`")
    return SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")


def _assembler(inputs: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=[f"__in_{c}" for c in inputs], outputCol=_FEATURES)


def _helper_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith("__")]


@dataclass
class LabelModel:
    """A fitted classifier: its pipeline, label dictionary and column names."""

    pipeline: PipelineModel
    classes: list[str]
    label: str
    output: str
    kind: str  # "forest" or "boosting"
    inputs: list[str]
    trees: BoostedTrees | None = None
    votes: VotingForest | None = None  # of a saved forest over intervals; predicts the same, but faster

    def transform(self, df: DataFrame, probabilities: bool = False) -> DataFrame:
        """Add the predicted label as ``self.output`` (and ``probabilities`` for boosting)."""
        if self.votes is not None:
            fill, intervals, *_ = self.pipeline.stages
            out = PipelineModel([fill, intervals]).transform(df)
            names = F.array(*[F.lit(c) for c in self.classes])
            out = out.withColumn(self.output, F.element_at(names, self.votes.column(intervals.getOutputCols()) + 1))
            return out.drop(*_helper_columns(out))
        out = self.pipeline.transform(df)
        if self.kind == "boosting":
            names = F.array(*[F.lit(c) for c in self.classes])
            out = out.withColumn("__norm", self.trees.column([f"__in_{c}" for c in self.inputs])).withColumn(
                self.output, F.element_at(names, F.array_position("__norm", F.array_max("__norm")).cast("int"))
            )
            if probabilities:
                out = out.withColumn("probabilities", F.map_from_arrays(names, F.col("__norm")))
        return out.drop(*_helper_columns(out))

    def importances(self, spark: SparkSession) -> DataFrame:
        """Normalised impurity importances of a forest, one row per input, with positions."""
        forest = self.pipeline.stages[-2]
        values = forest.featureImportances.toArray().tolist()
        rows = sorted(zip(self.inputs, values), key=lambda r: (-r[1], r[0]))
        return spark.createDataFrame(
            [(i + 1, name, float(v)) for i, (name, v) in enumerate(rows)], "position int, feature string, importance double"
        )

    def save(self, path: str) -> None:
        """Overwrite ``path`` with the pipeline, the boosted trees and the label dictionary."""
        # The active session is per thread; fits may run in worker threads.
        spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
        self.pipeline.write().overwrite().save(f"{path}/pipeline")
        self.votes = _votes(spark, f"{path}/pipeline", self.pipeline)
        if self.trees is not None:
            self.trees.save(spark, f"{path}/trees")
        meta = [(i, c, self.label, self.output, self.kind, ",".join(self.inputs)) for i, c in enumerate(self.classes)]
        spark.createDataFrame(
            meta, "class_id int, value string, label string, output string, kind string, inputs string"
        ).coalesce(1).write.mode("overwrite").parquet(f"{path}/labels")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LabelModel:
        meta = spark.read.parquet(f"{path}/labels").orderBy("class_id").collect()
        first = meta[0]
        pipeline = PipelineModel.load(f"{path}/pipeline")
        return cls(
            pipeline=pipeline,
            classes=[r["value"] for r in meta],
            label=first["label"],
            output=first["output"],
            kind=first["kind"],
            inputs=first["inputs"].split(","),
            trees=BoostedTrees.load(spark, f"{path}/trees") if first["kind"] == "boosting" else None,
            votes=_votes(spark, f"{path}/pipeline", pipeline),
        )


def _votes(spark: SparkSession, path: str, pipeline: PipelineModel) -> VotingForest | None:
    """The forest of a pipeline saved at ``path`` as tables, if its inputs are interval numbers."""
    for intervals in pipeline.stages:
        if isinstance(intervals, Bucketizer):
            most = max(len(edges) for edges in intervals.getSplitsArray())
            return VotingForest.read(spark, f"{path}/stages/*_{pipeline.stages[-2].uid}", most)
    return None


@dataclass
class Fitted:
    model: LabelModel
    train: DataFrame
    holdout: DataFrame

    def report(self) -> DataFrame:
        """Classification report of the model on its holdout rows."""
        return classification_report(self.model.transform(self.holdout), self.model.label, self.model.output)


def label_classes(df: DataFrame, label: str) -> list[str]:
    """The values of a label, by class id."""
    enc = label_encoding(df, [label]).orderBy("class_id").collect()  # K label values
    return [r["value"] for r in enc]


def _indexed(df: DataFrame, label: str, classes: list[str]) -> DataFrame:
    names = F.array(*[F.lit(c) for c in classes])
    return df.withColumn(_LABEL, (F.array_position(names, F.col(label)) - 1).cast("double"))


def indexed_matrix(
    df: DataFrame,
    label: str,
    inputs: list[str],
    classes: list[str],
    scaling: dict[str, tuple[float, float]] | None = None,
    keep: list[str] | None = None,
) -> tuple[list, DataFrame]:
    """The preparing stages of a model, and its inputs and class ids as trained on."""
    prep = [_input_stage(inputs, scaling), _assembler(inputs)]
    return prep, PipelineModel(prep).transform(_indexed(df, label, classes)).select(_FEATURES, _LABEL, *(keep or []))


def counted_matrix(
    df: DataFrame,
    label: str,
    inputs: list[str],
    classes: list[str],
    scaling: dict[str, tuple[float, float]] | None = None,
    max_bins: int = 32,
) -> tuple[list, DataFrame]:
    """Like ``indexed_matrix``, with inputs as intervals and like rows counted in ``_WEIGHT``.

    A forest splits between intervals anyway, so rows that agree in all of them and in the
    label are the same to it.  It keeps some numbers per tree for every row, which makes many
    single rows costly.
    """
    filled, names = [f"__in_{c}" for c in inputs], [f"__bin_{c}" for c in inputs]
    fill = _input_stage(inputs, scaling)
    rows = PipelineModel([fill]).transform(_indexed(df, label, classes)).select(*filled, _LABEL)
    intervals = interval_stage(filled, names, quantile_cuts(rows, filled, max_bins, single_values=True)).setHandleInvalid("keep")
    counted = intervals.transform(rows).groupBy(*names, _LABEL).agg(F.count("*").alias("__n"))
    parts = F.ceil(F.col("__n") / _ROWS_IN_ONE)
    # Every task of a forest sums up all nodes for itself, so more tasks than cores only add sums.
    # In a fixed order, so that a fit can be repeated.
    weighted = (
        counted.coalesce(df.sparkSession.sparkContext.defaultParallelism)
        .sortWithinPartitions(*names, _LABEL)
        .withColumn(_WEIGHT, F.col("__n") / parts)
        .withColumn("__part", F.explode(F.sequence(F.lit(1).cast("long"), parts)))
    )
    assembler = VectorAssembler(inputCols=names, outputCol=_FEATURES)
    return [fill, intervals, assembler], assembler.transform(weighted).select(_FEATURES, _LABEL, _WEIGHT)


def forest_estimator(forest: ForestSettings) -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol=_FEATURES,
        labelCol=_LABEL,
        predictionCol=_PRED,
        probabilityCol="__prob",
        rawPredictionCol="__raw",
        numTrees=forest.num_trees,
        maxDepth=forest.max_depth,
        maxBins=forest.max_bins,
        seed=forest.seed,
        featureSubsetStrategy=forest.feature_subset,
        minInstancesPerNode=forest.min_instances_per_node,
        maxMemoryInMB=forest.max_memory_mb,
        cacheNodeIds=forest.cache_node_ids,
    )


def split_labelled(df: DataFrame, label: str, keys: list[str], split: SplitSettings = DEFAULT_SPLIT) -> tuple[DataFrame, DataFrame]:
    """(training rows, holdout rows) among rows with a non-NULL ``label``."""
    labelled = df.where(F.col(label).isNotNull())
    flag = holdout_flag(keys, split)
    return labelled.where(~flag), labelled.where(flag)


def fit_forest(
    df: DataFrame,
    label: str,
    inputs: list[str],
    output: str,
    keys: list[str],
    forest: ForestSettings = ForestSettings(),
    split: SplitSettings = DEFAULT_SPLIT,
    standardize: bool = False,
    count_like_rows: bool = False,
) -> Fitted:
    """Fit a random forest on the training side of a reproducible split.

    ``count_like_rows`` suits many rows of few inputs: see ``counted_matrix``.
    """
    train, holdout = split_labelled(df, label, keys, split)
    fitted_on = train if forest.rows_per_label is None else sample_per_label(train, label, forest.rows_per_label, forest.seed)
    classes = label_classes(train, label)
    scaling = None
    if standardize:
        filled = fitted_on.select(*[F.expr(_filled_sql(c)).alias(c) for c in inputs])
        stats = filled.agg(*[F.avg(c).alias(f"m_{c}") for c in inputs], *[F.stddev_pop(c).alias(f"s_{c}") for c in inputs]).first()
        scaling = {}
        for c in inputs:
            sd = stats[f"s_{c}"] or 0.0
            scaling[c] = (float(stats[f"m_{c}"] or 0.0), float(sd) if sd != 0 else 1.0)
    estimator = forest_estimator(forest)
    # A least number of rows in a node is counted in single rows.
    if count_like_rows and forest.min_instances_per_node == 1:
        prep, data = counted_matrix(fitted_on, label, inputs, classes, scaling, forest.max_bins)
        estimator.setWeightCol(_WEIGHT)
    else:
        prep, data = indexed_matrix(fitted_on, label, inputs, classes, scaling)
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rf = estimator.fit(data)
    finally:
        data.unpersist()
    decode = IndexToString(inputCol=_PRED, outputCol=output, labels=classes)
    model = LabelModel(PipelineModel([*prep, rf, decode]), classes, label, output, "forest", inputs)
    return Fitted(model, train, holdout)


def fit_boosting(
    df: DataFrame,
    label: str,
    inputs: list[str],
    output: str,
    keys: list[str],
    boosting: BoostingSettings = BoostingSettings(),
    split: SplitSettings = DEFAULT_SPLIT,
) -> Fitted:
    """Fit multiclass boosting on the training side of a reproducible split."""
    train, holdout = split_labelled(df, label, keys, split)
    classes = label_classes(train, label)
    fitted_on = train if boosting.rows_per_label is None else sample_per_label(train, label, boosting.rows_per_label, boosting.seed)
    prep = PipelineModel([_input_stage(inputs)])
    filled = [f"__in_{c}" for c in inputs]
    data = prep.transform(_indexed(fitted_on, label, classes)).select(*filled, _LABEL)
    trees = fit_trees(data, filled, _LABEL, len(classes), boosting)
    return Fitted(LabelModel(prep, classes, label, output, "boosting", inputs, trees), train, holdout)


def fit_archetype(features: DataFrame, forest: ForestSettings = ForestSettings(), split: SplitSettings = DEFAULT_SPLIT) -> Fitted:
    """Archetype forest over feature rows; the split is keyed on the feature-row key."""
    return fit_forest(features, "archetype", ARCHETYPE_INPUTS, "predicted_archetype", GROUP_KEYS, forest, split)


def fit_style(samples: DataFrame, forest: ForestSettings = ForestSettings(), split: SplitSettings = DEFAULT_SPLIT) -> Fitted:
    """Driving-style forest over standardised per-sample signals; split keyed on (vehicle, time)."""
    return fit_forest(samples, "driving_style", STYLE_INPUTS, "predicted_style", KEY_COLUMNS, forest, split, True, count_like_rows=True)


def fit_surface(samples: DataFrame, boosting: BoostingSettings = BoostingSettings(), split: SplitSettings = DEFAULT_SPLIT) -> Fitted:
    """Road-surface boosting over per-sample signals; split keyed on (vehicle, time)."""
    return fit_boosting(samples, "road_surface", SURFACE_INPUTS, "predicted_surface", KEY_COLUMNS, boosting, split)
