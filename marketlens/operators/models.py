"""Random-forest models over the feature tables, with hold-out metrics and importances.

All four models share one recipe: check the input size, build the feature
table, fit the cleaning steps on all rows, split 80/20 with a seeded hash
(stratified for classifiers), fit an MLlib forest on the training rows and
score the test rows.  The feature table is checkpointed to the session's
checkpoint folder first, because cleaning and training read it many times;
that also cuts the lineage, so a lost executor recomputes from the saved rows.

Results are long-form ``(item, value)`` rows: ``train`` and ``test`` sizes, the
metrics (``rmse`` and ``r2``, or ``accuracy`` and ``f1``) and one
``importance_<feature>`` per feature (impurity-based, 4 places).  Metrics are
optimistic by design of the recipe: cleaning is fitted before the split.

With a folder to keep them in, trained forests are recorded by what they were
trained on.  A later call with the same feature rows and settings, in any
order and partitioning, gets the recorded forest and results back without
training.
"""

from __future__ import annotations

import dataclasses
import hashlib
import time
import uuid

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import round_half_even
from marketlens.operators.cleaning import CleaningModel, clean_for_ml
from marketlens.operators.features import (
    client_features,
    finished_categories,
    holdout_split,
    open_order_features,
    order_features,
    rating_features,
)
from marketlens.session import ensure_checkpoint_dir, work_dir
from marketlens.sources.tables import Marketplace

RESULT_SCHEMA = "item string, value double"


@dataclasses.dataclass(frozen=True)
class ForestSpec:
    """What to predict, from which features, and with which forest."""

    name: str
    target: str
    features: tuple[str, ...]
    classification: bool
    keys: tuple[str, ...] = ("id",)
    num_trees: int = 200
    max_depth: int = 10
    subset: str = "all"
    min_rows: int = 30
    seed: int = 42
    test_fraction: float = 0.2


COMMISSION = ForestSpec("commission_predictor", "commission",
                        ("category_code", "exp_years", "avg_rating", "completed_jobs", "hourly_rate",
                         "min_charge", "accept_rate"), classification=False, max_depth=12)
COMPLETION = ForestSpec("completion_classifier", "completed",
                        ("commission", "exp_years", "avg_rating", "completed_jobs", "hourly_rate",
                         "min_charge", "accept_rate", "category_code"), classification=True, max_depth=10,
                        subset="sqrt")
RATING = ForestSpec("rating_predictor", "stars",
                    ("avg_commission", "worker_order_count", "exp_years", "avg_rating", "completed_jobs",
                     "hourly_rate", "min_charge", "accept_rate"), classification=False, max_depth=10)
CHURN = ForestSpec("churn_predictor", "label", ("total_spent", "cancel_rate", "gov_enc"),
                   classification=True, max_depth=8, subset="sqrt", keys=("username", "governorate"))


@dataclasses.dataclass
class ForestResult:
    """A forest with its results; ``cleaner`` and ``categories`` are what it needs to score raw rows."""

    spec: ForestSpec
    items: DataFrame
    model: object | None = None
    reason: str | None = None
    path: str | None = None
    cleaner: CleaningModel | None = None
    categories: DataFrame | None = None

    @property
    def ran(self) -> bool:
        return self.model is not None

    def save(self, path: str) -> None:
        """Write the forest with its cleaning statistics and categories, as :func:`score_saved` reads them."""
        self.model.write().save(path)
        self.cleaner.save(self.items.sparkSession, f"{path}/cleaning")
        if self.categories is not None:
            self.categories.write.parquet(f"{path}/categories")


#: Memory for the split statistics of one group of tree nodes.  It shapes the forest, so it is the same everywhere.
SPLIT_STATISTICS_MB = 64
ROWS_PER_PARTITION = 50_000


def arranged(rows: DataFrame) -> DataFrame:
    """``rows`` in partitions and an order that depend on their content alone.

    Sampling in MLlib follows partitions and row order; with these fixed, a
    model does not depend on the cluster that trains it.
    """
    parts = max(8, -(-rows.count() // ROWS_PER_PARTITION))
    return rows.repartition(parts, *rows.columns).sortWithinPartitions(*rows.columns)


def _empty(spark: SparkSession, spec: ForestSpec, reason: str) -> ForestResult:
    return ForestResult(spec, spark.createDataFrame([], RESULT_SCHEMA), None, reason)


def regression_metrics(scored: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """One row: hold-out ``rmse`` (2 places) and ``r2`` (3 places) of scored rows."""
    y, p = F.col(label).cast("double"), F.col(prediction)
    mean_y = F.lit(scored.agg(F.avg(y)).first()[0])
    return scored.agg(
        round_half_even(F.sqrt(F.avg((y - p) * (y - p))), 2).alias("rmse"),
        round_half_even(F.lit(1.0) - F.try_divide(F.sum((y - p) * (y - p)), F.sum((y - mean_y) * (y - mean_y))),
                        3).alias("r2"))


def classification_metrics(scored: DataFrame, label: str, prediction: str = "prediction",
                           positive: float = 1.0) -> DataFrame:
    """One row: ``accuracy`` and the F1 of class ``positive`` (3 places, 0 when undefined)."""
    y, p = F.col(label).cast("double"), F.col(prediction)
    tp = F.count_if((y == positive) & (p == positive))
    fp = F.count_if((y != positive) & (p == positive))
    fn = F.count_if((y == positive) & (p != positive))
    return scored.agg(
        round_half_even(F.count_if(y == p) / F.count(F.lit(1)), 3).alias("accuracy"),
        F.coalesce(round_half_even(F.try_divide(2 * tp, 2 * tp + fp + fn), 3), F.lit(0.0)).alias("f1"))


def feature_importances(model, features: list[str]) -> DataFrame:
    """Impurity importance per feature, 4 places, as (feature, importance)."""
    spark = SparkSession.getActiveSession()
    values = model.featureImportances.toArray()
    return spark.createDataFrame([(f, float(np.rint(v * 1e4) / 1e4)) for f, v in zip(features, values)],
                                 "feature string, importance double")


def _metrics(scored: DataFrame, spec: ForestSpec) -> dict[str, float]:
    metrics = (classification_metrics if spec.classification else regression_metrics)(scored, spec.target)
    return {k: (float(v) if v is not None else None) for k, v in metrics.first().asDict().items()}


RECORD_SCHEMA = "run string, item string, value double"


def _content_name(data: DataFrame, settings: str) -> str:
    """A name for the rows of ``data`` as a set with repeats, and for ``settings``."""
    cells = [x for c in data.columns for x in (F.isnull(c), F.col(c))]
    row = data.agg(F.count(F.lit(1)), *[F.sum(F.xxhash64(F.lit(k), *cells).cast("decimal(38,0)")) for k in (1, 2)]).first()
    return hashlib.sha256(f"{settings}|{data.schema.simpleString()}|{tuple(map(str, row))}".encode()).hexdigest()[:32]


def _recorded(spark: SparkSession, spec: ForestSpec, record: str) -> ForestResult | None:
    """The newest complete training run under ``record``, or None."""
    try:
        found = spark.read.schema(RECORD_SCHEMA).parquet(f"{record}/*/items").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if not found:
        return None
    run = max(r["run"] for r in found)
    path = f"{record}/{run}/forest"
    items = [(r["item"], r["value"]) for r in found if r["run"] == run]
    kind = RandomForestClassificationModel if spec.classification else RandomForestRegressionModel
    return ForestResult(spec, spark.createDataFrame(items, RESULT_SCHEMA), kind.load(path), path=path,
                        cleaner=CleaningModel.load(spark, f"{path}/cleaning"))


def train_forest(spec: ForestSpec, rows: DataFrame, keep_in: str | None = None, num_trees: int | None = None,
                 categories: DataFrame | None = None) -> ForestResult:
    """Clean, split, fit and score one forest on the feature table ``rows``.

    With ``keep_in``, the forest is saved in that folder with its cleaning
    statistics and ``categories``, the categories that its codes number; if the folder already
    holds one for the same rows and settings, that one is returned.  A run that
    ends early leaves no entry.

    The row keys travel with the features so that the split tells apart rows
    whose features coincide (for example two reviews of the same worker).
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    data = rows.select(*spec.keys, spec.target, *spec.features).checkpoint(eager=True)
    if keep_in:
        coded = _content_name(categories, "categories") if categories is not None else None
        record = f"{keep_in}/{_content_name(data, repr((spec, num_trees, coded)))}"
        earlier = _recorded(spark, spec, record)
        if earlier is not None:
            return dataclasses.replace(earlier, categories=categories)
    cleaned, _, cleaner = clean_for_ml(data, target=spec.target, features=list(spec.features),
                                       impute_text=False)
    features = [f for f in spec.features if f in cleaner.features]
    cleaned = cleaned.checkpoint(eager=True)
    if cleaned.count() < spec.min_rows or not features:
        return _empty(spark, spec, f"fewer than {spec.min_rows} rows after cleaning")
    split = arranged(holdout_split(cleaned, label=spec.target if spec.classification else None,
                                   test_fraction=spec.test_fraction, seed=spec.seed)).checkpoint(eager=True)
    assembled = VectorAssembler(inputCols=features, outputCol="features").transform(split)
    train, test = assembled.where(F.col("split") == "train"), assembled.where(F.col("split") == "test")
    params = dict(featuresCol="features", labelCol=spec.target, numTrees=num_trees or spec.num_trees,
                  maxDepth=spec.max_depth, featureSubsetStrategy=spec.subset, seed=spec.seed,
                  maxMemoryInMB=SPLIT_STATISTICS_MB, cacheNodeIds=True)
    estimator = RandomForestClassifier(**params) if spec.classification else RandomForestRegressor(**params)
    model = estimator.fit(train.withColumn(spec.target, F.col(spec.target).cast("double")))
    metrics = _metrics(model.transform(test), spec)
    sizes = split.groupBy("split").count().collect()
    counts = {r["split"]: float(r["count"]) for r in sizes}
    items = [("train", counts.get("train", 0.0)), ("test", counts.get("test", 0.0))]
    items += list(metrics.items())
    items += [(f"importance_{r.feature}", r.importance) for r in feature_importances(model, features).collect()]
    result = ForestResult(spec, spark.createDataFrame(items, RESULT_SCHEMA), model, cleaner=cleaner, categories=categories)
    if keep_in:
        run = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        result.path = f"{record}/{run}/forest"
        result.save(result.path)
        # Written last: a run counts once its items are there.
        (spark.createDataFrame([(run, *i) for i in items], RECORD_SCHEMA).coalesce(1).write.parquet(f"{record}/{run}/items"))
    return result


def score_saved(rows: DataFrame, model_path: str, classification: bool) -> DataFrame:
    """``rows`` with a ``prediction`` of the saved forest, and for a classifier the ``probability`` of class 1.

    The rows hold the model's raw features; the cleaning statistics saved with
    the forest fill gaps, clip and scale them, and no row is dropped.
    """
    cleaner = CleaningModel.load(rows.sparkSession, f"{model_path}/cleaning")
    kind = RandomForestClassificationModel if classification else RandomForestRegressionModel
    keys = [c for c in rows.columns if c not in cleaner.features]
    packed = rows.select(F.struct("*").alias("_raw"), *keys, *[F.col(c).cast("double").alias(c) for c in cleaner.features])
    vectors = VectorAssembler(inputCols=cleaner.features, outputCol="features").transform(cleaner.prepare(packed))
    scored = kind.load(model_path).transform(vectors)
    if not classification:
        return scored.select("_raw.*", "prediction")
    chance = F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))
    return scored.select("_raw.*", "prediction", chance.alias("probability"))


def _model_folder(ds: Marketplace, spec: ForestSpec, tag: str | None) -> str | None:
    return None if tag is None else f"{work_dir(ds.orders.sparkSession)}/models/{spec.name}/{tag}"


def commission_predictor(ds: Marketplace, tag: str | None = None, num_trees: int | None = None,
                         rows: DataFrame | None = None) -> ForestResult:
    """Forest regression of order commission from category code and worker profile features.

    ``rows`` are the ``order_features`` of ``ds`` where the caller has them.
    """
    ds.require("orders", "workers", "categories")
    spark = ds.orders.sparkSession
    if ds.orders.count() < COMMISSION.min_rows:
        return _empty(spark, COMMISSION, "too few orders")
    return train_forest(COMMISSION, order_features(ds) if rows is None else rows, _model_folder(ds, COMMISSION, tag), num_trees,
                        finished_categories(ds))


def completion_classifier(ds: Marketplace, tag: str | None = None, num_trees: int | None = None,
                          rows: DataFrame | None = None) -> ForestResult:
    """Forest classification of whether an accepted order is completed (1) or cancelled (0).

    ``rows`` are the ``order_features`` of ``ds`` where the caller has them.
    """
    ds.require("orders", "workers", "categories")
    spark = ds.orders.sparkSession
    rows = order_features(ds) if rows is None else rows
    if rows.count() < COMPLETION.min_rows:
        return _empty(spark, COMPLETION, "too few completed or cancelled orders")
    return train_forest(COMPLETION, rows, _model_folder(ds, COMPLETION, tag), num_trees, finished_categories(ds))


def score_open_orders(ds: Marketplace, model_path: str) -> DataFrame:
    """``(id, probability, will_complete)`` of every unfinished order, by a saved completion model.

    Missing values, and categories the model never saw, take the median it learnt.
    """
    rows = open_order_features(ds, ds.orders.sparkSession.read.parquet(f"{model_path}/categories"))
    return score_saved(rows, model_path, classification=True).select(
        "id", "probability", (F.col("probability") > 0.5).alias("will_complete"))


def rating_predictor(ds: Marketplace, tag: str | None = None, num_trees: int | None = None) -> ForestResult:
    """Forest regression of review stars from worker order aggregates and profile features."""
    ds.require("orders", "workers", "reviews")
    spark = ds.orders.sparkSession
    if ds.reviews.count() < RATING.min_rows:
        return _empty(spark, RATING, "too few reviews")
    return train_forest(RATING, rating_features(ds), _model_folder(ds, RATING, tag), num_trees)


def churn_predictor(ds: Marketplace, tag: str | None = None, num_trees: int | None = None,
                    min_orders: int = 50) -> ForestResult:
    """Forest classification of whether a client orders more than twice (a re-order model).

    Spend nearly reveals the label, so the metrics are optimistic.
    """
    ds.require("orders", "members")
    spark = ds.orders.sparkSession
    if ds.orders.count() < min_orders:
        return _empty(spark, CHURN, "too few orders")
    rows = client_features(ds)
    if rows.select("label").distinct().count() < 2:
        return _empty(spark, CHURN, "only one class")
    return train_forest(CHURN, rows, _model_folder(ds, CHURN, tag), num_trees)
