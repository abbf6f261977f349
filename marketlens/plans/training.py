"""The model run: forests, clustering, ranking, forecast, pricing, geography and recommendations.

Each part that lacks enough data is skipped with its reason; the others run.
Model results are gathered as long-form ``(model, item, value)`` rows, which
the advisory rule reads.
"""

from __future__ import annotations

import dataclasses
import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators import clustering, forecast, market, models, ranking, recommendations
from marketlens.operators.features import order_features
from marketlens.session import ensure_checkpoint_dir
from marketlens.sources.tables import Marketplace

MODEL_RESULT_SCHEMA = "model string, item string, value double"


@dataclasses.dataclass
class ModelRun:
    forests: dict[str, models.ForestResult]
    clusters: clustering.Clustering
    results: DataFrame
    tables: dict[str, DataFrame]

    def models(self) -> dict[str, object]:
        """Everything that was fitted, by name, ready to be saved."""
        return fitted_models(self.forests, self.clusters)


def fitted_models(forests: dict[str, models.ForestResult], clusters: clustering.Clustering) -> dict[str, object]:
    """The forests and clusters that had enough data; each has a ``save(path)``."""
    found: dict[str, object] = {name: r for name, r in forests.items() if r.ran}
    return found | ({"worker_clustering": clusters.model} if clusters.ran else {})


def recommender_summary(ds: Marketplace) -> DataFrame:
    """Long-form totals of the worker recommender: workers scored, professions covered and score weights."""
    scored = ranking.worker_match_scores(ds)
    weights = {f"weight_{c}": v for c, v in ranking.MATCH_WEIGHTS.items()}
    stats = scored.agg(F.count(F.lit(1)).cast("double").alias("workers_scored"),
                       F.count_distinct("profession").cast("double").alias("professions"),
                       *[F.lit(v).alias(k) for k, v in weights.items()])
    return (stats.where(F.col("workers_scored") > 0)
            .unpivot([], ["workers_scored", "professions", *weights], "item", "value")
            .select(F.lit("worker_recommender").alias("model"), "item", "value"))


def forest_results(ds: Marketplace, names=("commission_predictor", "completion_classifier", "churn_predictor",
                                           "rating_predictor"),
                   tag: str | None = None, num_trees: int | None = None) -> dict[str, models.ForestResult]:
    """Train the named forests, or take them from the record of earlier runs; both order models share one feature table."""
    ensure_checkpoint_dir(ds.orders.sparkSession)
    orders = order_features(ds).checkpoint()
    trainers = {"commission_predictor": functools.partial(models.commission_predictor, rows=orders),
                "completion_classifier": functools.partial(models.completion_classifier, rows=orders),
                "rating_predictor": models.rating_predictor,
                "churn_predictor": models.churn_predictor}
    return {n: trainers[n](ds, tag=tag, num_trees=num_trees) for n in names}


def model_results(ds: Marketplace, forests: dict[str, models.ForestResult]) -> DataFrame:
    """Every forest's items plus the recommender totals, as (model, item, value)."""
    parts = [r.items.select(F.lit(name).alias("model"), "item", "value") for name, r in forests.items()]
    parts.append(recommender_summary(ds))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def advisor_inputs(ds: Marketplace, tag: str | None = None, num_trees: int | None = None) -> DataFrame:
    """Model results of the three forests the advisory rule counts, plus the recommender totals."""
    forests = forest_results(ds, ("commission_predictor", "completion_classifier", "churn_predictor"),
                             tag=tag, num_trees=num_trees)
    return model_results(ds, forests)


def train_models(ds: Marketplace, tag: str | None = None, num_trees: int | None = None) -> ModelRun:
    """Run every model and analysis of the model page; parts without enough data are left out."""
    forests = forest_results(ds, tag=tag, num_trees=num_trees)
    results = model_results(ds, forests)
    clusters = clustering.fit_worker_clusters(ds)
    tables = {
        "worker_recommender": ranking.worker_recommender(ds),
        "demand_forecast": forecast.demand_forecast(ds),
        "optimal_pricing_zones": market.optimal_pricing_zones(ds),
        "geographic_opportunity": market.geographic_opportunity(ds),
        "recommendations": recommendations.recommendations(ds, results),
    }
    if clusters.ran:
        tables["worker_clustering"] = clusters.assignments
        tables["cluster_centroids"] = clustering.centroids_of(clusters.assignments)
    for name, r in forests.items():
        if r.ran:
            tables[name] = r.items
    return ModelRun(forests, clusters, results, tables)
