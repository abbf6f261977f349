"""Forests and clustering: size guards, split sizes, importances, planted signal and cluster laws."""

from __future__ import annotations

import json
import math
import os
import subprocess
import sys
import tempfile

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressionModel

from marketlens import jobs
from marketlens.operators import  models
from tests.golden import golden


def _items(result):
    return {r.item: r.value for r in result.items.collect()}


def _check_common(items, features):
    n = items["train"] + items["test"]
    assert items["test"] == math.ceil(round(0.2 * n, 9))
    imps = [items[f"importance_{f}"] for f in features if f"importance_{f}" in items]
    assert imps and all(v >= 0 for v in imps)
    assert abs(sum(imps) - 1) <= 0.001


def test_guards_leave_small_data_empty(spark):
    ds = golden(spark)
    for trainer in (models.commission_predictor, models.completion_classifier, models.rating_predictor,
                    models.churn_predictor):
        result = trainer(ds, num_trees=5)
        assert not result.ran and result.items.count() == 0 and result.reason


def test_commission_predictor_learns_category(spark, sf0001):
    ds = jobs._ds(spark, sf0001)
    path = tempfile.mkdtemp(prefix="model-")
    result = models.train_forest(models.COMMISSION, models.order_features(ds), path, num_trees=30)
    items = _items(result)
    _check_common(items, models.COMMISSION.features)
    assert items["r2"] > 0
    assert items["importance_category_code"] == max(v for k, v in items.items() if k.startswith("importance_"))
    assert RandomForestRegressionModel.load(result.path).numFeatures == len(models.COMMISSION.features)


def test_completion_classifier_metrics_in_range(spark, sf0001):
    items = _items(models.completion_classifier(jobs._ds(spark, sf0001), num_trees=20))
    _check_common(items, models.COMPLETION.features)
    assert 0 <= items["accuracy"] <= 1 and 0 <= items["f1"] <= 1


def test_churn_predictor_is_optimistic(spark, sf0001):
    items = _items(models.churn_predictor(jobs._ds(spark, sf0001), num_trees=20))
    _check_common(items, models.CHURN.features)
    assert items["accuracy"] > 0.7


def test_metrics_by_hand(spark):
    # Made-up scored rows.
    reg = spark.createDataFrame([(1.0, 2.0), (3.0, 3.0), (5.0, 4.0)], "y double, prediction double")
    r = models.regression_metrics(reg, "y").first()
    assert r.rmse == round(math.sqrt(2 / 3), 2) and r.r2 == 0.75
    cls = spark.createDataFrame([(1, 1.0), (1, 0.0), (0, 1.0), (0, 0.0), (1, 1.0)], "y int, prediction double")
    c = models.classification_metrics(cls, "y").first()
    assert c.accuracy == 0.6 and c.f1 == round(2 * 2 / (2 * 2 + 1 + 1), 3)
    none = spark.createDataFrame([(0, 0.0)], "y int, prediction double")
    assert models.classification_metrics(none, "y").first().f1 == 0.0


def test_saved_forest_scores_raw_rows(spark):
    rows = spark.range(400).selectExpr(
        "id AS order_id", "CAST(id % 4 AS INT) AS category_enc", "CAST(50 + 100 * (id % 4) + id % 7 AS DOUBLE) AS commission", "CAST(id % 9 AS DOUBLE) AS exp")
    spec = models.ForestSpec("small", "commission", ("category_enc", "exp"), classification=False, max_depth=4, keys=("order_id",))
    path = models.train_forest(spec, rows, tempfile.mkdtemp(prefix="model-"), num_trees=10).path
    raw = spark.createDataFrame([(1, 0, 3.0, "a"), (2, 3, None, "b"), (3, None, 500.0, "c")], "k int, category_enc int, exp double, note string")
    scored = {r.k: r for r in models.score_saved(raw, path, classification=False).collect()}
    assert abs(scored[1].prediction - 53) < 40 and abs(scored[2].prediction - 353) < 40
    assert scored[3].prediction is not None and (scored[2].note, scored[2].exp) == ("b", None)


def test_rows_are_arranged_by_content_alone(spark):
    rows = spark.range(5000).selectExpr("id % 700 AS a", "id AS b")
    one, two = (models.arranged(rows.repartition(n)).selectExpr("spark_partition_id() AS p", "a", "b").collect() for n in (3, 11))
    assert one == two


def test_open_orders_are_scored_alike_and_once(spark, sf0001):
    ds = jobs._ds(spark, sf0001, "orders", "workers", "categories")
    trained = models.completion_classifier(ds, tag="open-orders", num_trees=10)
    scored = models.score_open_orders(ds, trained.path)
    waiting = ds.orders.where("replace(upper(btrim(status, ' \t\n')), ' ', '_') in ('PENDING', 'IN_PROGRESS', 'WAITING')")
    assert scored.count() == waiting.count() > 0
    assert scored.where("probability is null or probability not between 0 and 1 or will_complete <> (probability > 0.5)").count() == 0
    inputs = waiting.selectExpr("id", "btrim(category) AS category", "commission", "btrim(worker_username) AS worker").distinct()
    alike = (scored.join(inputs.groupBy("id").count().where("count = 1"), "id", "left_semi").join(inputs, "id")
             .selectExpr("struct(category, commission, worker) AS inputs", "probability").distinct())
    assert alike.count() == alike.select("inputs").distinct().count() > 1
    assert sorted(scored.collect()) == sorted(models.score_open_orders(ds, trained.path).collect())
    assert models.score_open_orders(ds.replace(orders=ds.orders.limit(0)), trained.path).count() == 0


TRAIN_ON_CORES = """
import json, sys
from marketlens import jobs
from marketlens.operators import models
from marketlens.session import local_session
spark = local_session(cores=int(sys.argv[1]))
ds = jobs._ds(spark, sys.argv[2])
found = {f.__name__: sorted(map(tuple, f(ds, num_trees=3).items.collect())) for f in (
    models.commission_predictor, models.completion_classifier, models.rating_predictor, models.churn_predictor)}
print("RESULT" + json.dumps(found))
"""


def test_forests_do_not_depend_on_the_number_of_cores(sf0001):
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    runs = [subprocess.Popen([sys.executable, "-c", TRAIN_ON_CORES, cores, sf0001], stdout=subprocess.PIPE, text=True, cwd=package)
            for cores in ("2", "4")]
    two, four = (json.loads(run.communicate()[0].split("RESULT")[1]) for run in runs)
    assert all(two.values()) and two == four
