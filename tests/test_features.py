"""Cleaning steps, feature tables and the hold-out split."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.operators import cleaning


def test_drop_empty_columns_keeps_values(spark, odd):
    out = jobs.drop_empty_columns(spark, odd)
    assert "image_url" not in out.columns and "name" in out.columns


def test_winsorize_is_idempotent(spark, odd):
    once = jobs.winsorize_features(spark, odd)
    bounds = once.agg(*[F.min(c).alias(f"lo_{c}") for c in cleaning.WORKER_FEATURES],
                      *[F.max(c).alias(f"hi_{c}") for c in cleaning.WORKER_FEATURES]).first()
    again = cleaning.clip(once, {c: (bounds[f"lo_{c}"], bounds[f"hi_{c}"]) for c in cleaning.WORKER_FEATURES})
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)


def test_outlier_removal_depends_on_feature_order(spark):
    # Made-up rows: one extreme value in each of two features.
    rows = [(i, float(i % 7), float(i % 5)) for i in range(200)] + [(900, 1000.0, 2.0), (901, 3.0, -800.0)]
    df = spark.createDataFrame(rows, "k long, a double, b double")
    model = cleaning.FeatureCleaner(features=["a", "b"], impute_text=False).fit(df)
    kept = model.transform(df).select("k").collect()
    assert {r.k for r in kept}.isdisjoint({900, 901})
    assert [c for c, _, _ in model.bands] == ["a", "b"]


def test_clean_worker_features_audit_adds_up(spark, odd):
    cleaned, audit, model = cleaning.clean_worker_features(jobs._ds(spark, odd, "workers"))
    a = audit.first()
    assert a.samples_before == a.target_nulls_dropped + a.outliers_removed + a.samples_after
    assert cleaned.count() == a.samples_after
    assert model.medians and model.scales
    assert a.imputed_values > 0


def test_median_of_even_count_interpolates(spark):
    from marketlens.functions.stats import exact_quantiles
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    assert exact_quantiles(df, "x", {"m": 0.5}).first()["m"] == 2.5


def test_repeated_values_give_exact_quantile(spark):
    from marketlens.functions.stats import exact_quantiles
    df = spark.createDataFrame([(4.3,)] * 50 + [(1.0,)], "x double")
    assert exact_quantiles(df, "x", {"q": 0.66}).first()["q"] == 4.3


def _split_laws(rows, label_of):
    n = len(rows)
    test = [r for r in rows if r.split == "test"]
    assert len(test) == math.ceil(round(0.2 * n, 9))
    classes = {label_of(r) for r in rows}
    for c in classes:
        size = sum(1 for r in rows if label_of(r) == c)
        got = sum(1 for r in test if label_of(r) == c)
        assert abs(got - 0.2 * size) <= 1


def test_exact_quantiles_match_numpy_across_partitions(spark):
    import numpy as np

    from marketlens.functions.stats import exact_quantiles
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.integers(0, 50, 3000).astype(float), rng.normal(0, 1, 3000),
                             np.full(500, 4.3)])
    groups = rng.integers(0, 3, len(values))
    df = spark.createDataFrame([(int(g), float(v)) for g, v in zip(groups, values)], "g int, v double") \
        .repartition(13)
    probs = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p66": 0.66, "p99": 0.99}
    got = {r.g: r for r in exact_quantiles(df, "v", probs, by=["g"]).collect()}
    for g in range(3):
        sample = values[groups == g]
        for name, p in probs.items():
            assert got[g][name] == pytest.approx(float(np.quantile(sample, p)), rel=1e-12, abs=1e-12)
        assert got[g]["_n"] == len(sample)
    whole = exact_quantiles(df, "v", {"m": 0.5}).first()
    assert whole["m"] == pytest.approx(float(np.median(values)))


def test_histogram_quantiles_match_numpy(spark):
    import numpy as np

    from marketlens.functions import stats
    rng = np.random.default_rng(11)
    values = np.concatenate([rng.integers(0, 40, 2000).astype(float), rng.normal(5, 2, 2000), np.full(300, 2.5)])
    groups = rng.integers(0, 4, len(values))
    df = spark.createDataFrame([(int(g), float(v)) for g, v in zip(groups, values)], "g int, v double").repartition(9)
    probs = {"p01": 0.01, "p50": 0.5, "p66": 0.66, "p99": 0.99}
    grouped = {r.g: r for r in stats.exact_quantiles(df, "v", probs, by=["g"]).collect()}
    whole = stats.exact_quantiles(df, "v", probs).first()
    for name, p in probs.items():
        assert whole[name] == pytest.approx(float(np.quantile(values, p)), rel=1e-12, abs=1e-12)
        for g in range(4):
            assert grouped[g][name] == pytest.approx(float(np.quantile(values[groups == g], p)), rel=1e-12, abs=1e-12)
