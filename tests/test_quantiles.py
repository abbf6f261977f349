"""Exact quantiles against NumPy: null groups, many groups, ties and columns without values."""

from __future__ import annotations

import numpy as np

from marketlens.functions.stats import exact_quantiles, feature_quantiles


def test_every_group_matches_numpy(spark):
    rng = np.random.default_rng(5)
    rows = [(None if g == 0 else f"g{g}", float(v)) for g in range(90) for v in rng.integers(0, 50, rng.integers(1, 40))]
    rows += [("empty", None), ("g1", None)]
    found = exact_quantiles(spark.createDataFrame(rows, "g string, v double"), "v", {"a": 0.25, "b": 0.9}, by=["g"]).collect()
    assert len(found) == 90
    for r in found:
        values = [v for g, v in rows if g == r.g and v is not None]
        assert r["_n"] == len(values)
        assert np.allclose([r.a, r.b], np.quantile(values, [0.25, 0.9]), rtol=0, atol=1e-12)


def test_columns_are_computed_together(spark):
    df = spark.range(1001).selectExpr("id AS x", "id % 3 AS `odd name`", "CAST(NULL AS DOUBLE) AS gone")
    assert feature_quantiles(df, ["x", "odd name", "gone"], {"m": 0.5}) == {"x": {"m": 500.0}, "odd name": {"m": 1.0}, "gone": {"m": None}}
    assert exact_quantiles(df, "gone", {"m": 0.5}).collect() == [(0, None)]


def test_whole_columns_match_numpy(spark):
    rng = np.random.default_rng(8)
    columns = {
        "normal": rng.normal(0, 1, 20000), "cents": np.round(rng.exponential(300, 20000), 2), "ties": rng.integers(0, 3, 20000) * 1.0,
        "far": np.append(rng.random(19990), 10.0 ** np.arange(290, 300)), "tiny": rng.integers(0, 9, 20000) * 5e-324,
        "signed": rng.choice([-1.7e308, -1.0, 0.0, 1.0, 1.7e308], 20000), "close": 1 + rng.integers(0, 9, 20000) * 2.0 ** -52,
    }
    df = spark.createDataFrame([tuple(map(float, r)) for r in zip(*columns.values(), strict=True)], list(columns)).repartition(7)
    probs = {"a": 0.0, "b": 0.01, "c": 0.37, "d": 0.99, "e": 1.0}
    found = feature_quantiles(df, list(columns), probs)
    for name, values in columns.items():
        ordered = np.sort(values)
        for k, p in probs.items():
            at = (len(values) - 1) * p
            low, high = ordered[int(np.floor(at))], ordered[int(np.ceil(at))]
            assert found[name][k] == float(low) + (float(high) - float(low)) * (at - np.floor(at)), (name, k)


def test_infinite_and_undefined_values_have_a_place(spark):
    values = [float("-inf"), -1.0, 2.0, 3.0, float("inf"), float("nan"), float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    found = feature_quantiles(df, ["v"], {f"p{k}": k / 6 for k in (0, 2, 3, 6)})["v"]
    assert (found["p2"], found["p3"]) == (2.0, 3.0)
    assert np.isnan(found["p6"])
