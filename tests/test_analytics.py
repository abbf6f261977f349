"""KPI rows, correlations, forecast, pricing, geography and ranking against equivalent DuckDB SQL."""

from __future__ import annotations

import pytest

from marketlens import jobs
from marketlens.operators import  recommendations


def test_approx_active_workers_within_three_percent(spark, odd):
    exact = jobs.exec_kpis(spark, odd).select("active_workers").first()[0]
    approx = jobs.approx_active_workers(spark, odd).first()
    assert abs(approx["active_workers"] - exact) <= 0.03 * exact


def test_approx_rate_quartiles_rank_error(spark, odd):
    import duckdb
    con = duckdb.connect()
    rows = jobs.approx_rate_quartiles(spark, odd).collect()
    assert rows
    for r in rows:
        values = sorted(v for (v,) in con.execute(
            "SELECT hourly_rate FROM read_parquet(?) WHERE trim(profession, ' ' || chr(9)) = ? "
            "AND hourly_rate IS NOT NULL", [f"{odd}/worker_profiles.parquet", r["profession"]]).fetchall())
        n = len(values)
        assert r["workers"] == n
        for p, got in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            assert got in values
            ranks = [i for i, v in enumerate(values) if v == got]
            assert min(abs(i - p * n) for i in ranks + [ranks[-1] + 1]) <= 0.01 * n + 1
