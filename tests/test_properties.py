"""Properties that hold whatever the data: idempotent filters, partition-independent results,
counts that add up, and plans that stay in the JVM."""

from __future__ import annotations

import contextlib
import io

import pytest

from marketlens import jobs
from marketlens.operators import customers, filters, services
from marketlens.sources.tables import load_marketplace
from tests.conftest import same_rows


@pytest.fixture(scope="module")
def ds(spark, odd):
    return load_marketplace(spark, odd)


def test_filters_are_idempotent(ds):
    once = filters.filter_date_range(ds, "2025-01-01", "2025-06-30")
    twice = filters.filter_date_range(once, "2025-01-01", "2025-06-30")
    same_rows(once.orders.collect(), twice.orders.collect())
    s1 = filters.filter_status(ds, "cancelled")
    same_rows(s1.orders.collect(), filters.filter_status(s1, "CANCELLED").orders.collect())


@pytest.mark.parametrize("operator", [services.service_revenue_cancel, customers.customer_segmentation,
                                      ])
def test_results_survive_repartitioning(ds, operator):
    shuffled = ds.replace(orders=ds.orders.repartition(7), members=ds.members.repartition(5),
                          workers=ds.workers.repartition(3), reviews=ds.reviews.repartition(4))
    assert sorted(map(tuple, operator(ds).collect()), key=str) == sorted(map(tuple, operator(shuffled).collect()), key=str)


@pytest.mark.parametrize("job", [jobs.service_revenue_in_range, jobs.customer_segmentation, jobs.worker_scores,
                                 jobs.exec_kpis, jobs.demand_forecast, jobs.geographic_opportunity,
                                 jobs.rating_correlations, jobs.order_features, jobs.worker_recommender])
def test_plans_have_no_python_steps(spark, odd, job):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        job(spark, odd).explain("formatted")
    plan = out.getvalue()
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_date_filter_reaches_the_scan(spark, odd):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        jobs.orders_in_date_range(spark, odd).explain("formatted")
    assert "GreaterThanOrEqual(created_at" in out.getvalue()
