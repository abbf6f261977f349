"""Page reports: filters and narrowing take effect in every section; results stack into one table."""

from __future__ import annotations

import json

import pytest

from marketlens import load_marketplace
from marketlens.plans import reports


@pytest.fixture(scope="module")
def small(spark, sf0001):
    """Three made-up orders with their workers, clients and reviews, in the shape of the stored tables."""
    ds = load_marketplace(spark, sf0001)
    orders = spark.sql("""SELECT * FROM VALUES
        (1L, 'COMPLETED', 'Paint', 'ann', 'wes', 100D, TIMESTAMP_NTZ '2025-01-10 08:00:00', TIMESTAMP_NTZ '2025-01-10 12:00:00'),
        (2L, 'CANCELLED', 'Paint', 'bob', 'wes', 50D, TIMESTAMP_NTZ '2025-02-10 08:00:00', NULL),
        (3L, 'COMPLETED', 'Clean', 'ann', 'xia', 70D, TIMESTAMP_NTZ '2025-03-10 08:00:00', TIMESTAMP_NTZ '2025-03-10 10:00:00')
        AS t(id, status, category, client_username, worker_username, commission, created_at, completed_at)""")
    workers = ds.workers.limit(3).toPandas().assign(username=["wes", "xia", "yan"], profession=["Paint", "Clean", "Clean"])
    reviews = spark.sql("""SELECT * FROM VALUES (1L, 1L, 5L, 'wes', TIMESTAMP_NTZ '2025-01-11 00:00:00'),
        (3L, 3L, 1L, 'xia', TIMESTAMP_NTZ '2025-03-11 00:00:00') AS t(id, order_id, stars, worker_username, created_at)""")
    members = spark.createDataFrame([("ann", "client", "Giza"), ("bob", "client", "Cairo"), ("cat", "client", "Giza")],
                                    "username string, role string, governorate string").selectExpr(
        "*", "username AS name", "CAST(NULL AS TIMESTAMP_NTZ) AS date_joined")
    return ds.replace(orders=orders, workers=spark.createDataFrame(workers, ds.workers.schema), reviews=reviews, members=members)


def test_workforce_page_narrows_workers_and_reviews(small):
    page = reports.page_report(small, "workforce", service="Paint")
    kpis = page["workforce_kpis"].first()
    assert (kpis.total_workers, kpis.avg_worker_rating, kpis.revenue_per_worker, kpis.top_category) == (1, 5.0, 150.0, "Paint")
    assert [tuple(r) for r in page["satisfaction_trend"].collect()] == [("2025-01", 5.0)]
    assert [r.username for r in page["worker_scores"].collect()] == ["wes"]


def test_customer_page_narrows_clients(small):
    page = reports.page_report(small, "customer", governorate="Giza")
    kpis = page["customer_kpis"].first()
    assert (kpis.total_clients, kpis.repeat_clients, kpis.avg_fulfillment_hours, kpis.cancellation_rate) == (1, 1, 3.0, 0.0)


def test_executive_page_stacks_into_rows(small):
    page = reports.page_report(small, "executive", start="2025-02-01")
    rows = reports.report_rows(page).collect()
    assert {r.section for r in rows} == set(page)
    kpis = next(json.loads(r.row) for r in rows if r.section == "exec_kpis")
    assert (kpis["total_orders"], kpis["completion_rate"]) == (2, 50.0)


def test_missing_parts_leave_out_their_breakdowns_only(small):
    gaps = small.replace(reviews=None, orders=small.orders.drop("category"))
    found = set(reports.possible_breakdowns(gaps))
    assert {"order_funnel", "province_stats", "time_to_complete"} <= found
    assert not {"best_services", "satisfaction_trend", "satisfaction_by_service"} & found


def test_analysis_reads_orders_a_fixed_number_of_times(spark, odd):
    results = reports.analysis_results(load_marketplace(spark, odd))
    readers = {name for name, df in results.items() if any("service_orders" in f for f in df.inputFiles())}
    assert readers == {"time_to_complete", "satisfaction_by_service", "order_correlations", "rating_correlations"}
