"""Integrity checks of the tables, by hand and against SQL."""

from __future__ import annotations

import json
import tempfile

import pytest

from marketlens import jobs
from marketlens.operators import audit
from marketlens.sources.tables import Marketplace
from tests.conftest import check_against_sql


def test_each_fault_is_counted_and_set_aside(spark):
    # Made-up tables with one fault of each kind.
    ds = Marketplace(
        orders=spark.createDataFrame(
            [(1, " c1", "w1", "a", "2024-01-02", "2024-01-01"), (2, "C1", None, None, "2024-01-01", None), (2, None, "w9", "b", None, None)],
            "id long, client_username string, worker_username string, category string, created_at string, completed_at string"),
        members=spark.createDataFrame([(1, "c1"), (2, "w1"), (None, "x"), (None, "y")], "id long, username string"),
        workers=spark.createDataFrame([(2, "w1 "), (7, "w2")], "user_id long, username string"),
        reviews=spark.createDataFrame([(1, 1), (5, 5), (6, None)], "id long, order_id long"),
        categories=spark.createDataFrame([("a",)], "name string"))
    folder = f"{tempfile.mkdtemp(prefix='audit-')}/rows"
    found = {(r.check_name, r.table_name): (r.checked, r.failed) for r in audit.audit_tables(ds, folder).collect()}
    assert found == {
        ("repeated_key", "service_orders"): (3, 2), ("repeated_key", "members"): (4, 0), ("repeated_key", "worker_profiles"): (2, 0),
        ("repeated_key", "reviews"): (3, 0), ("unknown_client", "service_orders"): (3, 1), ("unknown_worker", "service_orders"): (3, 1),
        ("unknown_service", "service_orders"): (3, 1), ("unknown_member", "worker_profiles"): (2, 1), ("unknown_order", "reviews"): (3, 1),
        ("completed_too_early", "service_orders"): (3, 1)}
    aside = [json.loads(r.record) for r in spark.read.parquet(folder).where("check_name = 'unknown_worker'").collect()]
    assert aside == [{"id": 2, "client_username": None, "worker_username": "w9", "category": "b", "created_at": None, "completed_at": None}]


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_audit_matches_sql(spark, folder, request):
    root = request.getfixturevalue(folder)
    check_against_sql(jobs.audit_marketplace_tables(spark, root), root, audit.AUDIT_TABLES_SQL)


def test_whole_rows_are_not_shuffled(spark, sf001):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")        # as if the bad keys were many
    try:
        plan = audit.failing_rows(jobs._ds(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "hashpartitioning" not in plan
