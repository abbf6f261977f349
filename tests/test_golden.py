"""Hand-worked expectations on the seven-order marketplace of tests.golden."""

from __future__ import annotations

import pytest

from marketlens.operators import (
    accounts,
    customers,
    filters,
    recommendations,
    services,
)
from marketlens.plans import training
from tests.golden import golden


@pytest.fixture(scope="module")
def ds(spark):
    return golden(spark)


def test_end_date_means_midnight(ds):
    ids = {r.id for r in filters.filter_date_range(ds, end="2024-04-30").orders.collect()}
    assert 7 not in ids and len(ids) == 6
    whole = {r.id for r in filters.filter_date_range(ds, end="2024-04-30", whole_end_day=True).orders.collect()}
    assert 7 in whole


def test_one_good_review_passes_rating_filter(ds):
    assert filters.filter_min_rating(ds, 5).orders.count() == 7


def test_capacity_vs_demand(ds):
    got = {r.service: (r.workers, r.orders, r.ratio) for r in services.capacity_vs_demand(ds).collect()}
    assert got == {"plumbing": (2, 5, 2.5), "electrical": (0, 2, 0.0), "carpentry": (1, 0, 0.0)}


def test_segments(ds):
    got = {r.username: r.segment for r in customers.customer_segmentation(ds).collect()}
    assert got == {"c1": "VIP", "c2": "Loyal", "c3": "At Risk", "c4": "New"}


def test_satisfaction_by_service(ds):
    got = {r.service: r.avg_rating for r in services.satisfaction_by_service(ds).collect()}
    assert got == {"plumbing": 4.67, "electrical": 1.0}


def test_recommendations_in_priority_order(ds):
    recs = recommendations.recommendations(ds, training.advisor_inputs(ds, num_trees=5)).collect()
    got = [(r.type, r.subject, r.priority) for r in recs]
    assert got == [("workforce", "electrical", "high"), ("risk", "electrical", "high"),
                   ("expansion", "south", "medium"), ("revenue", "plumbing", "medium"),
                   ("advisor", None, "medium")]
    assert [r.rank for r in recs] == [1, 2, 3, 4, 5]
    assert recs[0].metric == 1.0 and recs[1].metric == 50.0 and recs[4].metric == 0.0


def test_page_report_dispatch(ds):
    from marketlens.plans import reports
    page = reports.page_report(ds, "customer", start="2024-01-01", end="2024-04-30", governorate="north")
    assert page["customer_kpis"].first().total_clients == 2
    assert set(reports.page_report(ds, "executive")) >= {"exec_kpis", "best_services", "status_distribution"}
    with pytest.raises(ValueError):
        reports.page_report(ds, "nowhere")


def test_batch_job_from_csv_files(spark, tmp_path):
    from marketlens.plans import reports
    from tests.golden import MEMBERS, ORDERS, REVIEWS, WORKERS
    # Made-up tables written as CSV files.
    def write(name, header, rows):
        path = tmp_path / f"{name}.csv"
        path.write_text(header + "\n" + "\n".join(",".join("" if v is None else str(v) for v in r) for r in rows) + "\n")
        return str(path)
    paths = {
        "users": write("users", "id,username,name,role,governorate,date_joined", MEMBERS),
        "workers": write("workers", "user_id,username,name,governorate,profession,experience_years,average_rating,"
                                    "completed_jobs,accept_rate,is_available,hourly_rate,minimum_charge", WORKERS),
        "orders": write("orders", "id,status,category,client_username,worker_username,commission,created_at,"
                                  "completed_at", ORDERS),
        "ratings": write("ratings", "id,stars,order_id,client_username,worker_username,created_at", REVIEWS),
        "categories": write("categories", "id,name", [(1, "plumbing"), (2, "electrical")]),
    }
    saved = {r.name: r.rows for r in reports.analyze_csv_files(spark, paths, str(tmp_path / "snap"), num_trees=3).collect()}
    assert saved["service_orders"] == 7 and saved["exec_kpis"] == 1 and saved["recommendations"] == 5


def test_global_risk_rules_fire_and_stay_silent(ds):
    from pyspark.sql import functions as F
    # Made-up variant: most orders cancelled and every review one star.
    risky = ds.replace(orders=ds.orders.withColumn("status", F.when(F.col("id") <= 5, F.lit("cancelled "))
                                                   .otherwise(F.col("status"))),
                       reviews=ds.reviews.withColumn("stars", F.lit(1).cast("bigint")))
    cancel = recommendations.rec_cancellation_risk(risky).collect()
    assert len(cancel) == 1 and cancel[0].priority == "high" and cancel[0].metric == pytest.approx(600 / 7)
    rating = recommendations.rec_rating_risk(risky).collect()
    assert len(rating) == 1 and rating[0].metric == 1.0
    assert recommendations.rec_cancellation_risk(ds).count() == 0
    assert recommendations.rec_rating_risk(ds).count() == 0


def test_cohort_retention(ds):
    got = {(r.cohort, r.month): (r.months_later, r.clients, r.active, r.share) for r in customers.cohort_retention(ds).collect()}
    assert got == {("2024-01", "2024-01"): (0, 1, 1, 1.0), ("2024-01", "2024-02"): (1, 1, 1, 1.0), ("2024-01", "2024-04"): (3, 1, 1, 1.0),
                   ("2024-02", "2024-02"): (0, 1, 1, 1.0), ("2024-02", "2024-04"): (2, 1, 1, 1.0), ("2024-04", "2024-04"): (0, 2, 2, 1.0)}


def test_order_backlog(ds):
    from pyspark.sql import functions as F
    orders = ds.orders.withColumn("cancelled_at", F.when(F.col("id") == 6, F.lit("2024-04-10").cast("timestamp_ntz")))
    got = {(r.service, str(r.day)): r.open_orders for r in services.order_backlog(ds.replace(orders=orders)).collect()}
    assert len(got) == 2 * 7 and {k: n for k, n in got.items() if n} == {
        ("plumbing", "2024-04-02"): 1, ("plumbing", "2024-04-03"): 1, ("plumbing", "2024-04-30"): 2, ("electrical", "2024-04-03"): 1}


def test_review_words(spark, ds):
    # Made-up reviews.
    rows = [(5, "Great, great work!"), (2, "(work) n/a"), (1, " N/a "), (None, "great"), (4, "... \U0001f600"), (3, None)]
    reviews = spark.createDataFrame(rows, "stars bigint, review string")
    got = {r.word: (r.reviews, r.mean_stars) for r in services.review_words(ds.replace(reviews=reviews)).collect()}
    assert got == {"great": (1, 5.0), "work": (2, 3.5), "n/a": (1, 2.0), "\U0001f600": (1, 4.0)}


def test_accounts_of_one_person(spark, ds):
    # Made-up accounts: a chain over phone, e-mail and username; a phone that equals a username; missing values.
    rows = [(4, "d", "050", "x@y"), (3, " d", "060", None), (2, "b", "060 ", "NA"), (9, "i", "070", "X@Y "), (5, "070", "N/A", "na"),
            (6, "f", "", "null"), (6, "g", None, None), (7, "g", "nan", "z")]
    members = spark.createDataFrame(rows, "id bigint, username string, phone string, email string")
    got = {r.member_id: (r.person_id, r.accounts) for r in accounts.merge_member_accounts(ds.replace(members=members)).collect()}
    assert got == {2: (2, 4), 3: (2, 4), 4: (2, 4), 9: (2, 4), 5: (5, 1), 6: (6, 2), 7: (6, 2)}


def test_clients_to_contact(spark, ds):
    from pyspark.sql import functions as F
    orders = ds.orders.withColumn("client_phone", F.when(F.col("id") == 1, " 0123 ").when(F.col("id") == 3, " "))
    got = customers.client_reactivation(ds.replace(orders=orders)).collect()
    # c1 (VIP) waited 28 and 56 days between orders, 42 in the median, and ordered 29 days before the end; c2 (Loyal) 28 days.
    assert got == []
    later = orders.union(orders.where("id = 7").withColumn("created_at", F.lit("2024-06-01").cast("timestamp_ntz")).withColumn("id", F.lit(8)))
    got = {r.username: r for r in customers.client_reactivation(ds.replace(orders=later)).collect()}
    assert got["c1"].phone == "0123" and got["c1"].days_since == pytest.approx(60 + 14 / 24) and "c3" not in got
