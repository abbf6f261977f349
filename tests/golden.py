"""A seven-order marketplace whose results were worked out by hand.

All names, ids and values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from marketlens.sources.tables import Marketplace


def ts(text: str | None):
    return dt.datetime.fromisoformat(text) if text else None


MEMBERS = [
    (1, "c1", "C One", "client", "north", "2024-01-05 00:00:00"),
    (2, "c2", "C Two", "client", "north", "2024-01-20 00:00:00"),
    (3, "c3", "C Three", "client", "south", "2024-01-25 00:00:00"),
    (4, "c4", "C Four", "client", "south", "2024-03-02 00:00:00"),
    (5, "c5", "C Five", "client", "east", "2024-03-09 00:00:00"),
    (6, "w1", "W One", "worker", "north", "2024-01-01 00:00:00"),
    (7, "w2", "W Two", "worker", "east", "2024-01-01 00:00:00"),
    (8, "w3", "W Three", "worker", "east", "2024-01-01 00:00:00"),
    (9, "a1", "A One", "admin", "north", "2024-01-01 00:00:00"),
]
WORKERS = [
    (6, "w1", "W One", "north", "plumbing", 10, 4.5, 100, 90.0, True, 100.0, 200.0),
    (7, "w2", "W Two", "east", "plumbing", 5, 3.0, 40, 60.0, False, 0.0, 100.0),
    (8, "w3", "W Three", "east", "carpentry", 1, 2.0, 10, 50.0, True, None, 50.0),
]
ORDERS = [
    (1, "COMPLETED", "plumbing", "c1", "w1", 100.0, "2024-01-08 09:00:00", "2024-01-08 11:00:00"),
    (2, "COMPLETED", "plumbing", "c1", "w1", 200.0, "2024-02-05 09:00:00", "2024-02-05 12:00:00"),
    (3, "COMPLETED", "plumbing", "c1", "w2", 100.0, "2024-04-01 10:00:00", "2024-04-01 11:30:00"),
    (4, "COMPLETED", "electrical", "c2", "w2", 50.0, "2024-02-06 14:00:00", "2024-02-06 16:30:00"),
    (5, "PENDING", "plumbing", "c2", "w1", 50.0, "2024-04-02 09:00:00", None),
    (6, "CANCELLED", "electrical", "c3", "w2", 40.0, "2024-04-03 18:00:00", None),
    (7, "IN_PROGRESS", "plumbing", "c4", "w1", 60.0, "2024-04-30 08:00:00", None),
]
REVIEWS = [
    (1, 5, 1, "c1", "w1", "2024-01-08 11:00:00"),
    (2, 4, 2, "c1", "w1", "2024-02-05 12:00:00"),
    (3, 5, 3, "c1", "w2", "2024-04-01 11:30:00"),
    (4, 1, 4, "c2", "w2", "2024-02-06 16:30:00"),
]


def golden(spark) -> Marketplace:
    members = spark.createDataFrame(
        [(i, u, n, r, g, ts(d)) for i, u, n, r, g, d in MEMBERS],
        "id bigint, username string, name string, role string, governorate string, date_joined timestamp_ntz")
    workers = spark.createDataFrame(
        WORKERS, "user_id bigint, username string, name string, governorate string, profession string, "
                 "experience_years bigint, average_rating double, completed_jobs bigint, accept_rate double, "
                 "is_available boolean, hourly_rate double, minimum_charge double")
    orders = spark.createDataFrame(
        [(i, s, c, cu, wu, m, ts(a), ts(b)) for i, s, c, cu, wu, m, a, b in ORDERS],
        "id bigint, status string, category string, client_username string, worker_username string, "
        "commission double, created_at timestamp_ntz, completed_at timestamp_ntz")
    reviews = spark.createDataFrame(
        [(i, s, o, c, w, ts(t)) for i, s, o, c, w, t in REVIEWS],
        "id bigint, stars bigint, order_id bigint, client_username string, worker_username string, "
        "created_at timestamp_ntz")
    categories = spark.createDataFrame([(1, "plumbing"), (2, "electrical"), (3, "carpentry")],
                                       "id bigint, name string")
    return Marketplace(orders=orders, members=members, workers=workers, reviews=reviews, categories=categories)
