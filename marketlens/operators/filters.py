"""Page filters and the narrowing of related tables.

Filters return a new :class:`Marketplace` with the orders (or related table)
replaced by a filtered plan; nothing runs until a report is computed.  Set
membership tests are left-semi joins against a de-duplicated key set, so the
probe side is never multiplied and the key side is shuffled once, already
reduced map-side.  Catalyst pushes date bounds down to the Parquet scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import ALL, clean, status_key, timestamp_literal
from marketlens.functions import sql as q
from marketlens.operators.order_cells import order_cells
from marketlens.sources.tables import Marketplace

DateLike = str | _dt.date | _dt.datetime | None


def _key_set(df: DataFrame, column: str, name: str = "_key") -> DataFrame:
    """Distinct trimmed non-null values of ``column``, as one column ``name``."""
    return df.select(clean(column).alias(name)).where(F.col(name).isNotNull()).distinct()


def _semi(df: DataFrame, column: str, keys: DataFrame, name: str = "_key") -> DataFrame:
    """Rows of ``df`` whose trimmed ``column`` is in ``keys``; each row at most once."""
    return df.join(keys, clean(df[column]) == keys[name], "left_semi")


def filter_date_range(ds: Marketplace, start: DateLike = None, end: DateLike = None,
                      whole_end_day: bool = False) -> Marketplace:
    """Keep orders with ``start <= created_at <= end``.

    A date bound means midnight at the start of that day, so by default later
    orders on the end day are excluded; ``whole_end_day=True`` keeps them.
    Either bound may be omitted; with neither, nothing is removed.  Other tables
    are left as they are.
    """
    ds.require("orders")
    if start is None and end is None:
        return ds
    orders = ds.orders
    if start is not None:
        orders = orders.where(F.col("created_at") >= timestamp_literal(start))
    if end is not None:
        if whole_end_day:
            end_day = _dt.date.fromisoformat(str(end)[:10]) + _dt.timedelta(days=1)
            orders = orders.where(F.col("created_at") < timestamp_literal(end_day))
        else:
            orders = orders.where(F.col("created_at") <= timestamp_literal(end))
    return ds.replace(orders=orders)


ORDERS_IN_DATE_RANGE_SQL = """
SELECT * FROM service_orders
WHERE created_at >= TIMESTAMP '2025-01-01 00:00:00'
  AND created_at <= TIMESTAMP '2025-06-30 00:00:00'
"""


def filter_service(ds: Marketplace, service: str = ALL) -> Marketplace:
    """Keep orders whose trimmed category equals ``service`` exactly; 'All' keeps every order."""
    ds.require("orders")
    if service == ALL:
        return ds
    return ds.replace(orders=ds.orders.where(clean("category") == F.lit(service)))


ORDERS_OF_SERVICE_SQL = f"""
SELECT * FROM service_orders WHERE {q.t('category')} = 'سباكة'
"""


def filter_min_rating(ds: Marketplace, min_stars: int = 0) -> Marketplace:
    """Keep orders whose worker has at least one review with ``stars >= min_stars``.

    One qualifying review of any date suffices, whatever the worker's average.
    ``min_stars = 0`` disables the filter.
    """
    ds.require("orders", "reviews")
    if not min_stars:
        return ds
    good = _key_set(ds.reviews.where(F.col("stars") >= F.lit(min_stars)), "worker_username")
    return ds.replace(orders=_semi(ds.orders, "worker_username", good))


ORDERS_BY_WORKER_RATING_SQL = f"""
SELECT * FROM service_orders
WHERE {q.t('worker_username')} IN (
    SELECT {q.t('worker_username')} FROM reviews
    WHERE stars >= 5 AND worker_username IS NOT NULL)
"""


def narrow_workforce(ds: Marketplace) -> Marketplace:
    """Cut worker profiles and reviews down to the workers named by the orders."""
    ds.require("orders")
    seen = _key_set(order_cells(ds, "worker_username"), "worker_username")
    out = {}
    if ds.workers is not None:
        out["workers"] = _semi(ds.workers, "username", seen)
    if ds.reviews is not None:
        out["reviews"] = _semi(ds.reviews, "worker_username", seen)
    return ds.replace(**out)


NARROWED_WORKERS_SQL = f"""
SELECT * FROM worker_profiles
WHERE {q.t('username')} IN (
    SELECT {q.t('worker_username')} FROM service_orders WHERE worker_username IS NOT NULL)
"""


def filter_status(ds: Marketplace, status: str = ALL) -> Marketplace:
    """Keep orders whose trimmed, upper-cased status equals ``status`` upper-cased."""
    ds.require("orders")
    if status == ALL:
        return ds
    return ds.replace(orders=ds.orders.where(status_key() == F.lit(status.strip().upper())))


ORDERS_OF_STATUS_SQL = f"""
SELECT * FROM service_orders WHERE {q.st()} = 'CANCELLED'
"""


def filter_governorate(ds: Marketplace, governorate: str = ALL) -> Marketplace:
    """Keep orders whose client has a members row in province ``governorate``.

    A username listed under several provinces belongs to each of them.
    """
    ds.require("orders", "members")
    if governorate == ALL:
        return ds
    local = _key_set(ds.members.where(clean("governorate") == F.lit(governorate)), "username")
    return ds.replace(orders=_semi(ds.orders, "client_username", local))


ORDERS_OF_CLIENT_PROVINCE_SQL = f"""
SELECT * FROM service_orders
WHERE {q.t('client_username')} IN (
    SELECT {q.t('username')} FROM members WHERE {q.t('governorate')} = 'nakhla')
"""


def narrow_clients(ds: Marketplace) -> Marketplace:
    """Cut members down to the users who placed at least one of the orders."""
    ds.require("orders", "members")
    seen = _key_set(order_cells(ds, "client_username"), "client_username")
    return ds.replace(members=_semi(ds.members, "username", seen))


NARROWED_CLIENTS_SQL = f"""
SELECT * FROM members
WHERE {q.t('username')} IN (
    SELECT {q.t('client_username')} FROM service_orders WHERE client_username IS NOT NULL)
"""


def order_date_bounds(ds: Marketplace) -> DataFrame:
    """First and last calendar date of ``created_at`` over the orders."""
    ds.require("orders")
    return ds.orders.agg(F.to_date(F.min("created_at")).alias("min_date"),
                         F.to_date(F.max("created_at")).alias("max_date"))


ORDER_DATE_BOUNDS_SQL = """
SELECT min(created_at)::DATE AS min_date, max(created_at)::DATE AS max_date FROM service_orders
"""


def filter_choices(ds: Marketplace) -> DataFrame:
    """Values offered by the service and province filters, as (dimension, value)."""
    ds.require("orders", "members")

    def values(df: DataFrame, column: str, dimension: str) -> DataFrame:
        v = clean(column)
        return (df.where(v.isNotNull() & (v != "")).select(v.alias("value")).distinct()
                .select(F.lit(dimension).alias("dimension"), "value"))

    return values(ds.orders, "category", "service").unionByName(
        values(ds.members, "governorate", "governorate"))


FILTER_CHOICES_SQL = f"""
SELECT DISTINCT 'service' AS dimension, {q.t('category')} AS value FROM service_orders
WHERE {q.t('category')} <> ''
UNION ALL
SELECT DISTINCT 'governorate', {q.t('governorate')} FROM members WHERE {q.t('governorate')} <> ''
"""
