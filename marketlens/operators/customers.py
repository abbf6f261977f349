"""Customer and order-timing breakdowns: segments, provinces, peak hours and fulfilment time.

Per-client measures are aggregated before any join with members, so one very
large corporate account collapses to one row in the map-side partial
aggregate instead of skewing a join partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import clean, hours_between, month_of, status_key
from marketlens.functions import sql as q
from marketlens.functions.expressions import MONEY
from marketlens.functions.stats import exact_quantiles
from marketlens.operators.filters import filter_date_range, filter_governorate, narrow_clients
from marketlens.operators.order_cells import order_cells
from marketlens.sources.tables import Marketplace


def client_totals(ds: Marketplace) -> DataFrame:
    """Per trimmed client: order rows, exact spend (decimal, 0 if none) and cancelled rows."""
    ds.require("orders")
    return (order_cells(ds, "client_username", "status", measures=("_n", "_rev")).withColumn("username", clean("client_username"))
            .where(F.col("username").isNotNull())
            .groupBy("username")
            .agg(F.sum("_n").alias("total_orders"),
                 F.coalesce(F.sum("_rev"), F.lit(0)).cast(MONEY).alias("_spend"),
                 F.sum(F.when(status_key() == "CANCELLED", F.col("_n")).otherwise(F.lit(0))).alias("cancelled")))


def client_segments(ds: Marketplace, vip_orders: int = 3, loyal_orders: int = 2) -> DataFrame:
    """Totals and segment of every ordering client; the first matching rule wins.

    VIP: at least ``vip_orders`` orders and spend above the mean client spend.
    Loyal: at least ``loyal_orders`` orders.  At Risk: more cancelled orders
    than others.  New: everyone else.
    """
    per = client_totals(ds)
    mean_spend = per.agg((F.sum("_spend").cast("double") / F.count(F.lit(1))).alias("m")).scalar()
    spend = F.col("_spend").cast("double")
    segment = (F.when((F.col("total_orders") >= vip_orders) & (spend > mean_spend), "VIP")
               .when(F.col("total_orders") >= loyal_orders, "Loyal")
               .when(F.col("cancelled") > F.col("total_orders") - F.col("cancelled"), "At Risk")
               .otherwise("New"))
    return per.select("username", "total_orders", spend.alias("total_spend"), "cancelled", segment.alias("segment"))


def customer_segmentation(ds: Marketplace, vip_orders: int = 3, loyal_orders: int = 2) -> DataFrame:
    """Every ordering client with its segment (see :func:`client_segments`) and name.

    The name comes from client-role members with that username (one row per
    such member, NULL if none).
    """
    ds.require("orders", "members")
    scored = client_segments(ds, vip_orders, loyal_orders)
    names = (ds.members.where(F.lower(clean("role")) == "client")
             .select(clean("username").alias("_u"), "name"))
    return (scored.join(names, scored["username"] == names["_u"], "left")
            .select("username", "total_orders", "total_spend", "cancelled", "segment", "name"))


def _segmentation_sql(where: str = "", members_where: str = "") -> str:
    return f"""
WITH per AS (
    SELECT {q.t('client_username')} AS username, count(*)::BIGINT AS total_orders,
           coalesce(sum(commission::DECIMAL(38,10)), 0) AS spend,
           count(*) FILTER (WHERE {q.st()} = 'CANCELLED')::BIGINT AS cancelled
    FROM service_orders WHERE client_username IS NOT NULL {where} GROUP BY 1),
m AS (SELECT sum(spend)::DOUBLE / count(*) AS m FROM per),
names AS (SELECT {q.t('username')} AS u, name FROM members
          WHERE lower({q.t('role')}) = 'client' {members_where})
SELECT username, total_orders, spend::DOUBLE AS total_spend, cancelled,
       CASE WHEN total_orders >= 3 AND spend::DOUBLE > m.m THEN 'VIP'
            WHEN total_orders >= 2 THEN 'Loyal'
            WHEN cancelled > total_orders - cancelled THEN 'At Risk'
            ELSE 'New' END AS segment,
       names.name
FROM per CROSS JOIN m LEFT JOIN names ON names.u = per.username
"""


CUSTOMER_SEGMENTATION_SQL = _segmentation_sql()


def segment_counts(ds: Marketplace) -> DataFrame:
    """Number of ordering clients per segment (a client with several client records counts per record)."""
    return customer_segmentation(ds).groupBy("segment").agg(F.count(F.lit(1)).alias("count"))


SEGMENT_COUNTS_SQL = f"SELECT segment, count(*)::BIGINT AS count FROM ({CUSTOMER_SEGMENTATION_SQL}) GROUP BY 1"


def filtered_customer_segments(ds: Marketplace, start="2025-01-01", end="2025-06-30",
                               governorate: str = "nakhla") -> DataFrame:
    """Customer-page segments after the date and province filters and client narrowing."""
    narrowed = narrow_clients(filter_governorate(filter_date_range(ds, start, end), governorate))
    return customer_segmentation(narrowed)


_IN_RANGE = ("AND created_at >= TIMESTAMP '2025-01-01 00:00:00' AND created_at <= TIMESTAMP '2025-06-30 00:00:00'")
_IN_NAKHLA = (f"AND {q.t('client_username')} IN (SELECT {q.t('username')} FROM members "
              f"WHERE {q.t('governorate')} = 'nakhla')")
FILTERED_CUSTOMER_SEGMENTS_SQL = _segmentation_sql(
    where=f"{_IN_RANGE} {_IN_NAKHLA}",
    members_where=(f"AND {q.t('username')} IN (SELECT {q.t('client_username')} FROM service_orders "
                   f"WHERE client_username IS NOT NULL {_IN_RANGE} {_IN_NAKHLA})"))


def client_province_demand(ds: Marketplace) -> DataFrame:
    """Order rows per home province of the ordering client, as (governorate, orders).

    Orders are reduced to one row per client before matching members on the
    trimmed username; each order counts once per matching member row.
    """
    ds.require("orders", "members")
    per = (order_cells(ds, "client_username").select(clean("client_username").alias("_u"), "_n").where(F.col("_u").isNotNull())
           .groupBy("_u").agg(F.sum("_n").alias("_n")))
    homes = (ds.members.select(clean("username").alias("_u"), clean("governorate").alias("governorate"))
             .where(F.col("governorate").isNotNull()))
    return (per.join(homes, "_u").groupBy("governorate")
            .agg(F.sum("_n").cast("bigint").alias("orders")))


def orders_by_province(ds: Marketplace) -> DataFrame:
    """Orders per home province of the ordering client; unknown clients are dropped."""
    return client_province_demand(ds)


ORDERS_BY_PROVINCE_SQL = f"""
SELECT {q.t('m.governorate')} AS governorate, count(*)::BIGINT AS orders
FROM service_orders o JOIN members m ON {q.t('o.client_username')} = {q.t('m.username')}
WHERE m.governorate IS NOT NULL GROUP BY 1
"""


def peak_hours_heatmap(ds: Marketplace) -> DataFrame:
    """Orders per weekday (Monday first) and hour of creation; empty cells are absent."""
    ds.require("orders")
    return (order_cells(ds, "dow_index", "hour").where(F.col("hour").isNotNull())
            .groupBy("dow_index", "hour").agg(F.sum("_n").alias("orders"))
            .select(F.element_at(F.array(*[F.lit(d) for d in _DAYS]), F.col("dow_index") + 1).alias("dow"),
                    "dow_index", "hour", "orders"))


# English day names, Monday first, matching weekday() indexes 0-6.
_DAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

PEAK_HOURS_HEATMAP_SQL = """
SELECT dayname(created_at) AS dow, (isodow(created_at) - 1)::INT AS dow_index,
       hour(created_at)::INT AS hour, count(*)::BIGINT AS orders
FROM service_orders WHERE created_at IS NOT NULL GROUP BY 1, 2, 3
"""


def orders_by_hour(ds: Marketplace) -> DataFrame:
    """Orders per hour of day of creation."""
    ds.require("orders")
    return (order_cells(ds, "hour").where(F.col("hour").isNotNull())
            .groupBy("hour").agg(F.sum("_n").alias("count")))


ORDERS_BY_HOUR_SQL = """
SELECT hour(created_at)::INT AS hour, count(*)::BIGINT AS count
FROM service_orders WHERE created_at IS NOT NULL GROUP BY 1
"""


def orders_by_weekday(ds: Marketplace) -> DataFrame:
    """Orders per day of the week, with a Monday-first index."""
    ds.require("orders")
    return (order_cells(ds, "dow_index").where(F.col("dow_index").isNotNull())
            .groupBy("dow_index").agg(F.sum("_n").alias("count"))
            .select(F.element_at(F.array(*[F.lit(d) for d in _DAYS]), F.col("dow_index") + 1).alias("dow"),
                    "dow_index", "count"))


ORDERS_BY_WEEKDAY_SQL = """
SELECT dayname(created_at) AS dow, (isodow(created_at) - 1)::INT AS dow_index, count(*)::BIGINT AS count
FROM service_orders WHERE created_at IS NOT NULL GROUP BY 1, 2
"""


def time_to_complete(ds: Marketplace) -> DataFrame:
    """Fractional hours from creation to completion of every completed order (unrounded)."""
    ds.require("orders")
    return (ds.orders.where(status_key() == "COMPLETED")
            .select("id", hours_between("completed_at", "created_at").alias("hours")))


TIME_TO_COMPLETE_SQL = f"""
SELECT id, {q.hours('completed_at', 'created_at')} AS hours
FROM service_orders WHERE {q.st()} = 'COMPLETED'
"""


def _order_gaps(ds: Marketplace) -> DataFrame:
    """``(username, _days)`` between each client's consecutive orders.

    Exported copies of an order (same id and creation time) are one order.
    Gaps are taken inside each client's month and, from one row per month,
    between months, so an account with very many orders spreads over tasks.
    """
    orders = (ds.orders.where(F.col("client_username").isNotNull())
              .select(clean("client_username").alias("username"), "id", "created_at").distinct()
              .withColumn("_month", month_of("created_at")))
    inside = Window.partitionBy("username", "_month").orderBy("created_at")
    months = orders.groupBy("username", "_month").agg(F.min("created_at").alias("_first"), F.max("created_at").alias("_last"))
    between = Window.partitionBy("username").orderBy("_month")
    return (orders.select("username", "created_at", F.lag("created_at").over(inside).alias("_before"))
            .union(months.select("username", "_first", F.lag("_last").over(between))).where(F.col("_before").isNotNull())
            .select("username", (hours_between("created_at", "_before") / 24).alias("_days")))


def repeat_interval(ds: Marketplace) -> DataFrame:
    """Days between a client's consecutive orders, per client segment; copies of an order count once."""
    ds.require("orders")
    segments = client_segments(ds).select("username", "segment")
    days = _order_gaps(ds).join(segments, "username").select("segment", "_days")
    clients = segments.groupBy("segment").agg(F.count(F.lit(1)).alias("clients"))
    means = days.groupBy(F.col("segment").alias("_s")).agg(F.count(F.lit(1)).alias("intervals"), F.avg("_days").alias("mean_days"))
    medians = exact_quantiles(days, "_days", {"median_days": 0.5}, by=["segment"]).select(F.col("segment").alias("_t"), "median_days")
    return (clients.join(means, F.col("segment") == F.col("_s"), "left").join(medians, F.col("segment") == F.col("_t"), "left")
            .select("segment", "clients", F.coalesce("intervals", F.lit(0)).alias("intervals"), "mean_days", "median_days"))


REPEAT_INTERVAL_SQL = f"""
WITH seg AS (SELECT DISTINCT username, segment FROM ({CUSTOMER_SEGMENTATION_SQL})),
o AS (SELECT DISTINCT {q.t('client_username')} AS username, id, created_at FROM service_orders),
g AS (SELECT username, date_diff('microsecond', lag(created_at) OVER (PARTITION BY username ORDER BY created_at),
                                 created_at) / 86400e6 AS days FROM o)
SELECT segment, count(DISTINCT seg.username)::BIGINT AS clients, count(days)::BIGINT AS intervals, avg(days) AS mean_days,
       quantile_cont(days, 0.5) AS median_days
FROM seg LEFT JOIN g ON g.username = seg.username GROUP BY segment
"""


def client_reactivation(ds: Marketplace) -> DataFrame:
    """Clients whose last order is longer ago than their segment's median interval between orders.

    Time is counted up to the newest order of the table.  ``phone`` is the
    latest one the client gave.  Segments in which nobody ordered twice have
    no usual interval, so their clients are not listed.
    """
    ds.require("orders")
    segments = client_segments(ds).select("username", "segment")
    days = _order_gaps(ds).join(segments, "username").select("segment", "_days")
    usual = exact_quantiles(days, "_days", {"usual_days": 0.5}, by=["segment"]).select("segment", "usual_days")
    newest = ds.orders.agg(F.max("created_at").alias("m")).scalar()
    phone, age = clean("client_phone"), F.timestamp_diff("MICROSECOND", F.col("created_at"), F.lit("2000-01-01").cast("timestamp_ntz"))
    clients = (ds.orders.where(F.col("client_username").isNotNull()).groupBy(clean("client_username").alias("username"))
               .agg(F.max("created_at").alias("last_order"), F.min(F.when(phone != "", F.struct(age.alias("age"), phone.alias("phone")))).alias("_given")))
    return (clients.join(segments, "username").join(F.broadcast(usual), "segment")      # one row per segment
            .withColumn("days_since", hours_between(newest, "last_order") / 24).where("days_since > usual_days")
            .select("username", F.col("_given.phone").alias("phone"), "segment", "last_order", "days_since", "usual_days"))


CLIENT_REACTIVATION_SQL = f"""
WITH usual AS (SELECT segment, median_days FROM ({REPEAT_INTERVAL_SQL})),
seg AS (SELECT DISTINCT username, segment FROM ({CUSTOMER_SEGMENTATION_SQL})),
o AS (SELECT {q.t('client_username')} AS username, created_at, {q.t('client_phone')} AS phone FROM service_orders),
l AS (SELECT username, max(created_at) AS last_order,
             date_diff('microsecond', max(created_at), (SELECT max(created_at) FROM o)) / 86400e6 AS days_since FROM o GROUP BY 1),
p AS (SELECT username, phone FROM o WHERE phone <> ''
      QUALIFY row_number() OVER (PARTITION BY username ORDER BY created_at DESC, phone) = 1)
SELECT l.username, p.phone, segment, last_order, days_since, median_days AS usual_days
FROM l JOIN seg USING (username) JOIN usual USING (segment) LEFT JOIN p ON p.username = l.username WHERE days_since > median_days
"""


def cohort_retention(ds: Marketplace) -> DataFrame:
    """Share of the clients won in each month who order in that and every later month.

    Months in which nobody ordered are absent; a cohort that stays away in
    another month has a row with 0 active clients.
    """
    ds.require("orders")
    active = (ds.orders.where(F.col("client_username").isNotNull())
              .select(clean("client_username").alias("username"), month_of("created_at").alias("month")).distinct())
    won = active.groupBy("username").agg(F.min("month").alias("cohort"), F.collect_set("month").alias("months"))
    counts = won.select("cohort", F.explode("months").alias("month")).groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active"))
    calendar = ds.orders.agg(F.collect_set(month_of("created_at")).alias("m")).scalar()       # one entry per calendar month
    grid = (won.groupBy("cohort").agg(F.count(F.lit(1)).alias("clients"))
            .select("cohort", "clients", F.explode(calendar).alias("month")).where("month >= cohort"))
    later = F.months_between(F.to_date("month", "yyyy-MM"), F.to_date("cohort", "yyyy-MM")).cast("int")
    return (grid.join(counts, ["cohort", "month"], "left").withColumn("active", F.coalesce("active", F.lit(0)))
            .select("cohort", "month", later.alias("months_later"), "clients", "active", (F.col("active") / F.col("clients")).alias("share")))


COHORT_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT {q.t('client_username')} AS username, date_trunc('month', created_at) AS month FROM service_orders),
c AS (SELECT username, min(month) AS cohort FROM a GROUP BY 1), n AS (SELECT cohort, count(*) AS clients FROM c GROUP BY 1),
k AS (SELECT cohort, month, count(*) AS active FROM a JOIN c USING (username) GROUP BY 1, 2)
SELECT strftime(n.cohort, '%Y-%m') AS cohort, strftime(m.month, '%Y-%m') AS month, date_diff('month', n.cohort, m.month)::INT AS months_later,
       clients::BIGINT AS clients, coalesce(active, 0)::BIGINT AS active, coalesce(active, 0)::DOUBLE / clients AS share
FROM n JOIN (SELECT DISTINCT month FROM a) m ON m.month >= n.cohort LEFT JOIN k ON k.cohort = n.cohort AND k.month = m.month
"""
