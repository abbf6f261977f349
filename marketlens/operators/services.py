"""Per-service breakdowns of the orders: volume, cancellations, revenue, speed and ratings.

Every breakdown is a single grouped aggregate over the orders, so Spark does a
partial aggregate per input split and shuffles one row per service per task.
Revenue is summed exactly as a decimal; rates round half to even.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import clean, exact_sum, month_of, pct, round_half_even, safe_ratio, status_key
from marketlens.functions import sql as q
from marketlens.functions.frames import ranked
from marketlens.operators.filters import filter_date_range
from marketlens.operators.order_cells import order_cells
from marketlens.sources.tables import Marketplace


def _with_category(orders: DataFrame, name: str = "category") -> DataFrame:
    return orders.withColumn(name, clean("category")).where(F.col(name).isNotNull())


def raw_cells(ds: Marketplace) -> DataFrame:
    """Orders reduced to one row per raw (category, status) pair: row count and exact revenue.

    Categories and statuses take few distinct raw values, so this partial
    aggregate shrinks the data before any text rule runs; trimming, case
    folding and labelling then apply to a handful of rows instead of every order.
    """
    return (order_cells(ds, "category", "status", measures=("_n", "_rev")).groupBy("category", "status")
            .agg(F.sum("_n").alias("_n"), F.sum("_rev").alias("_rev")))


def _cancelled(cells_count: str = "_n") -> F.Column:
    return F.sum(F.when(status_key() == "CANCELLED", F.col(cells_count)).otherwise(F.lit(0))).cast("bigint")


def service_revenue_cancel(ds: Marketplace) -> DataFrame:
    """Per service: orders, cancellations, cancellation rate and summed commission.

    Revenue counts orders of every status, cancelled and negative fees included.
    """
    ds.require("orders")
    return (_with_category(raw_cells(ds))
            .groupBy("category")
            .agg(F.sum("_n").cast("bigint").alias("total_orders"), _cancelled().alias("cancelled"),
                 F.coalesce(F.sum("_rev").cast("double"), F.lit(0.0)).alias("revenue"))
            .select("category", "total_orders", "cancelled",
                    pct("cancelled", "total_orders").alias("cancel_rate"), "revenue"))


SERVICE_REVENUE_CANCEL_SQL = f"""
SELECT category, total_orders, cancelled, {q.pct('cancelled', 'total_orders')} AS cancel_rate, revenue
FROM (
    SELECT {q.t('category')} AS category, count(*)::BIGINT AS total_orders,
           count(*) FILTER (WHERE {q.st()} = 'CANCELLED')::BIGINT AS cancelled,
           coalesce({q.xsum('commission')}, 0.0) AS revenue
    FROM service_orders WHERE category IS NOT NULL GROUP BY 1)
"""


def service_revenue_in_range(ds: Marketplace, start="2025-01-01", end="2025-06-30") -> DataFrame:
    """Per-service volume, cancellations and revenue of orders created in a date range."""
    return service_revenue_cancel(filter_date_range(ds, start, end))


SERVICE_REVENUE_IN_RANGE_SQL = f"""
SELECT category, total_orders, cancelled, {q.pct('cancelled', 'total_orders')} AS cancel_rate, revenue
FROM (
    SELECT {q.t('category')} AS category, count(*)::BIGINT AS total_orders,
           count(*) FILTER (WHERE {q.st()} = 'CANCELLED')::BIGINT AS cancelled,
           coalesce({q.xsum('commission')}, 0.0) AS revenue
    FROM service_orders
    WHERE category IS NOT NULL
      AND created_at >= TIMESTAMP '2025-01-01 00:00:00' AND created_at <= TIMESTAMP '2025-06-30 00:00:00'
    GROUP BY 1)
"""


def cancelled_by_category(ds: Marketplace) -> DataFrame:
    """Per service: orders, cancellations and the cancellation rate."""
    ds.require("orders")
    return (_with_category(raw_cells(ds))
            .groupBy("category")
            .agg(F.sum("_n").cast("bigint").alias("total"), _cancelled().alias("cancelled"))
            .withColumn("cancel_rate", pct("cancelled", "total")))


CANCELLED_BY_CATEGORY_SQL = f"""
SELECT category, total, cancelled, {q.pct('cancelled', 'total')} AS cancel_rate FROM (
    SELECT {q.t('category')} AS category, count(*)::BIGINT AS total,
           count(*) FILTER (WHERE {q.st()} = 'CANCELLED')::BIGINT AS cancelled
    FROM service_orders WHERE category IS NOT NULL GROUP BY 1)
"""


def service_counts(ds: Marketplace) -> DataFrame:
    """Order rows per trimmed service, as (service, orders)."""
    ds.require("orders")
    raw = order_cells(ds, "category").groupBy("category").agg(F.sum("_n").alias("_n"))
    return (_with_category(raw, "service").groupBy("service")
            .agg(F.sum("_n").cast("bigint").alias("orders")))


def best_services(ds: Marketplace, k: int = 8) -> DataFrame:
    """The ``k`` services with most orders, ties by name; rank 1..k."""
    return ranked(service_counts(ds), [F.desc("orders"), F.asc("service")], k=k)


BEST_SERVICES_SQL = f"""
SELECT service, orders, rank FROM (
    SELECT service, orders, row_number() OVER (ORDER BY orders DESC, service)::INT AS rank FROM (
        SELECT {q.t('category')} AS service, count(*)::BIGINT AS orders
        FROM service_orders WHERE category IS NOT NULL GROUP BY 1))
WHERE rank <= 8
"""


def most_requested_services(ds: Marketplace) -> DataFrame:
    """Every ordered service ranked by order count, most first."""
    return ranked(service_counts(ds), [F.desc("orders"), F.asc("service")])


MOST_REQUESTED_SERVICES_SQL = f"""
SELECT service, orders, row_number() OVER (ORDER BY orders DESC, service)::INT AS rank FROM (
    SELECT {q.t('category')} AS service, count(*)::BIGINT AS orders
    FROM service_orders WHERE category IS NOT NULL GROUP BY 1)
"""


def least_requested_services(ds: Marketplace) -> DataFrame:
    """Every ordered service ranked by order count, fewest first."""
    return ranked(service_counts(ds), [F.asc("orders"), F.asc("service")])


LEAST_REQUESTED_SERVICES_SQL = f"""
SELECT service, orders, row_number() OVER (ORDER BY orders, service)::INT AS rank FROM (
    SELECT {q.t('category')} AS service, count(*)::BIGINT AS orders
    FROM service_orders WHERE category IS NOT NULL GROUP BY 1)
"""


def capacity_vs_demand(ds: Marketplace) -> DataFrame:
    """Workers per profession against orders per service, zero-filled, with orders per worker.

    Both sides are aggregated before the full outer join, so the join only sees
    one row per service on each side.  The ratio is 0 where there are no workers.
    """
    ds.require("orders", "workers")
    supply = (ds.workers.withColumn("service", clean("profession")).where(F.col("service").isNotNull())
              .groupBy("service").agg(F.count(F.lit(1)).alias("workers")))
    demand = service_counts(ds)
    joined = supply.join(demand, "service", "full")
    return joined.select(
        "service",
        F.coalesce("workers", F.lit(0)).alias("workers"),
        F.coalesce("orders", F.lit(0)).alias("orders"),
    ).withColumn("ratio", safe_ratio("orders", "workers", places=1))


CAPACITY_VS_DEMAND_SQL = f"""
WITH s AS (SELECT {q.t('profession')} AS service, count(*)::BIGINT AS workers
           FROM worker_profiles WHERE profession IS NOT NULL GROUP BY 1),
     d AS (SELECT {q.t('category')} AS service, count(*)::BIGINT AS orders
           FROM service_orders WHERE category IS NOT NULL GROUP BY 1)
SELECT coalesce(s.service, d.service) AS service, coalesce(workers, 0) AS workers,
       coalesce(orders, 0) AS orders, {q.ratio('coalesce(orders, 0)', 'coalesce(workers, 0)', 1)} AS ratio
FROM s FULL OUTER JOIN d ON s.service = d.service
"""


def fulfillment_by_service(ds: Marketplace) -> DataFrame:
    """Mean hours from creation to completion of completed orders, per service.

    The mean is taken over exact microsecond sums, then rounded to 1 place.
    """
    ds.require("orders")
    done = _with_category(order_cells(ds, "category", "status", measures=("_us", "_timed")).where(status_key() == "COMPLETED"))
    mean = F.try_divide(F.sum("_us").cast("double"), F.sum("_timed")) / F.lit(3.6e9)
    return done.groupBy("category").agg(round_half_even(mean, 1).alias("hours"))


FULFILLMENT_BY_SERVICE_SQL = f"""
SELECT {q.t('category')} AS category,
       {q.r("sum(date_diff('microsecond', created_at, completed_at)::HUGEINT)::DOUBLE / count(date_diff('microsecond', created_at, completed_at)) / 3600000000.0", 1)} AS hours
FROM service_orders WHERE category IS NOT NULL AND {q.st()} = 'COMPLETED' GROUP BY 1
"""


def satisfaction_by_service(ds: Marketplace) -> DataFrame:
    """Mean review stars per category of the reviewed order, 2 places.

    Reviews are joined to orders on the order id; the order's category is used,
    so order filters apply, and repeated order rows weight the mean.
    """
    ds.require("orders", "reviews")
    orders = (ds.orders.select(F.col("id").alias("_oid"), clean("category").alias("service"))
              .where(F.col("service").isNotNull()))
    pairs = ds.reviews.select("order_id", "stars").join(orders, F.col("order_id") == F.col("_oid"))
    return pairs.groupBy("service").agg(round_half_even(F.avg("stars"), 2).alias("avg_rating"))


SATISFACTION_BY_SERVICE_SQL = f"""
SELECT {q.t('o.category')} AS service, {q.r('avg(r.stars)', 2)} AS avg_rating
FROM reviews r JOIN service_orders o ON r.order_id = o.id
WHERE o.category IS NOT NULL GROUP BY 1
"""


def monthly_service_revenue(ds: Marketplace) -> DataFrame:
    """Per service and calendar month of creation: orders, cancellations, their rate and revenue.

    The single-period breakdown hides trends; this is the same measure per
    'yyyy-MM' month.  Orders without a creation time are left out.
    """
    ds.require("orders")
    return (_with_category(ds.orders, "service").where(F.col("created_at").isNotNull())
            .groupBy("service", month_of("created_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.count_if(status_key() == "CANCELLED").alias("cancelled"),
                 F.coalesce(exact_sum("commission"), F.lit(0.0)).alias("revenue"))
            .select("service", "month", "total_orders", "cancelled",
                    pct("cancelled", "total_orders").alias("cancel_rate"), "revenue"))


MONTHLY_SERVICE_REVENUE_SQL = f"""
SELECT service, month, total_orders, cancelled, {q.pct('cancelled', 'total_orders')} AS cancel_rate, revenue
FROM (
    SELECT {q.t('category')} AS service, {q.month('created_at')} AS month, count(*)::BIGINT AS total_orders,
           count(*) FILTER (WHERE {q.st()} = 'CANCELLED')::BIGINT AS cancelled,
           coalesce({q.xsum('commission')}, 0.0) AS revenue
    FROM service_orders WHERE category IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2)
"""


def acceptance_latency(ds: Marketplace) -> DataFrame:
    """Per service: accepted orders and the mean hours from creation to acceptance (1 place).

    Only orders with both times count; a slow service points at too few
    available workers before any cancellation shows it.
    """
    ds.require("orders")
    micros = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("accepted_at"))
    rows = _with_category(ds.orders, "service").withColumn("_us", micros).where(F.col("_us").isNotNull())
    mean = F.try_divide(F.sum(F.col("_us").cast("decimal(38,0)")).cast("double"), F.count("_us")) / F.lit(3.6e9)
    return rows.groupBy("service").agg(F.count(F.lit(1)).alias("accepted_orders"),
                                       round_half_even(mean, 1).alias("avg_accept_hours"))


ACCEPTANCE_LATENCY_SQL = f"""
SELECT {q.t('category')} AS service, count(*)::BIGINT AS accepted_orders,
       {q.r("sum(date_diff('microsecond', created_at, accepted_at)::HUGEINT)::DOUBLE / count(*) / 3600000000.0", 1)} AS avg_accept_hours
FROM service_orders
WHERE category IS NOT NULL AND created_at IS NOT NULL AND accepted_at IS NOT NULL GROUP BY 1
"""


def review_text_coverage(ds: Marketplace) -> DataFrame:
    """Share of reviews with usable text per reviewed service and month; blank text and 'N/A' are not usable."""
    ds.require("reviews")
    text = clean("review")
    usable = F.count_if((text != "") & (F.upper(text) != "N/A"))
    return (ds.reviews.where(F.col("order_category").isNotNull())
            .groupBy(clean("order_category").alias("service"), month_of("created_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("reviews"), usable.alias("with_text"))
            .withColumn("share", F.col("with_text") / F.col("reviews")))


REVIEW_TEXT_COVERAGE_SQL = f"""
SELECT {q.t('order_category')} AS service, {q.month('created_at')} AS month, count(*)::BIGINT AS reviews,
       count(*) FILTER (WHERE {q.t('review')} <> '' AND upper({q.t('review')}) <> 'N/A')::BIGINT AS with_text,
       count(*) FILTER (WHERE {q.t('review')} <> '' AND upper({q.t('review')}) <> 'N/A')::DOUBLE / count(*) AS share
FROM reviews WHERE order_category IS NOT NULL GROUP BY 1, 2
"""


def order_backlog(ds: Marketplace) -> DataFrame:
    """Orders of each service still open at the end of every day on which anything was ordered.

    An order ends when it is completed or cancelled, whichever comes first.
    One without either time is open while its status says so, and is left out
    otherwise.  Openings and endings are summed per day first, so the running
    total sees one row per service and day.
    """
    ds.require("orders")
    ended = F.least("completed_at", "cancelled_at").cast("date")
    waits = F.replace(status_key(), F.lit(" "), F.lit("_")).isin("PENDING", "IN_PROGRESS", "WAITING")
    rows = ds.orders.select(clean("category").alias("service"), F.col("created_at").cast("date").alias("day"), ended.alias("_end"),
                            F.coalesce(waits, F.lit(False)).alias("_waits"))
    counted = rows.where("service IS NOT NULL AND (_end > day OR _end IS NULL AND _waits)")
    moves = (counted.select("service", "day", F.lit(1).alias("_n"))
             .union(counted.where("_end IS NOT NULL").select("service", "_end", F.lit(-1))))
    calendar = rows.agg(F.collect_set("day").alias("d")).scalar()                             # one entry per calendar day
    shown = (rows.where("service IS NOT NULL").select("service").distinct()
             .select("service", F.explode(calendar).alias("day"), F.lit(0).alias("_n"), F.lit(True).alias("_shown")))
    days = (moves.withColumn("_shown", F.lit(False)).union(shown).groupBy("service", "day")
            .agg(F.sum("_n").alias("_n"), F.bool_or("_shown").alias("_shown")))
    running = F.sum("_n").over(Window.partitionBy("service").orderBy("day"))
    return days.withColumn("open_orders", running).where("_shown").select("service", "day", "open_orders")


ORDER_BACKLOG_SQL = f"""
WITH o AS (SELECT {q.t('category')} AS service, created_at::DATE AS day, least(completed_at, cancelled_at)::DATE AS ended,
                  replace({q.st()}, ' ', '_') IN ('PENDING', 'IN_PROGRESS', 'WAITING') AS waits FROM service_orders)
SELECT s.service, d.day, count(o.day)::BIGINT AS open_orders
FROM (SELECT DISTINCT service FROM o WHERE service IS NOT NULL) s CROSS JOIN (SELECT DISTINCT day FROM o) d
LEFT JOIN o ON o.service = s.service AND o.day <= d.day AND (o.ended > d.day OR o.ended IS NULL AND o.waits)
GROUP BY 1, 2
"""


def review_words(ds: Marketplace) -> DataFrame:
    """How many reviews hold each word, and their mean stars.

    Words are lower-cased pieces between white space without the punctuation
    around them; a review counts once for a word, however often it has it.
    """
    ds.require("reviews")
    text = clean("review")
    pieces = F.transform(F.split(F.lower(text), "[ \\t\\n\\r\\f\\x0b]+"), lambda w: F.regexp_replace(w, r"^\p{P}+|\p{P}+$", ""))
    return (ds.reviews.where(F.col("stars").isNotNull() & (text != "") & (F.upper(text) != "N/A"))
            .select("stars", F.explode(F.array_distinct(pieces)).alias("word")).where("word <> ''")
            .groupBy("word").agg(F.count(F.lit(1)).alias("reviews"), (F.sum("stars") / F.count(F.lit(1))).alias("mean_stars")))


REVIEW_WORDS_SQL = f"""
SELECT word, count(*)::BIGINT AS reviews, avg(stars)::DOUBLE AS mean_stars
FROM (SELECT stars, unnest(list_distinct(list_transform(string_split_regex(lower({q.t('review')}), '[ \\t\\n\\r\\f\\v]+'),
                           lambda w: regexp_replace(w, '^\\pP+|\\pP+$', '', 'g')))) AS word
      FROM reviews WHERE stars IS NOT NULL AND {q.t('review')} <> '' AND upper({q.t('review')}) <> 'N/A')
WHERE word <> '' GROUP BY 1
"""
