"""Rule-based recommendations from the breakdowns, forecast and model results.

Every rule yields rows of one schema: (type, subject, region, priority,
metric, title, detail).  ``metric`` carries the number the rule tested;
``title`` and ``detail`` are English wording built from names and whole
numbers.  :func:`recommendations` concatenates the rules in a fixed order,
sorts stably by priority and keeps the first 25.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import clean, exact_avg, status_key
from marketlens.functions import sql as q
from marketlens.functions.frames import ranked
from marketlens.operators.forecast import DEMAND_FORECAST_SQL, demand_forecast
from marketlens.operators.market import GEOGRAPHIC_OPPORTUNITY_SQL, geographic_opportunity
from marketlens.operators.services import service_counts
from marketlens.sources.tables import Marketplace

REC_COLUMNS = ["type", "subject", "region", "priority", "metric", "title", "detail"]
PRIORITY_ORDER = {"high": 0, "medium": 1, "low": 2}


def _rec(type_: str, subject: Column, region: Column, priority: Column, metric: Column,
         title: Column, detail: Column, position: Column) -> list[Column]:
    return [F.lit(type_).alias("type"), subject.cast("string").alias("subject"),
            region.cast("string").alias("region"), priority.alias("priority"),
            metric.cast("double").alias("metric"), title.alias("title"), detail.alias("detail"),
            position.cast("bigint").alias("_pos")]


def _null() -> Column:
    return F.lit(None).cast("string")


def _num(c: Column | str) -> Column:
    """Whole number as text."""
    return (F.col(c) if isinstance(c, str) else c).cast("bigint").cast("string")


def _public(df: DataFrame) -> DataFrame:
    return df.select(*REC_COLUMNS)


# R1 ------------------------------------------------------------------------

def expansion_rows(ds: Marketplace, k: int = 5, high_gap: int = 50) -> DataFrame:
    geo = ranked(geographic_opportunity(ds), [F.desc("gap"), F.asc("governorate")], k=k, name="_r")
    geo = geo.where(F.col("gap") > 0)
    return geo.select(*_rec(
        "expansion", F.col("governorate"), _null(),
        F.when(F.col("gap") > high_gap, "high").otherwise("medium"), F.col("gap"),
        F.concat(F.lit("Recruit workers in "), F.col("governorate")),
        F.concat(_num("demand"), F.lit(" orders from clients in "), F.col("governorate"),
                 F.lit(" against "), _num("workers"), F.lit(" workers; about "), _num("gap"),
                 F.lit(" orders lack local supply.")),
        F.col("_r")))


def rec_expansion(ds: Marketplace) -> DataFrame:
    """Expand into the five provinces with the largest positive unmet demand."""
    return _public(expansion_rows(ds))


# R2 ------------------------------------------------------------------------

def workforce_rows(ds: Marketplace, ratio_medium: float = 4.0, ratio_high: float = 6.0,
                   orders_per_hire: float = 3.0) -> DataFrame:
    ds.require("orders", "workers")
    profiles = (ds.workers.select(clean("profession").alias("service"), clean("governorate").alias("_g"))
                .where(F.col("service").isNotNull()))
    supply = profiles.groupBy("service").agg(F.count(F.lit(1)).alias("s"))
    demand = service_counts(ds).withColumnRenamed("orders", "d")
    both = demand.join(supply, "service", "full").select(
        "service", F.coalesce("d", F.lit(0)).alias("d"), F.coalesce("s", F.lit(0)).alias("s"))
    per_order = F.try_divide(F.col("d").cast("double"), F.col("s"))
    short = both.where((F.col("d") > 0) & ((F.col("s") == 0) | (per_order > ratio_medium)))
    home = (profiles.where(F.col("_g").isNotNull()).groupBy("service", "_g").agg(F.count(F.lit(1)).alias("_n"))
            .withColumn("_r", F.row_number().over(Window.partitionBy("service").orderBy(F.desc("_n"), F.asc("_g"))))
            .where(F.col("_r") == 1).select("service", F.col("_g").alias("region")))
    hires = F.greatest(F.lit(1), (F.col("d") / F.lit(orders_per_hire) - F.col("s")).cast("bigint"))
    high = (F.col("s") == 0) | (per_order > ratio_high)
    rows = short.join(home, "service", "left")
    return rows.select(*_rec(
        "workforce", F.col("service"), F.col("region"), F.when(high, "high").otherwise("medium"), hires,
        F.concat(F.lit("Hire "), _num(hires), F.lit(" more workers for "), F.col("service")),
        F.concat(_num("d"), F.lit(" orders are served by "), _num("s"), F.lit(" workers"),
                 F.when(F.col("region").isNotNull(), F.concat(F.lit("; recruit around "), F.col("region")))
                 .otherwise(F.lit("")), F.lit(".")),
        F.lit(0)))


def rec_workforce(ds: Marketplace) -> DataFrame:
    """Hire for services whose orders far outnumber their workers."""
    return _public(workforce_rows(ds))


# R3 ------------------------------------------------------------------------

def revenue_rows(ds: Marketplace, min_orders: int = 5, min_priced: int = 5,
                 high: float = 1.2, low: float = 0.7) -> DataFrame:
    ds.require("orders")
    enough = ds.orders.agg(F.count(F.lit(1))).scalar() >= min_orders
    per = (ds.orders.select(clean("category").alias("service"), "commission")
           .where(F.col("service").isNotNull())
           .groupBy("service").agg(exact_avg("commission").alias("m"), F.count("commission").alias("c")))
    baseline = per.agg(F.avg("m")).scalar()
    level = (F.when(F.col("m") > F.lit(high) * baseline, "medium")
             .when(F.col("m") < F.lit(low) * baseline, "low"))
    rows = per.where(enough & (F.col("c") >= min_priced)).withColumn("priority", level)
    rows = rows.where(F.col("priority").isNotNull())
    promote = F.col("priority") == "medium"
    return rows.select(*_rec(
        "revenue", F.col("service"), _null(), F.col("priority"), F.col("m"),
        F.when(promote, F.concat(F.lit("Promote "), F.col("service")))
        .otherwise(F.concat(F.lit("Review pricing of "), F.col("service"))),
        F.when(promote, F.concat(F.lit("Its average fee is well above the average of all services, over "),
                                 _num("c"), F.lit(" priced orders.")))
        .otherwise(F.concat(F.lit("Its average fee is well below the average of all services, over "),
                            _num("c"), F.lit(" priced orders."))),
        F.lit(0)))


def rec_revenue(ds: Marketplace) -> DataFrame:
    """Promote services with high average fees and review pricing of low-fee ones."""
    return _public(revenue_rows(ds))


# R4-R6 ---------------------------------------------------------------------

def cancellation_risk_rows(ds: Marketplace, threshold: float = 20.0) -> DataFrame:
    ds.require("orders")
    rate = F.lit(100.0) * F.count_if(status_key() == "CANCELLED") / F.count(F.lit(1))
    overall = ds.orders.agg(F.when(F.count(F.lit(1)) > 0, rate).alias("rate"))
    return overall.where(F.col("rate") > threshold).select(*_rec(
        "risk", _null(), _null(), F.lit("high"), F.col("rate"),
        F.lit("Reduce order cancellations"),
        F.lit(f"More than {threshold:g}% of all orders are cancelled."), F.lit(0)))


def rec_cancellation_risk(ds: Marketplace) -> DataFrame:
    """Flag an overall cancellation rate above 20%."""
    return _public(cancellation_risk_rows(ds))


def rating_risk_rows(ds: Marketplace, threshold: float = 3.5, target: float = 4.0) -> DataFrame:
    ds.require("reviews")
    mean = ds.reviews.agg(F.avg("stars").alias("m"))
    return mean.where(F.col("m") < threshold).select(*_rec(
        "risk", _null(), _null(), F.lit("high"), F.col("m"),
        F.lit("Raise service quality"),
        F.lit(f"Mean review rating is below {threshold:g} stars; aim for at least {target:g}."), F.lit(0)))


def rec_rating_risk(ds: Marketplace) -> DataFrame:
    """Flag a mean review rating below 3.5 stars."""
    return _public(rating_risk_rows(ds))


def category_risk_rows(ds: Marketplace, threshold: float = 25.0) -> DataFrame:
    ds.require("orders")
    per = (ds.orders.withColumn("service", clean("category")).where(F.col("service").isNotNull())
           .groupBy("service")
           .agg((F.lit(100.0) * F.count_if(status_key() == "CANCELLED") / F.count(F.lit(1))).alias("rate")))
    return per.where(F.col("rate") > threshold).select(*_rec(
        "risk", F.col("service"), _null(), F.lit("high"), F.col("rate"),
        F.concat(F.lit("Investigate cancellations of "), F.col("service")),
        F.concat(F.lit(f"More than {threshold:g}% of "), F.col("service"), F.lit(" orders are cancelled.")),
        F.lit(0)))


def rec_category_risk(ds: Marketplace) -> DataFrame:
    """Flag each service whose cancellation rate exceeds 25%."""
    return _public(category_risk_rows(ds))


# R7 ------------------------------------------------------------------------

def future_demand_rows(ds: Marketplace, up: int = 5, down: int = 3) -> DataFrame:
    fc = demand_forecast(ds)
    w = Window.partitionBy("direction").orderBy(F.desc("predicted"), F.asc("service"))
    fc = fc.withColumn("_r", F.row_number().over(w))
    chosen = fc.where(((F.col("direction") == "up") & (F.col("_r") <= up))
                      | ((F.col("direction") == "down") & (F.col("_r") <= down)))
    grows = F.col("direction") == "up"
    return chosen.select(*_rec(
        "future_demand", F.col("service"), _null(), F.when(grows, "medium").otherwise("low"), F.col("predicted"),
        F.when(grows, F.concat(F.lit("Prepare for growth in "), F.col("service")))
        .otherwise(F.concat(F.lit("Expect less demand for "), F.col("service"))),
        F.concat(F.lit("About "), _num("predicted"), F.lit(" orders forecast next month against "),
                 _num("current"), F.lit(" in the latest month.")),
        F.when(grows, F.col("_r")).otherwise(F.col("_r") + up)))


def rec_future_demand(ds: Marketplace) -> DataFrame:
    """Prepare for the five services forecast to grow most; note three forecast to shrink."""
    return _public(future_demand_rows(ds))


# R8 ------------------------------------------------------------------------

# Results the advisor counts as the platform's models.
ADVISOR_MODELS = ["commission_predictor", "completion_classifier", "churn_predictor", "worker_recommender"]


def advisor_rows(model_results: DataFrame, churn_good: float = 0.8, completion_good: float = 0.65,
                 min_models: int = 3) -> DataFrame:
    """One advisory row from long-form model results ``(model, item, value)``."""
    def item(model: str, name: str) -> Column:
        return F.max(F.when((F.col("model") == model) & (F.col("item") == name), F.col("value")))

    stats = model_results.agg(
        F.count_distinct(F.when(F.col("model").isin(ADVISOR_MODELS), F.col("model"))).alias("ran"),
        item("churn_predictor", "accuracy").alias("_churn"),
        item("completion_classifier", "accuracy").alias("_completion"),
        item("worker_recommender", "workers_scored").alias("_scored"),
        item("worker_recommender", "professions").alias("_profs"))
    detail = F.concat_ws(
        " ",
        F.when(F.col("_churn") > churn_good, F.lit(f"The re-order model is accurate (above {churn_good:g}).")),
        F.when(F.col("_completion") > completion_good,
               F.lit(f"The completion model is reliable (above {completion_good:g}).")),
        F.when(F.col("_scored").isNotNull(),
               F.concat(F.lit("The recommender scored "), _num("_scored"), F.lit(" workers in "),
                        _num("_profs"), F.lit(" professions."))),
        F.concat(_num("ran"), F.lit(f" of {len(ADVISOR_MODELS)} models had enough data.")),
        F.when(F.col("ran") < min_models, F.lit("Collect more history before relying on the models.")))
    return stats.select(*_rec("advisor", _null(), _null(), F.lit("medium"), F.col("ran"),
                              F.lit("Model summary"), detail, F.lit(0)))


def rec_advisor(model_results: DataFrame) -> DataFrame:
    """One note on which models ran and how reliable they are."""
    return _public(advisor_rows(model_results))


# R9 ------------------------------------------------------------------------

def recommendations(ds: Marketplace, model_results: DataFrame, cap: int = 25) -> DataFrame:
    """All rules in order, sorted stably by priority (high, medium, low); the first ``cap``, ranked."""
    parts = [expansion_rows(ds), workforce_rows(ds), revenue_rows(ds), cancellation_risk_rows(ds),
             rating_risk_rows(ds), category_risk_rows(ds), future_demand_rows(ds), advisor_rows(model_results)]
    tagged = None
    for rule, part in enumerate(parts):
        part = part.withColumn("_rule", F.lit(rule))
        tagged = part if tagged is None else tagged.unionByName(part)
    prio = F.element_at(F.create_map(*[x for k, v in PRIORITY_ORDER.items() for x in (F.lit(k), F.lit(v))]),
                        F.col("priority"))
    order = [prio, F.asc("_rule"), F.asc("_pos"), F.asc_nulls_first("subject")]
    return ranked(tagged.withColumn("_prio", prio), order, k=cap).select(*REC_COLUMNS, "rank")


# Equivalent DuckDB SQL ----------------------------------------------------------

def _sql_rec(type_, subject, region, priority, metric, title, detail):
    return (f"SELECT '{type_}' AS type, {subject} AS subject, {region} AS region, {priority} AS priority, "
            f"({metric})::DOUBLE AS metric, {title} AS title, {detail} AS detail")


REC_EXPANSION_SQL = f"""
WITH g AS ({GEOGRAPHIC_OPPORTUNITY_SQL}),
top AS (SELECT *, row_number() OVER (ORDER BY gap DESC, governorate) AS r FROM g)
{_sql_rec('expansion', 'governorate', 'NULL::VARCHAR', "CASE WHEN gap > 50 THEN 'high' ELSE 'medium' END", 'gap',
          "'Recruit workers in ' || governorate",
          "demand::VARCHAR || ' orders from clients in ' || governorate || ' against ' || workers::VARCHAR "
          "|| ' workers; about ' || gap::VARCHAR || ' orders lack local supply.'")}
FROM top WHERE r <= 5 AND gap > 0
"""

REC_WORKFORCE_SQL = f"""
WITH p AS (SELECT {q.t('profession')} AS service, {q.t('governorate')} AS g FROM worker_profiles
           WHERE profession IS NOT NULL),
s AS (SELECT service, count(*) AS s FROM p GROUP BY 1),
d AS (SELECT {q.t('category')} AS service, count(*) AS d FROM service_orders WHERE category IS NOT NULL GROUP BY 1),
b AS (SELECT coalesce(d.service, s.service) AS service, coalesce(d.d, 0) AS d, coalesce(s.s, 0) AS s
      FROM d FULL OUTER JOIN s ON d.service = s.service),
home AS (SELECT service, g AS region FROM (
             SELECT service, g, row_number() OVER (PARTITION BY service ORDER BY count(*) DESC, g) AS r
             FROM p WHERE g IS NOT NULL GROUP BY service, g) WHERE r = 1),
x AS (SELECT b.*, home.region, greatest(1, trunc(d / 3.0 - s)::BIGINT) AS hires
      FROM b LEFT JOIN home ON b.service = home.service
      WHERE d > 0 AND (s = 0 OR d::DOUBLE / nullif(s, 0) > 4))
{_sql_rec('workforce', 'service', 'region', "CASE WHEN s = 0 OR d::DOUBLE / nullif(s, 0) > 6 THEN 'high' ELSE 'medium' END",
          'hires', "'Hire ' || hires::VARCHAR || ' more workers for ' || service",
          "d::VARCHAR || ' orders are served by ' || s::VARCHAR || ' workers' "
          "|| CASE WHEN region IS NOT NULL THEN '; recruit around ' || region ELSE '' END || '.'")}
FROM x
"""

REC_REVENUE_SQL = f"""
WITH per AS (SELECT {q.t('category')} AS service, {q.xavg('commission')} AS m, count(commission) AS c
             FROM service_orders WHERE category IS NOT NULL GROUP BY 1),
base AS (SELECT avg(m) AS b FROM per)
{_sql_rec('revenue', 'service', 'NULL::VARCHAR', "CASE WHEN m > 1.2 * b THEN 'medium' ELSE 'low' END", 'm',
          "CASE WHEN m > 1.2 * b THEN 'Promote ' || service ELSE 'Review pricing of ' || service END",
          "CASE WHEN m > 1.2 * b THEN 'Its average fee is well above the average of all services, over ' "
          "ELSE 'Its average fee is well below the average of all services, over ' END "
          "|| c::VARCHAR || ' priced orders.'")}
FROM per CROSS JOIN base
WHERE c >= 5 AND (m > 1.2 * b OR m < 0.7 * b) AND (SELECT count(*) FROM service_orders) >= 5
"""

REC_CANCELLATION_RISK_SQL = f"""
WITH t AS (SELECT 100 * (count(*) FILTER (WHERE {q.st()} = 'CANCELLED'))::DOUBLE / count(*) AS rate
           FROM service_orders HAVING count(*) > 0)
{_sql_rec('risk', 'NULL::VARCHAR', 'NULL::VARCHAR', "'high'", 'rate', "'Reduce order cancellations'",
          "'More than 20% of all orders are cancelled.'")}
FROM t WHERE rate > 20
"""

REC_RATING_RISK_SQL = f"""
WITH t AS (SELECT avg(stars) AS m FROM reviews)
{_sql_rec('risk', 'NULL::VARCHAR', 'NULL::VARCHAR', "'high'", 'm', "'Raise service quality'",
          "'Mean review rating is below 3.5 stars; aim for at least 4.'")}
FROM t WHERE m < 3.5
"""

REC_CATEGORY_RISK_SQL = f"""
WITH t AS (SELECT {q.t('category')} AS service,
                  100 * (count(*) FILTER (WHERE {q.st()} = 'CANCELLED'))::DOUBLE / count(*) AS rate
           FROM service_orders WHERE category IS NOT NULL GROUP BY 1)
{_sql_rec('risk', 'service', 'NULL::VARCHAR', "'high'", 'rate', "'Investigate cancellations of ' || service",
          "'More than 25% of ' || service || ' orders are cancelled.'")}
FROM t WHERE rate > 25
"""

REC_FUTURE_DEMAND_SQL = f"""
WITH fc AS ({DEMAND_FORECAST_SQL.replace('WITH m AS', 'WITH mm AS').replace('FROM m', 'FROM mm')}),
r AS (SELECT *, row_number() OVER (PARTITION BY direction ORDER BY predicted DESC, service) AS r FROM fc)
{_sql_rec('future_demand', 'service', 'NULL::VARCHAR', "CASE WHEN direction = 'up' THEN 'medium' ELSE 'low' END",
          'predicted',
          "CASE WHEN direction = 'up' THEN 'Prepare for growth in ' || service "
          "ELSE 'Expect less demand for ' || service END",
          "'About ' || predicted::VARCHAR || ' orders forecast next month against ' || current::VARCHAR "
          "|| ' in the latest month.'")}
FROM r WHERE (direction = 'up' AND r <= 5) OR (direction = 'down' AND r <= 3)
"""
