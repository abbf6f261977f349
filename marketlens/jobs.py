"""Runnable jobs: each takes a Spark session and the folder of marketplace tables.

A job reads the tables it needs lazily, applies one operator (with the
parameters of the page or report it serves) and returns the result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import (
    accounts,
    audit,
    cleaning,
    clustering,
    correlation,
    customers,
    executive,
    features,
    filters,
    forecast,
    kpis,
    market,
    models,
    ranking,
    recommendations,
    services,
    workforce,
)
from marketlens.plans import reports, training
from marketlens.session import new_folder, source_tag, work_dir
from marketlens.sources import snapshot, uploads
from marketlens.streaming import running
from marketlens.sources.tables import load_marketplace


def _ds(spark: SparkSession, root: str, *tables: str):
    return load_marketplace(spark, root, tables or None)


# Filters -------------------------------------------------------------------

def orders_in_date_range(spark: SparkSession, root: str) -> DataFrame:
    """Orders created from 2025-01-01 to 2025-06-30, both bounds at midnight."""
    return filters.filter_date_range(_ds(spark, root, "orders"), "2025-01-01", "2025-06-30").orders


def orders_of_service(spark: SparkSession, root: str) -> DataFrame:
    """Orders of the plumbing service ('سباكة'), compared after trimming."""
    return filters.filter_service(_ds(spark, root, "orders"), "سباكة").orders


def orders_by_worker_rating(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose worker has at least one five-star review."""
    return filters.filter_min_rating(_ds(spark, root, "orders", "reviews"), 5).orders


def narrowed_workers(spark: SparkSession, root: str) -> DataFrame:
    """Worker profiles of the workers named by any order (reviews are narrowed alike)."""
    return filters.narrow_workforce(_ds(spark, root, "orders", "workers", "reviews")).workers


def orders_of_status(spark: SparkSession, root: str) -> DataFrame:
    """Cancelled orders, whatever their case or padding."""
    return filters.filter_status(_ds(spark, root, "orders"), "CANCELLED").orders


def orders_of_client_province(spark: SparkSession, root: str) -> DataFrame:
    """Orders placed by clients living in the province 'nakhla'."""
    return filters.filter_governorate(_ds(spark, root, "orders", "members"), "nakhla").orders


def narrowed_clients(spark: SparkSession, root: str) -> DataFrame:
    """Members who placed at least one order."""
    return filters.narrow_clients(_ds(spark, root, "orders", "members")).members


def order_date_bounds(spark: SparkSession, root: str) -> DataFrame:
    """First and last order dates."""
    return filters.order_date_bounds(_ds(spark, root, "orders"))


def filter_choices(spark: SparkSession, root: str) -> DataFrame:
    """Services and provinces offered by the page filters."""
    return filters.filter_choices(_ds(spark, root, "orders", "members"))


# Services ------------------------------------------------------------------

def service_revenue_cancel(spark: SparkSession, root: str) -> DataFrame:
    """Per service: orders, cancellations, cancellation rate and revenue."""
    return services.service_revenue_cancel(_ds(spark, root, "orders"))


def service_revenue_in_range(spark: SparkSession, root: str) -> DataFrame:
    """Per-service orders, cancellations and revenue for the first half of 2025."""
    return services.service_revenue_in_range(_ds(spark, root, "orders"), "2025-01-01", "2025-06-30")


def cancelled_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Per service: orders, cancellations and cancellation rate."""
    return services.cancelled_by_category(_ds(spark, root, "orders"))


def best_services(spark: SparkSession, root: str) -> DataFrame:
    """The eight services with the most orders, ranked."""
    return services.best_services(_ds(spark, root, "orders"), k=8)


def most_requested_services(spark: SparkSession, root: str) -> DataFrame:
    """Every ordered service ranked by orders, most first."""
    return services.most_requested_services(_ds(spark, root, "orders"))


def least_requested_services(spark: SparkSession, root: str) -> DataFrame:
    """Every ordered service ranked by orders, fewest first."""
    return services.least_requested_services(_ds(spark, root, "orders"))


def capacity_vs_demand(spark: SparkSession, root: str) -> DataFrame:
    """Workers per profession against orders per service, with orders per worker."""
    return services.capacity_vs_demand(_ds(spark, root, "orders", "workers"))


def fulfillment_by_service(spark: SparkSession, root: str) -> DataFrame:
    """Mean hours from creation to completion per service."""
    return services.fulfillment_by_service(_ds(spark, root, "orders"))


def satisfaction_by_service(spark: SparkSession, root: str) -> DataFrame:
    """Mean review stars per service of the reviewed order."""
    return services.satisfaction_by_service(_ds(spark, root, "orders", "reviews"))


# Executive -----------------------------------------------------------------

def status_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Orders per status label."""
    return executive.status_distribution(_ds(spark, root, "orders"))


def order_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Orders per status label with each label's share."""
    return executive.order_funnel(_ds(spark, root, "orders"))


def satisfaction_trend(spark: SparkSession, root: str) -> DataFrame:
    """Mean review stars per calendar month."""
    return executive.satisfaction_trend(_ds(spark, root, "reviews"))


def province_stats(spark: SparkSession, root: str) -> DataFrame:
    """Non-admin users per province and role, zero-filled, with province totals."""
    return executive.province_stats(_ds(spark, root, "members"))


# Customers -----------------------------------------------------------------

def customer_segmentation(spark: SparkSession, root: str) -> DataFrame:
    """Every ordering client with volume, spend, cancellations and segment."""
    return customers.customer_segmentation(_ds(spark, root, "orders", "members"))


def segment_counts(spark: SparkSession, root: str) -> DataFrame:
    """Ordering clients per segment."""
    return customers.segment_counts(_ds(spark, root, "orders", "members"))


def filtered_customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """Customer segments for the first half of 2025 in the province 'nakhla'."""
    return customers.filtered_customer_segments(_ds(spark, root, "orders", "members"))


def orders_by_province(spark: SparkSession, root: str) -> DataFrame:
    """Orders per home province of the ordering client."""
    return customers.orders_by_province(_ds(spark, root, "orders", "members"))


def peak_hours_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Orders per weekday and hour of creation."""
    return customers.peak_hours_heatmap(_ds(spark, root, "orders"))


def orders_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Orders per hour of day."""
    return customers.orders_by_hour(_ds(spark, root, "orders"))


def orders_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Orders per day of the week, Monday first."""
    return customers.orders_by_weekday(_ds(spark, root, "orders"))


def time_to_complete(spark: SparkSession, root: str) -> DataFrame:
    """Hours from creation to completion of every completed order."""
    return customers.time_to_complete(_ds(spark, root, "orders"))


# Workforce -----------------------------------------------------------------

def worker_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every worker profile with revenue, orders, mean stars and composite score."""
    return workforce.worker_scores(_ds(spark, root, "orders", "reviews", "workers"))


def top_workers(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest-scoring workers."""
    return workforce.top_workers(_ds(spark, root, "orders", "reviews", "workers"), k=10)


def bottom_workers(spark: SparkSession, root: str) -> DataFrame:
    """The ten lowest-scoring workers that have orders."""
    return workforce.bottom_workers(_ds(spark, root, "orders", "reviews", "workers"), k=10)


def filtered_worker_scores(spark: SparkSession, root: str) -> DataFrame:
    """Worker scores for plumbing orders of the first half of 2025 whose worker has a 4-star review."""
    return workforce.filtered_worker_scores(_ds(spark, root, "orders", "reviews", "workers"))


def quality_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Orders against mean review stars for workers that have both."""
    return workforce.quality_matrix(_ds(spark, root, "orders", "reviews", "workers"))


def profession_overview(spark: SparkSession, root: str) -> DataFrame:
    """Per profession: profiles, mean experience and mean profile rating."""
    return workforce.profession_overview(_ds(spark, root, "workers"))


def worker_availability(spark: SparkSession, root: str) -> DataFrame:
    """Worker profiles per profession and availability flag."""
    return workforce.worker_availability(_ds(spark, root, "workers"))


def acceptance_by_profession(spark: SparkSession, root: str) -> DataFrame:
    """Mean job acceptance rate per profession."""
    return workforce.acceptance_by_profession(_ds(spark, root, "workers"))


def experience_vs_rating(spark: SparkSession, root: str) -> DataFrame:
    """Mean experience against mean profile rating per profession."""
    return workforce.experience_vs_rating(_ds(spark, root, "workers"))


# KPIs ----------------------------------------------------------------------

def exec_kpis(spark: SparkSession, root: str) -> DataFrame:
    """The executive KPI row."""
    return kpis.exec_kpis(_ds(spark, root, "orders", "workers", "reviews", "members"))


def workforce_kpis(spark: SparkSession, root: str) -> DataFrame:
    """The workforce KPI row."""
    return kpis.workforce_kpis(_ds(spark, root, "orders", "workers", "reviews"))


def customer_kpis(spark: SparkSession, root: str) -> DataFrame:
    """The customer KPI row."""
    return kpis.customer_kpis(_ds(spark, root, "orders", "members"))


def approx_active_workers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate count and rate of workers with a completed order."""
    return kpis.approx_active_workers(_ds(spark, root, "orders", "workers"))


# Correlations, forecast, pricing, geography, ranking -----------------------

def order_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every pair of numeric order columns."""
    return correlation.order_correlations(_ds(spark, root, "orders"))


def rating_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of review stars with the numeric columns of review and order."""
    return correlation.rating_correlations(_ds(spark, root, "orders", "reviews"))


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next-month order forecast per service."""
    return forecast.demand_forecast(_ds(spark, root, "orders"))


def demand_history(spark: SparkSession, root: str) -> DataFrame:
    """Monthly order series per service with the fitted line."""
    return forecast.demand_history(_ds(spark, root, "orders"))


def optimal_pricing_zones(spark: SparkSession, root: str) -> DataFrame:
    """Hourly-rate quartiles and a suggested price per profession."""
    return market.optimal_pricing_zones(_ds(spark, root, "workers"))


def geographic_opportunity(spark: SparkSession, root: str) -> DataFrame:
    """Per province: client demand, worker supply and unmet gap."""
    return market.geographic_opportunity(_ds(spark, root, "orders", "members", "workers"))


def approx_rate_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate hourly-rate quartiles per profession."""
    return market.approx_rate_quartiles(_ds(spark, root, "workers"))


def worker_match_scores(spark: SparkSession, root: str) -> DataFrame:
    """Match score of every worker with a profession."""
    return ranking.worker_match_scores(_ds(spark, root, "workers"))


def worker_recommender(spark: SparkSession, root: str) -> DataFrame:
    """The ten best-scoring workers of each profession."""
    return ranking.worker_recommender(_ds(spark, root, "workers"), k=10)


# Cleaning and features -----------------------------------------------------

def drop_empty_columns(spark: SparkSession, root: str) -> DataFrame:
    """The service catalogue without its all-empty columns."""
    return cleaning.drop_empty_columns(_ds(spark, root, "categories").categories)


def drop_null_target(spark: SparkSession, root: str) -> DataFrame:
    """Worker profiles that have a profile rating."""
    return cleaning.drop_null_target(_ds(spark, root, "workers").workers, "average_rating")


def impute_medians(spark: SparkSession, root: str) -> DataFrame:
    """Numeric worker features with gaps filled by medians."""
    return cleaning.impute_medians(_ds(spark, root, "workers"))


def impute_modes(spark: SparkSession, root: str) -> DataFrame:
    """Worker profession and province with gaps filled by the most frequent value."""
    return cleaning.impute_modes(_ds(spark, root, "workers"))


def remove_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Worker features kept within widened percentile bands, feature by feature."""
    return cleaning.remove_outliers(_ds(spark, root, "workers"))


def winsorize_features(spark: SparkSession, root: str) -> DataFrame:
    """Worker features clipped to their 1st and 99th percentiles."""
    return cleaning.winsorize_features(_ds(spark, root, "workers"))


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """Worker features z-scored with the sample deviation."""
    return cleaning.standardize_features(_ds(spark, root, "workers"))


def clean_worker_features(spark: SparkSession, root: str) -> DataFrame:
    """Audit row of the full cleaning sequence on worker profiles (target: profile rating).

    The cleaned table and the fitted statistics are kept in the work folder,
    under ``worker-features``, for later training and scoring.
    """
    cleaned, audit, model = cleaning.clean_worker_features(_ds(spark, root, "workers"))
    folder = new_folder(spark, "worker-features", source_tag(root))
    cleaned.write.parquet(f"{folder}/table")
    model.save(spark, f"{folder}/cleaning")
    return audit


def category_codes(spark: SparkSession, root: str) -> DataFrame:
    """Integer code of every order category."""
    return features.category_codes(_ds(spark, root, "orders"))


def order_features(spark: SparkSession, root: str) -> DataFrame:
    """Completed and cancelled orders with category code and worker profile features."""
    return features.order_features(_ds(spark, root, "orders", "workers", "categories"))


def rating_features(spark: SparkSession, root: str) -> DataFrame:
    """Every review with its worker's order aggregates and profile features."""
    return features.rating_features(_ds(spark, root, "orders", "reviews", "workers"))


def client_features(spark: SparkSession, root: str) -> DataFrame:
    """Per ordering client: volume, spend, cancellations, province code and re-order label."""
    return features.client_features(_ds(spark, root, "orders", "members"))


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded stratified 80/20 split of the client feature rows."""
    return features.client_holdout(_ds(spark, root, "orders", "members"), seed=42, test_fraction=0.2)


# Models --------------------------------------------------------------------

def _tag(root: str) -> str:
    return source_tag(root)


def commission_predictor(spark: SparkSession, root: str) -> DataFrame:
    """Commission forest: split sizes, hold-out metrics and importances (model saved)."""
    return models.commission_predictor(_ds(spark, root, "orders", "workers", "categories"), tag=_tag(root)).items


def completion_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Completion forest: split sizes, hold-out metrics and importances (model saved)."""
    return models.completion_classifier(_ds(spark, root, "orders", "workers", "categories"), tag=_tag(root)).items


def rating_predictor(spark: SparkSession, root: str) -> DataFrame:
    """Review-stars forest: split sizes, hold-out metrics and importances (model saved)."""
    return models.rating_predictor(_ds(spark, root, "orders", "workers", "reviews"), tag=_tag(root)).items


def churn_predictor(spark: SparkSession, root: str) -> DataFrame:
    """Re-order forest: split sizes, hold-out metrics and importances (model saved)."""
    return models.churn_predictor(_ds(spark, root, "orders", "members"), tag=_tag(root)).items


def score_open_orders(spark: SparkSession, root: str) -> DataFrame:
    """How likely each unfinished order is to complete, by a model trained on the finished ones and saved."""
    ds = _ds(spark, root, "orders", "workers", "categories")
    trained = models.completion_classifier(ds, tag=_tag(root))
    if not trained.ran:
        return spark.createDataFrame([], "id bigint, probability double, will_complete boolean")
    return models.score_open_orders(ds, trained.path)


def worker_clustering(spark: SparkSession, root: str) -> DataFrame:
    """Performance cluster and label of every complete worker profile."""
    return clustering.worker_clustering(_ds(spark, root, "workers"))


def cluster_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Size and mean features of each worker cluster."""
    return clustering.cluster_centroids(_ds(spark, root, "workers"))


# Recommendations -----------------------------------------------------------

def rec_expansion(spark: SparkSession, root: str) -> DataFrame:
    """Recommendations to recruit in the provinces with the largest unmet demand."""
    return recommendations.rec_expansion(_ds(spark, root, "orders", "members", "workers"))


def rec_workforce(spark: SparkSession, root: str) -> DataFrame:
    """Recommendations to hire for services whose orders outnumber workers."""
    return recommendations.rec_workforce(_ds(spark, root, "orders", "workers"))


def rec_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Recommendations to promote high-fee services and reprice low-fee ones."""
    return recommendations.rec_revenue(_ds(spark, root, "orders"))


def rec_cancellation_risk(spark: SparkSession, root: str) -> DataFrame:
    """A warning when more than 20% of orders are cancelled."""
    return recommendations.rec_cancellation_risk(_ds(spark, root, "orders"))


def rec_rating_risk(spark: SparkSession, root: str) -> DataFrame:
    """A warning when mean review stars fall below 3.5."""
    return recommendations.rec_rating_risk(_ds(spark, root, "reviews"))


def rec_category_risk(spark: SparkSession, root: str) -> DataFrame:
    """A warning for each service with more than 25% cancellations."""
    return recommendations.rec_category_risk(_ds(spark, root, "orders"))


def rec_future_demand(spark: SparkSession, root: str) -> DataFrame:
    """Recommendations for services forecast to grow or shrink."""
    return recommendations.rec_future_demand(_ds(spark, root, "orders"))


def rec_advisor(spark: SparkSession, root: str) -> DataFrame:
    """One note on which models had enough data and how reliable they are."""
    ds = _ds(spark, root)
    return recommendations.rec_advisor(training.advisor_inputs(ds, tag=_tag(root)))


def recommendations_report(spark: SparkSession, root: str) -> DataFrame:
    """All recommendation rules combined, prioritised and capped at 25."""
    ds = _ds(spark, root)
    return recommendations.recommendations(ds, training.advisor_inputs(ds, tag=_tag(root)), cap=25)


# Uploads, snapshots, streams and composite reports -------------------------

def _state(spark: SparkSession, kind: str, root: str) -> str:
    return f"{work_dir(spark)}/{kind}/{source_tag(root)}"


def ingest_order_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of every uploaded orders file, written to the ingested orders table."""
    rows = uploads.ingest_order_uploads(_ds(spark, root, "uploads").uploads)
    return uploads.write_table(rows, new_folder(spark, "ingested/orders", _tag(root)))


def ingest_member_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of every uploaded users file, written to the ingested members table."""
    rows = uploads.ingest_member_uploads(_ds(spark, root, "uploads").uploads)
    return uploads.write_table(rows, new_folder(spark, "ingested/members", _tag(root)))


def merge_order_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Stored orders updated from every uploaded orders file; per file, what became of its records."""
    ds = _ds(spark, root, "orders", "uploads")
    return uploads.merge_order_uploads(ds.orders, ds.uploads, new_folder(spark, "merged-orders", _tag(root)))


def audit_marketplace_tables(spark: SparkSession, root: str) -> DataFrame:
    """Rows that break a key, a link or the order of times, counted per check and set aside."""
    return audit.audit_tables(_ds(spark, root), new_folder(spark, "quarantine", _tag(root)))


def snapshot_save_restore(spark: SparkSession, root: str) -> DataFrame:
    """Save the tables, KPI rows, forests and clusters as one snapshot, then list what restores."""
    ds = _ds(spark, root)
    location = _state(spark, "snapshots", root)
    tables = dict(ds.tables())
    tables.update({"exec_kpis": kpis.exec_kpis(ds), "workforce_kpis": kpis.workforce_kpis(ds),
                   "customer_kpis": kpis.customer_kpis(ds)})
    fitted = training.fitted_models(training.forest_results(ds, tag=_tag(root)), clustering.fit_worker_clusters(ds))
    snapshot.save_snapshot(spark, location, tables, fitted)
    return snapshot.snapshot_counts(snapshot.load_snapshot(spark, location))


def batch_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Every KPI row, breakdown, correlation and model saved as one snapshot; lists what was saved."""
    return reports.batch_analysis(_ds(spark, root), _state(spark, "batch", root), tag=_tag(root))


def executive_report(spark: SparkSession, root: str) -> DataFrame:
    """The executive page for the first half of 2025, as (section, row) JSON rows."""
    ds = _ds(spark, root, "orders", "members", "workers", "reviews")
    return reports.report_rows(reports.executive_page(ds, "2025-01-01", "2025-06-30"))


def workforce_report(spark: SparkSession, root: str) -> DataFrame:
    """The workforce page (first half of 2025, plumbing, 4-star filter) as (section, row) rows."""
    ds = _ds(spark, root, "orders", "workers", "reviews")
    return reports.report_rows(reports.workforce_page(ds, "2025-01-01", "2025-06-30", "سباكة", 4))


def customer_report(spark: SparkSession, root: str) -> DataFrame:
    """The customer page (first half of 2025, province 'nakhla') as (section, row) rows."""
    ds = _ds(spark, root, "orders", "members", "reviews")
    return reports.report_rows(reports.customer_page(ds, "2025-01-01", "2025-06-30", "All", "nakhla"))


def model_training_run(spark: SparkSession, root: str) -> DataFrame:
    """Every model, ranking, forecast, pricing and recommendation of the model page as rows."""
    run = training.train_models(_ds(spark, root), tag=_tag(root))
    return reports.report_rows(run.tables)


def _stream_root(spark: SparkSession, name: str, root: str) -> running.StreamPaths:
    return running.StreamPaths.under(_state(spark, f"streams/{name}", root))


def stream_service_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Running per-service revenue kept by a restartable stream over the orders folder."""
    orders = running.marketplace_stream(spark, root, "service_orders")
    return running.stream_service_revenue(spark, orders, _stream_root(spark, "service_revenue", root))


def stream_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running orders per status label kept by a restartable stream."""
    orders = running.marketplace_stream(spark, root, "service_orders")
    return running.stream_status_counts(spark, orders, _stream_root(spark, "status_counts", root))


def stream_monthly_satisfaction(spark: SparkSession, root: str) -> DataFrame:
    """Running mean stars per month kept by a restartable stream over reviews."""
    reviews = running.marketplace_stream(spark, root, "reviews")
    return running.stream_monthly_satisfaction(spark, reviews, _stream_root(spark, "monthly_satisfaction", root))


def stream_upload_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Exactly-once ingestion of newly uploaded orders files by a restartable stream."""
    files = running.marketplace_stream(spark, root, "upload_batches")
    return running.stream_upload_ingest(spark, files, _stream_root(spark, "upload_ingest", root))


# Added breakdowns ----------------------------------------------------------

def monthly_service_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Per service and month: orders, cancellations, cancellation rate and revenue."""
    return services.monthly_service_revenue(_ds(spark, root, "orders"))


def acceptance_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per service: accepted orders and mean hours until acceptance."""
    return services.acceptance_latency(_ds(spark, root, "orders"))


def worker_utilisation(spark: SparkSession, root: str) -> DataFrame:
    """Completed orders per worker and month against the profile's completed jobs."""
    return workforce.worker_utilisation(_ds(spark, root, "orders", "workers"))


def repeat_interval(spark: SparkSession, root: str) -> DataFrame:
    """Days between a client's consecutive orders, per client segment."""
    return customers.repeat_interval(_ds(spark, root, "orders"))


def review_text_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of reviews with usable text per service and month."""
    return services.review_text_coverage(_ds(spark, root, "reviews"))


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How far the monthly forecast would have missed in each past month."""
    return forecast.forecast_backtest(_ds(spark, root, "orders"))


def dispatch_open_orders(spark: SparkSession, root: str) -> DataFrame:
    """The three best available local workers for every order that still waits for one."""
    return ranking.dispatch_open_orders(_ds(spark, root, "orders", "members", "workers"))


def client_reactivation(spark: SparkSession, root: str) -> DataFrame:
    """Clients to contact: their last order is older than their segment's usual interval."""
    return customers.client_reactivation(_ds(spark, root, "orders"))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of the clients won in each month who order again in every later month."""
    return customers.cohort_retention(_ds(spark, root, "orders"))


def order_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Orders still open at the end of each day per service."""
    return services.order_backlog(_ds(spark, root, "orders"))


def review_words(spark: SparkSession, root: str) -> DataFrame:
    """Mean stars of the reviews that hold each word."""
    return services.review_words(_ds(spark, root, "reviews"))


def merge_member_accounts(spark: SparkSession, root: str) -> DataFrame:
    """The person behind every member account."""
    return accounts.merge_member_accounts(_ds(spark, root, "members"))
