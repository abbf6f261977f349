"""Page reports and the batch analysis job.

A page report applies the page's filters once, then computes its KPI row and
breakdowns over the filtered dataset.  :func:`report_rows` stacks any set of
results into one long table ``(section, row)``, each row serialised as JSON,
so a whole page can be stored or shipped as one DataFrame.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import ALL
from marketlens.operators import (
    correlation,
    customers,
    executive,
    filters,
    kpis,
    services,
    workforce,
)
from marketlens.operators.order_cells import with_order_cells
from marketlens.plans.training import train_models
from marketlens.sources.csv_tables import load_csv_dataset
from marketlens.sources.snapshot import load_snapshot, save_snapshot, snapshot_counts
from marketlens.sources.tables import Marketplace, MissingTable


def report_rows(parts: dict[str, DataFrame]) -> DataFrame:
    """Stack results into (section, row) with each row as a JSON object."""
    stacked = None
    for name, df in parts.items():
        rows = df.select(F.lit(name).alias("section"), F.to_json(F.struct(*df.columns)).alias("row"))
        stacked = rows if stacked is None else stacked.unionByName(rows)
    return stacked


def executive_page(ds: Marketplace, start=None, end=None) -> dict[str, DataFrame]:
    """Date-filtered orders, then the executive KPIs and breakdowns."""
    f = filters.filter_date_range(ds, start, end)
    return {"exec_kpis": kpis.exec_kpis(f), "best_services": services.best_services(f),
            "province_stats": executive.province_stats(f), "status_distribution": executive.status_distribution(f),
            "satisfaction_trend": executive.satisfaction_trend(f)}


def workforce_page(ds: Marketplace, start=None, end=None, service: str = ALL, min_stars: int = 0) -> dict[str, DataFrame]:
    """Date, service and rating filters, narrowing of workers and reviews, then workforce results."""
    f = filters.filter_min_rating(filters.filter_service(filters.filter_date_range(ds, start, end), service), min_stars)
    return workforce_results(filters.narrow_workforce(f).written("orders", "workers", "reviews"))


def workforce_results(f: Marketplace) -> dict[str, DataFrame]:
    return {"workforce_kpis": kpis.workforce_kpis(f), "worker_scores": workforce.worker_scores(f),
            "top_workers": workforce.top_workers(f), "bottom_workers": workforce.bottom_workers(f),
            "quality_matrix": workforce.quality_matrix(f), "capacity_vs_demand": services.capacity_vs_demand(f),
            "service_revenue_cancel": services.service_revenue_cancel(f),
            "most_requested_services": services.most_requested_services(f),
            "least_requested_services": services.least_requested_services(f),
            "profession_overview": workforce.profession_overview(f),
            "worker_availability": workforce.worker_availability(f),
            "acceptance_by_profession": workforce.acceptance_by_profession(f),
            "experience_vs_rating": workforce.experience_vs_rating(f),
            "satisfaction_trend": executive.satisfaction_trend(f)}


def customer_page(ds: Marketplace, start=None, end=None, status: str = ALL,
                  governorate: str = ALL) -> dict[str, DataFrame]:
    """Date, status and province filters, narrowing of clients, then customer results."""
    f = filters.filter_governorate(filters.filter_status(filters.filter_date_range(ds, start, end), status), governorate)
    return customer_results(filters.narrow_clients(f).written("orders", "members"))


def customer_results(f: Marketplace) -> dict[str, DataFrame]:
    return {"customer_kpis": kpis.customer_kpis(f), "order_funnel": executive.order_funnel(f),
            "customer_segmentation": customers.customer_segmentation(f),
            "segment_counts": customers.segment_counts(f), "orders_by_province": customers.orders_by_province(f),
            "peak_hours_heatmap": customers.peak_hours_heatmap(f), "orders_by_hour": customers.orders_by_hour(f),
            "orders_by_weekday": customers.orders_by_weekday(f), "time_to_complete": customers.time_to_complete(f),
            "fulfillment_by_service": services.fulfillment_by_service(f),
            "cancelled_by_category": services.cancelled_by_category(f),
            "satisfaction_by_service": services.satisfaction_by_service(f)}


BREAKDOWNS = [
    services.best_services, executive.province_stats, executive.status_distribution, executive.satisfaction_trend,
    workforce.worker_scores, workforce.quality_matrix, services.capacity_vs_demand, services.service_revenue_cancel,
    services.most_requested_services, workforce.profession_overview, workforce.worker_availability,
    workforce.acceptance_by_profession, workforce.experience_vs_rating, executive.order_funnel,
    customers.customer_segmentation, customers.orders_by_province, customers.peak_hours_heatmap, customers.time_to_complete,
    services.fulfillment_by_service, services.cancelled_by_category, services.satisfaction_by_service,
]


def possible_breakdowns(ds: Marketplace) -> dict[str, DataFrame]:
    """The breakdowns that the tables and columns of ``ds`` allow, by name; the others are left out."""
    found = {}
    for breakdown in BREAKDOWNS:
        try:
            found[breakdown.__name__] = breakdown(ds)
        except MissingTable:
            continue
        except AnalysisException as error:
            if not (error.getCondition() or "").startswith("UNRESOLVED_COLUMN"):
                raise
    return found


def overview(ds: Marketplace, folder: str) -> DataFrame:
    """All KPIs of a possibly incomplete dataset, with its possible breakdowns written as tables under ``folder``."""
    for name, rows in possible_breakdowns(ds).items():
        rows.write.parquet(f"{folder}/{name}")
    return kpis.all_kpis(ds)


def page_report(ds: Marketplace, page: str, **filters) -> dict[str, DataFrame]:
    """The results of one page: 'executive', 'workforce', 'customer' or 'models'.

    ``filters`` are the page's own: ``start`` and ``end`` everywhere, ``service``
    and ``min_stars`` on the workforce page, ``status`` and ``governorate`` on
    the customer page.  The models page filters by date, then runs every model.
    """
    if page == "executive":
        return executive_page(ds, **filters)
    if page == "workforce":
        return workforce_page(ds, **filters)
    if page == "customer":
        return customer_page(ds, **filters)
    if page == "models":
        dated = filters_by_date(ds, filters.get("start"), filters.get("end"))
        return train_models(dated, tag=filters.get("tag"), num_trees=filters.get("num_trees")).tables
    raise ValueError(f"unknown page {page!r}")


def filters_by_date(ds: Marketplace, start=None, end=None) -> Marketplace:
    return filters.filter_date_range(ds, start, end)


def analysis_results(ds: Marketplace) -> dict[str, DataFrame]:
    """Every KPI row, breakdown and correlation of the unfiltered data.

    One pass over the orders takes the counts that nearly all of them share.
    Only fulfilment times, ratings by service and the correlations read the orders again.
    """
    ds = with_order_cells(ds)
    out = executive_page(ds)
    out.update(workforce_results(filters.narrow_workforce(ds).written("workers", "reviews")))
    out.update(customer_results(filters.narrow_clients(ds).written("members")))
    out["order_correlations"] = correlation.order_correlations(ds)
    out["rating_correlations"] = correlation.rating_correlations(ds)
    return out


def batch_analysis(ds: Marketplace, snapshot_root: str, tag: str | None = None,
                   num_trees: int | None = None) -> DataFrame:
    """Load, analyse and model everything, save it all as one snapshot and list what was saved."""
    results = analysis_results(ds)
    run = train_models(ds, tag=tag, num_trees=num_trees)
    results.update(run.tables)
    results["model_results"] = run.results
    tables = dict(ds.tables())
    tables.pop("upload_batches", None)
    tables.update(results)
    save_snapshot(ds.orders.sparkSession, snapshot_root, tables, run.models())
    return snapshot_counts(load_snapshot(ds.orders.sparkSession, snapshot_root))


def analyze_csv_files(spark, paths: dict[str, str], snapshot_root: str, tag: str | None = None,
                      num_trees: int | None = None) -> DataFrame:
    """Batch job from uploaded CSV files: load them, analyse and model everything, save one snapshot."""
    return batch_analysis(load_csv_dataset(spark, paths), snapshot_root, tag=tag, num_trees=num_trees)
