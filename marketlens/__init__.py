"""marketlens: marketplace analytics for a home-services platform, built on Spark.

Clients order work, workers carry it out and clients rate it.  From the order,
member, worker-profile, review and category tables the library computes KPIs,
breakdowns, filters, correlations, feature tables, MLlib models, forecasts,
pricing bands, regional supply gaps and prioritised recommendations.  Every
operator is a lazy DataFrame plan over a :class:`~marketlens.sources.tables.Marketplace`.
"""

from marketlens.sources.tables import Marketplace, load_marketplace

__all__ = ["Marketplace", "load_marketplace"]
