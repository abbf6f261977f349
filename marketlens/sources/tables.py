"""The marketplace dataset: one holder of lazily read tables.

A :class:`Marketplace` holds up to six DataFrames.  Filters return a new
holder with some tables replaced, so a whole page of reports is one lazy plan
that Catalyst optimises and prunes down to the columns it reads.
"""

from __future__ import annotations

import dataclasses
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import work_dir

# Table names on disk, in the order the dataset lists them.
TABLE_FILES = {
    "orders": "service_orders",
    "members": "members",
    "workers": "worker_profiles",
    "reviews": "reviews",
    "categories": "service_categories",
    "uploads": "upload_batches",
}


# Tables and columns that KPI rows can do without, with the type of the NULLs that stand in for them.
OPTIONAL_COLUMNS = {"orders": {"category": "string", "commission": "double", "completed_at": "timestamp_ntz"},
                    "reviews": {"stars": "bigint"}}


class MissingTable(ValueError):
    """An operator needs a table that the dataset lacks."""


@dataclasses.dataclass(frozen=True)
class Marketplace:
    """Orders, members, worker profiles, reviews, service categories and uploads."""

    orders: DataFrame | None = None
    members: DataFrame | None = None
    workers: DataFrame | None = None
    reviews: DataFrame | None = None
    categories: DataFrame | None = None
    uploads: DataFrame | None = None
    #: Counts of these orders that results share; see ``operators.order_cells``.
    cells: DataFrame | None = None

    def replace(self, **tables: DataFrame | None) -> "Marketplace":
        if "orders" in tables:
            tables.setdefault("cells", None)
        return dataclasses.replace(self, **tables)

    def require(self, *names: str) -> None:
        missing = [n for n in names if getattr(self, n) is None]
        if missing:
            raise MissingTable(f"dataset lacks the table(s): {', '.join(missing)}")

    def with_optional(self) -> "Marketplace":
        """The dataset with NULL columns for missing optional ones, and empty tables for missing optional tables."""
        present = next(iter(self.tables().values()))
        added = {} if self.reviews is not None else {"reviews": present.sparkSession.createDataFrame([], "stars bigint")}
        for name, columns in OPTIONAL_COLUMNS.items():
            table = added.get(name, getattr(self, name))
            if table is not None:
                gaps = {c: F.lit(None).cast(kind) for c, kind in columns.items() if c not in table.columns}
                if gaps:
                    added[name] = table.withColumns(gaps)
        return self.replace(**added)

    def written(self, *names: str) -> "Marketplace":
        """The dataset with the named tables computed once, written to a new folder of the work folder and read back.

        For filtered tables that many results read: the filters then run once,
        and every result still reads only the columns it needs.
        """
        kept = {}
        for name in names:
            table = getattr(self, name)
            if table is not None:
                path = f"{work_dir(table.sparkSession)}/filtered/{uuid.uuid4().hex}/{name}"
                table.write.parquet(path)
                kept[name] = table.sparkSession.read.parquet(path)
        return self.replace(**kept)

    def tables(self) -> dict[str, DataFrame]:
        """The present tables under their on-disk names."""
        return {file: getattr(self, name) for name, file in TABLE_FILES.items() if getattr(self, name) is not None}


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def load_marketplace(spark: SparkSession, root: str,
                     tables: Iterable[str] | None = None) -> Marketplace:
    """Read the marketplace tables stored as ``<root>/<table>.parquet``.

    ``tables`` names the holder fields to read (default: all but uploads).
    Reading is lazy; only the columns an operator uses are scanned.
    """
    wanted = list(tables) if tables is not None else [
        "orders", "members", "workers", "reviews", "categories"]
    frames = {name: spark.read.parquet(table_path(root, TABLE_FILES[name])) for name in wanted}
    return Marketplace(**frames)
