"""Counts and sums of orders that many results share, taken in one pass.

Most breakdowns only need orders counted by a few keys.  :func:`order_cells`
gives them rows to add up: the orders themselves, or, once
:func:`with_order_cells` has run, the far fewer rows of a stored table that
holds the counts for every combination of keys in ``CUBES``.  A dataset whose
orders are replaced, for instance by a filter, forgets the stored counts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import month_of, weekday_index
from marketlens.functions.expressions import MONEY
from marketlens.session import work_dir
from marketlens.sources.tables import Marketplace

KEYS = {
    "category": lambda: F.col("category"), "status": lambda: F.col("status"), "worker_username": lambda: F.col("worker_username"),
    "client_username": lambda: F.col("client_username"), "month": lambda: month_of("created_at"),
    "dow_index": lambda: weekday_index("created_at"), "hour": lambda: F.hour("created_at"),
}

# Orders, their exact fees, and the orders with both times with the microseconds between these.
MEASURES = {
    "_n": lambda: F.lit(1).cast("bigint"), "_rev": lambda: F.col("commission").cast(MONEY),
    "_timed": lambda: _micros().isNotNull().cast("bigint"), "_us": lambda: _micros().cast("decimal(38,0)"),
}

CUBES = [("category", "status", "month"), ("category", "status", "dow_index", "hour"), ("worker_username", "status"),
         ("client_username", "status")]


def _micros() -> F.Column:
    return F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("completed_at"))


def order_cells(ds: Marketplace, *keys: str, measures: tuple[str, ...] = ("_n",)) -> DataFrame:
    """Rows with the raw ``keys`` and ``measures`` that add up to those of all orders; keys may repeat."""
    ds.require("orders")
    for cube in CUBES if ds.cells is not None else []:
        if set(keys) <= set(cube):
            return ds.cells.where(F.col("_cube") == CUBES.index(cube)).select(*keys, *measures)
    return ds.orders.select(*[KEYS[k]().alias(k) for k in keys], *[MEASURES[m]().alias(m) for m in measures])


def with_order_cells(ds: Marketplace) -> Marketplace:
    """The dataset with the counts of its orders for all ``CUBES``, from one pass over them."""
    ds.require("orders")
    rows = ds.orders.select(*[build().alias(name) for name, build in (KEYS | MEASURES).items()])
    names = list(KEYS)
    # Spark numbers a grouping set by the keys it leaves out, the last key being the lowest bit.
    numbers = {sum(1 << (len(names) - 1 - names.index(k)) for k in names if k not in cube): i for i, cube in enumerate(CUBES)}
    number = F.create_map(*[F.lit(x) for pair in numbers.items() for x in pair])
    cells = (rows.groupingSets([[F.col(k) for k in cube] for cube in CUBES], *[F.col(k) for k in names])
             .agg(F.grouping_id().cast("int").alias("_set"), *[F.sum(m).alias(m) for m in MEASURES])
             .withColumn("_cube", F.element_at(number, F.col("_set"))).drop("_set"))
    path = f"{work_dir(rows.sparkSession)}/order-cells/{uuid.uuid4().hex}"
    cells.write.partitionBy("_cube").parquet(path)
    return ds.replace(cells=rows.sparkSession.read.schema(cells.schema).parquet(path))
