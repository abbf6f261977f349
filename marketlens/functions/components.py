"""Connected components of a link table by alternating star contractions.

Every round replaces links by links to the smallest neighbour, first for the
larger and then for the smaller neighbours of each node, until nothing moves.
Only minima per node are aggregated, so a node with very many links is
combined before the shuffle and no neighbour list is ever built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import ensure_checkpoint_dir


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour (or the node itself)."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them; ``a > b`` holds in every link."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (columns ``a``, ``b``).

    A component is named by its smallest node.  Links with a null end and
    links from a node to itself are ignored; nodes without links are absent.
    """
    ensure_checkpoint_dir(links.sparkSession)
    current = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
               .distinct().checkpoint())
    before = None
    while True:
        current = _smaller_to_smallest(_larger_to_smallest(current)).checkpoint()
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return (current.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .union(current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
        before = state
