"""Exact clustering of embeddings around centroids, in whole numbers.

Vectors become whole numbers first, so that sums and ties are exact and a
result depends neither on the partitions nor on the order of rows.  Every round
assigns each vector to its nearest centroid and moves the centroids to the
means of their vectors.

The nearest centroid is found with sorted lists.  For every dimension the
centroids are listed in the order of their value.  From a vector's own value
each list is walked outwards, one centroid a step, and the exact distance of
every centroid met for the first time is computed.  A centroid that no list has
shown yet is at least as far away in every dimension as the next one on that
list, so the search ends once the sum of these squared gaps exceeds the best
distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.arrays import binary_column, rows_of
from marketlens.session import ensure_checkpoint_dir

DIMENSIONS = 64
CLUSTERS = 8
ROUNDS = 10
SCALE = 1024              # whole steps per unit of a component
LARGEST = 1 << 17         # components beyond this would overflow the squared distances of 64-bit integers
CHUNK = 1 << 21           # vector components compared at a time


# Nearest centroids ----------------------------------------------------------------------

class SortedCentroids:
    """Centroids (one per row), listed by value for every dimension."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.order = np.argsort(centroids, axis=0, kind="stable")
        self.values = np.take_along_axis(centroids, self.order, axis=0)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the nearest centroid (the smallest on ties) and the squared distance to it."""
        size = max(1, CHUNK // (vectors.shape[1] + len(self.centroids)))
        parts = [self._walk(vectors[k:k + size].astype(np.int64)) for k in range(0, len(vectors), size)]
        return (np.concatenate([np.zeros(0, np.int64), *[p[0] for p in parts]]),
                np.concatenate([np.zeros(0, np.int64), *[p[1] for p in parts]]))

    def _walk(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n, k = len(vectors), len(self.centroids)
        far = np.iinfo(np.int64).max
        label, best = np.zeros(n, np.int64), np.full(n, far)
        rows, dims = np.arange(n), np.arange(vectors.shape[1])
        above = np.stack([np.searchsorted(self.values[:, d], vectors[:, d]) for d in dims], axis=1)
        below = above - 1
        seen = np.zeros((n, k), bool)
        while len(rows):
            own = vectors[rows]
            down = np.where(below >= 0, own - self.values[np.maximum(below, 0), dims], far)
            up = np.where(above < k, self.values[np.minimum(above, k - 1), dims] - own, far)
            gap = np.minimum(down, up)
            open_rows = ~seen.all(axis=1)
            open_rows[open_rows] = (gap[open_rows] ** 2).sum(axis=1) <= best[rows[open_rows]]
            rows, seen, below, above = rows[open_rows], seen[open_rows], below[open_rows], above[open_rows]
            downwards = (down <= up)[open_rows]
            met = np.zeros_like(seen)
            shown = self.order[np.where(downwards, below, above), dims]
            met[np.arange(len(rows))[:, None], shown] = True
            met &= ~seen
            seen |= met
            below, above = below - downwards, above + ~downwards
            distance = np.full(met.shape, far)
            for c in np.flatnonzero(met.any(axis=0)):
                who = np.flatnonzero(met[:, c])
                distance[who, c] = ((vectors[rows[who]] - self.centroids[c]) ** 2).sum(axis=1)
            nearest = distance.argmin(axis=1)
            least = distance[np.arange(len(rows)), nearest]
            better = (least < best[rows]) | ((least == best[rows]) & (nearest < label[rows]))
            label[rows[better]], best[rows[better]] = nearest[better], least[better]
        return label, best


# Tasks ----------------------------------------------------------------------------------

def _whole_numbers(dimensions: int, scale: int):
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = pc.fill_null(pc.equal(pc.list_value_length(batch.column(1)), dimensions), False)
            kept = batch.filter(fits)
            values = pc.list_flatten(kept.column(1)).cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, dimensions)
            good = (np.abs(values) <= LARGEST).all(axis=1)      # also false for missing and non-finite components
            cells = np.floor(values[good] * scale).astype(np.int32)
            yield pa.RecordBatch.from_arrays([kept.column(0).filter(pa.array(good)), binary_column(cells)], names=["id", "cells"])

    return convert


def _sums(centroids: np.ndarray):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = SortedCentroids(centroids)
        counts, totals = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            cells = rows_of(batch.column(0), 4 * centroids.shape[1], np.int32)
            label, _ = lists.nearest(cells)
            counts += np.bincount(label, minlength=len(centroids))
            for c in np.unique(label):
                totals[c] += cells[label == c].sum(axis=0, dtype=np.int64)
        used = np.flatnonzero(counts)
        dims = centroids.shape[1]
        yield pa.RecordBatch.from_pydict({
            "cluster": pa.array(np.repeat(used, dims).astype(np.int32)), "dim": pa.array(np.tile(np.arange(dims, dtype=np.int32), len(used))),
            "n": pa.array(np.repeat(counts[used], dims)), "total": pa.array(totals[used].ravel())})

    return add


def _assigner(centroids: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = SortedCentroids(centroids)
        for batch in batches:
            label, distance = lists.nearest(rows_of(batch.column(1), 4 * centroids.shape[1], np.int32))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(label.astype(np.int32)), pa.array(distance)],
                                             names=["id", "cluster", "distance"])

    return assign


# Whole tables -----------------------------------------------------------------------------

def cluster_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", clusters: int = CLUSTERS,
                    rounds: int = ROUNDS, dimensions: int = DIMENSIONS, scale: int = SCALE, seed: int = 3) -> tuple[DataFrame, list[list[int]]]:
    """Assign vectors to ``clusters`` centroids; returns ``(id, cluster, distance)`` rows and the centroids.

    A component ``x`` counts as the whole number ``floor(scale * x)``, and
    distances are squared Euclidean ones between such vectors.  Only vectors
    with exactly ``dimensions`` components take part, all of them finite and
    none beyond ``LARGEST`` either way, since their distances would not fit a
    64-bit integer.  The first centroids are the vectors whose ids have the
    smallest hashes for ``seed``; rows with one id are told apart by their
    components.  With fewer vectors than ``clusters`` there is one centroid per
    vector, and without any there is no row and no centroid.  A centroid
    without vectors stays where it is.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    cells = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
             .mapInArrow(_whole_numbers(dimensions, scale), "id long, cells binary").checkpoint())
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = cells.orderBy(name, "cells").limit(clusters).collect()
    centroids = np.array([np.frombuffer(r["cells"], np.int32) for r in first], np.int64).reshape(-1, dimensions)
    for _ in range(rounds if first else 0):
        sums = (cells.select("cells").mapInArrow(_sums(centroids), "cluster int, dim int, n long, total long")
                .groupBy("cluster", "dim").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")))
        moved = centroids.copy()
        for r in sums.collect():       # one row per centroid and dimension
            moved[r["cluster"], r["dim"]] = int(r["total"]) // r["n"]
        if (moved == centroids).all():
            break
        centroids = moved
    if not first:
        return cells.selectExpr("id", "0 AS cluster", "0L AS distance"), []
    return cells.mapInArrow(_assigner(centroids), "id long, cluster int, distance long"), centroids.tolist()


def centroid_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every embedding, its distance from the centre, and how tight its cluster and the whole are."""
    rows, centroids = cluster_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    tightness = rows.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()
    total = sum(int(r["inertia"]) for r in tightness)
    about = [(r["cluster"], int(r["inertia"]), total, hashlib.sha256(",".join(map(str, centroids[r["cluster"]])).encode()).hexdigest())
             for r in tightness]
    clusters = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (rows.join(F.broadcast(clusters), "cluster")      # one row per centroid
            .select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
