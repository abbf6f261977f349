"""Near-duplicate embeddings by lattice hashing.

Each table projects the unit vectors to eight dimensions at random and decodes
them to the E8 lattice.  A vector joins the cell of its lattice point and those
of the neighbouring points closest to it, and the members of a cell are compared
by cosine.  Links found this way give the connected groups.  Every link lies
inside one group, so links are then counted group by group with exact cosines,
which also counts pairs that never shared a cell.

Equal vectors collapse to one row with a weight first.  Crowded cells are walked
in overlapping windows along another projection.  What the windows leave apart in
such a cell is then compared with all of the cell.  Crowded cells and large groups
are compared block against block, so no task holds a whole one and no list of
pairs exists.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from marketlens.functions.components import connected_components
from marketlens.llm.arrays import BASE, mix
from marketlens.session import ensure_checkpoint_dir

SIMILAR = 0.95
#: Of pairs exactly at the bound, at least three in four share a cell of any one table.
TABLES = 8
NEIGHBOURS = 4
SCALE = 0.7
WINDOW = 1024
BLOCK_ROWS = 512


def lattice_points(x: np.ndarray) -> np.ndarray:
    """The nearest E8 lattice point of each row: integer or half-integer coordinates with an even sum."""
    def even(y: np.ndarray) -> np.ndarray:
        near = np.rint(y)
        odd = np.flatnonzero(near.sum(1).astype(np.int64) & 1)
        worst = np.abs(y - near).argmax(1)[odd]
        near[odd, worst] += np.where(y[odd, worst] >= near[odd, worst], 1, -1)
        return near

    whole, half = even(x), even(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1)
    return np.where(closer[:, None], whole, half)


def lattice_neighbours() -> np.ndarray:
    """The 240 shortest lattice vectors."""
    pairs = [(i, a, j, b) for i, j in itertools.combinations(range(8), 2) for a in (1, -1) for b in (1, -1)]
    whole = np.zeros((len(pairs), 8))
    for row, (i, a, j, b) in zip(whole, pairs, strict=True):
        row[i], row[j] = a, b
    half = np.array([s for s in itertools.product((0.5, -0.5), repeat=8) if sum(x < 0 for x in s) % 2 == 0])
    return np.concatenate([whole, half])


def _unit(packed: list[bytes], kind: type) -> np.ndarray:
    rows = np.stack([np.frombuffer(p, kind) for p in packed]).astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _packer(kind: type):
    """Vectors as bytes; one that cannot be compared becomes null."""
    def pack(column: pa.Array) -> pa.Array:
        out = []
        for value in column:
            values = value.values if value.is_valid else None
            if values is None or not len(values) or values.null_count:
                out.append(None)
                continue
            row = values.to_numpy(zero_copy_only=False).astype(kind)
            out.append(row.tobytes() if np.isfinite(row).all() and row.any() else None)
        return pa.array(out, pa.binary())

    return pack


def _cell_maker(kind: type):
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = lattice_neighbours()
        projections: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = np.array([len(v.as_buffer()) for v in batch.column(1)], np.int64)
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                part = batch.take(pa.array(at))
                rows = _unit(part.column(1).to_pylist(), kind)
                width = rows.shape[1]
                if width not in projections:
                    projections[width] = np.random.default_rng(width).standard_normal((TABLES, width, 9)) * SCALE
                for table in range(TABLES):
                    projected = rows @ projections[width][table]
                    home = lattice_points(projected[:, :8])
                    gain = (projected[:, :8] - home) @ steps.T
                    near = np.argpartition(-gain, NEIGHBOURS, axis=1)[:, :NEIGHBOURS]
                    points = np.concatenate([home[:, None], home[:, None] + steps[near]], axis=1)
                    codes = np.full(points.shape[:2], table * 1_000_003 + width, np.uint64)
                    for k in range(8):
                        codes = mix(codes * np.uint64(BASE) + (points[:, :, k] * 2).astype(np.int64).view(np.uint64))
                    members = pa.array(np.repeat(np.arange(len(at)), NEIGHBOURS + 1))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(codes.reshape(-1).view(np.int64)), pa.array(np.repeat(projected[:, 8], NEIGHBOURS + 1)),
                         part.column(0).take(members), part.column(1).take(members)],
                        names=["cell", "along", "id", "vector"])

    return make


def _local_roots(near: np.ndarray) -> np.ndarray:
    """The smallest row connected to each row of a symmetric link matrix."""
    root = np.arange(len(near))
    while True:
        lower = np.where(near, root[None, :], len(near)).min(1)
        lower = np.minimum(lower, root)
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def _cell_walker(kind: type):
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, ids, held = np.zeros(0, np.int64), np.zeros(0, np.int64), []

        def links(cuts: np.ndarray) -> pa.RecordBatch:
            found_a, found_b = [], []
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                if b - a < 2:
                    continue
                rows = _unit(held[a:b], kind)
                near = rows @ rows.T >= SIMILAR
                if near.sum() > b - a:
                    root = _local_roots(near)
                    tied = np.flatnonzero(root != np.arange(b - a))
                    found_a += ids[a + tied].tolist()
                    found_b += ids[a + root[tied]].tolist()
            return pa.RecordBatch.from_arrays([pa.array(found_a, pa.int64()), pa.array(found_b, pa.int64())],
                                              names=["a", "b"])

        for batch in batches:
            cells = np.concatenate([cells, batch.column(0).to_numpy(zero_copy_only=False)])
            ids = np.concatenate([ids, batch.column(1).to_numpy(zero_copy_only=False)])
            held += batch.column(2).to_pylist()
            cuts = np.concatenate([[0], np.flatnonzero(cells[1:] != cells[:-1]) + 1])
            yield links(cuts)
            keep = int(cuts[-1])
            while len(ids) - keep > WINDOW:
                yield links(np.array([keep, keep + WINDOW]))
                keep += WINDOW // 2
            cells, ids, held = cells[keep:], ids[keep:], held[keep:]
        yield links(np.array([0, len(ids)]))

    return walk


def _block_linker(kind: type):
    """Links between the ``asks`` rows and the other rows of each group of rows that share a key."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def one(rows: list[dict]) -> pa.RecordBatch:
            asks, ids = np.array([r["asks"] for r in rows]), np.array([r["id"] for r in rows])
            vectors = _unit([r["vector"] for r in rows], kind)
            near = vectors[asks] @ vectors[~asks].T >= SIMILAR
            group = np.array([r["component"] for r in rows])
            near &= group[asks][:, None] != group[~asks][None, :]
            # One link joins an asking row to each group that it meets.
            a, b = np.nonzero(near)
            _, first = np.unique(np.stack([a, group[~asks][b]]), axis=1, return_index=True)
            return pa.RecordBatch.from_arrays([pa.array(ids[asks][a[first]], pa.int64()), pa.array(ids[~asks][b[first]], pa.int64())],
                                              names=["a", "b"])

        key, held = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if key != (row["cell"], row["block"], row["part"]) and held:
                    yield one(held)
                    held = []
                key = (row["cell"], row["block"], row["part"])
                held.append(row)
        if held:
            yield one(held)

    return link


def _crowded_links(cells: DataFrame, groups: DataFrame, kind: type, parts: int) -> DataFrame:
    """The links in cells of more than ``WINDOW`` rows that join different groups, from all pairs that can hold one.

    The rows of a cell's largest group are linked already, so only the others ask, and they ask all rows of the cell.
    """
    crowded = cells.groupBy("cell").count().where(F.col("count") > WINDOW).select("cell")
    members = (cells.join(crowded, "cell").join(groups.withColumnRenamed("node", "id"), "id", "left")
               .select("cell", "id", "vector", F.coalesce("component", "id").alias("component")).checkpoint())
    sizes = members.groupBy("cell", "component").agg(F.count("*").alias("n"))
    largest = (sizes.groupBy("cell").agg(F.max(F.struct("n", "component")).alias("top"), F.sum("n").alias("n"))
               .where("n > top.n").select("cell", F.col("top.component").alias("largest"), F.ceil(F.col("n") / BLOCK_ROWS).alias("blocks"),
                                          F.ceil((F.col("n") - F.col("top.n")) / BLOCK_ROWS).alias("askers")))
    rows = members.join(largest, "cell")
    block, part = (F.pmod(F.xxhash64("id", F.lit(k)), F.col(n)) for k, n in enumerate(("blocks", "askers")))
    columns = ["cell", "block", "part", "asks", "id", "component", "vector"]
    asked = rows.withColumn("block", block).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("askers") - 1))).withColumn("asks", F.lit(False))
    asking = (rows.where("component <> largest").withColumn("part", part)
              .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn("asks", F.lit(True)))
    return (asked.select(columns).union(asking.select(columns)).repartition(parts, "cell", "block", "part")
            .sortWithinPartitions("cell", "block", "part").mapInArrow(_block_linker(kind), "a long, b long").distinct())


def _link_counter(kind: type):
    """Weighted links between the two blocks of each group of rows that share a key."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def one(rows: list[dict]) -> pa.RecordBatch:
            vectors = _unit([r["vector"] for r in rows], kind)
            ids, weight = np.array([r["id"] for r in rows]), np.array([r["weight"] for r in rows], np.float64)
            left, right = (np.array([r["block"] == rows[0][side] for r in rows]) for side in ("low", "high"))
            near = (vectors[left] @ vectors[right].T >= SIMILAR) & (ids[left][:, None] != ids[right][None, :])
            out, counts = [ids[left]], [near @ weight[right]]
            if rows[0]["low"] != rows[0]["high"]:
                out.append(ids[right])
                counts.append(weight[left] @ near)
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(out)), pa.array(np.concatenate(counts).astype(np.int64))],
                                              names=["id", "links"])

        key, held = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if key != (row["component"], row["low"], row["high"]) and held:
                    yield one(held)
                    held = []
                key = (row["component"], row["low"], row["high"])
                held.append(row)
        if held:
            yield one(held)

    return count


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector: ``(id, n_links, component_id, kept)``.

    Two vectors are linked when their cosine, in double precision, is at least
    0.95.  ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest id reachable over links and ``kept`` marks
    the vector that carries it.  Vectors that are null, empty, all zero, or hold
    a null or non-finite component link with nothing, and neither do vectors of
    different lengths or rows without an id.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    kind = np.float32 if isinstance(vectors.schema[vector_col].dataType.elementType, FloatType) else np.float64
    pack = F.arrow_udf(_packer(kind), "binary")
    source = vectors.select(F.col(id_col).cast("long").alias("id"), pack(F.col(vector_col)).alias("vector")).checkpoint()
    classes = (source.where("vector is not null and id is not null").groupBy("vector")
               .agg(F.min("id").alias("first_id"), F.count("*").alias("weight")).checkpoint())
    firsts = classes.select(F.col("first_id").alias("id"), "vector")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cells = firsts.mapInArrow(_cell_maker(kind), "cell long, along double, id long, vector binary")
    ordered = (cells.repartitionByRange(parts, "cell", "along", "id")
               .sortWithinPartitions("cell", "along", "id").select("cell", "id", "vector"))
    links = ordered.mapInArrow(_cell_walker(kind), "a long, b long").distinct().checkpoint()
    groups = connected_components(links)
    rest = _crowded_links(cells, groups, kind, parts).checkpoint()
    if not rest.isEmpty():
        groups = connected_components(links.union(rest))
    groups = groups.withColumnRenamed("node", "first_id")
    grouped = classes.join(groups, "first_id").checkpoint()
    blocks = grouped.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    own = F.pmod(F.xxhash64("first_id"), F.col("blocks"))
    spread = (grouped.join(blocks, "component").withColumn("block", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                      "block", F.col("first_id").alias("id"), "weight", "vector"))
    counted = (spread.repartition(parts, "component", "low", "high").sortWithinPartitions("component", "low", "high")
               .mapInArrow(_link_counter(kind), "id long, links long")
               .groupBy(F.col("id").alias("first_id")).agg(F.sum("links").alias("links")))
    named = (classes.join(groups, "first_id", "left").join(counted, "first_id", "left")
             .select("vector", F.coalesce("component", "first_id").alias("component"),
                     (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("links")))
    linked = F.col("id").isNotNull() & F.col("vector").isNotNull()
    return (source.join(named, "vector", "left")
            .select("id", F.when(linked, F.col("links")).otherwise(0).alias("n_links"),
                    F.when(linked, F.col("component")).otherwise(F.col("id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True))))


def embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group near-identical embeddings and count each one's direct links."""
    return near_duplicate_vectors(spark.read.parquet(f"{root}/embeddings.parquet")).withColumnRenamed("id", "vec_id")
