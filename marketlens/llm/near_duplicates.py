"""Near-duplicate documents by MinHash and a forest of sorted signature orders.

Each text becomes its set of distinct four-word shingles and a MinHash
signature.  Every tree of the forest sorts all signatures by its own slice of
hash functions.  Texts that agree on the first hashes of a slice form a region
of that order; a crowded region is walked in windows of its deeper order, so
the depth at which neighbours are compared adapts to how crowded the region is.
Inside a region, signatures are compared and the strongest links that hold the
region together, plus each text's closest partners, become candidates.  A
candidate counts only when the full shingle sets confirm it.  Where texts of a
crowded region are still in different groups after that, their full sets are
compared with each other.

Equal shingle sets collapse to one row before any comparison, so a large group
of copies costs one row in every later step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.components import connected_components
from marketlens.llm.arrays import (
    BASE,
    WordHasher,
    binary_column,
    distinct,
    mix,
    rows_of,
    shingles,
    text_blocks,
)
from marketlens.llm.columns import free_name
from marketlens.session import ensure_checkpoint_dir

SHINGLE_WORDS = 4
SIMILAR_PERCENT = 80
#: A pair at the similarity bound shares a region of at least one tree with probability 1 - (1 - 0.8^3)^16 > 0.99998.
TREES = 16
REGION_HASHES = 3
TREE_HASHES = 6
#: Signature agreement below which a pair is not worth confirming: four standard deviations under the bound.
CANDIDATE_SHARE = 0.64
#: Rows of one region that are compared with each other; larger regions are walked in overlapping windows.
WINDOW = 2048
#: Up to this many rows, every pair of a region is put forward at once.
ALL_PAIRS = 6
#: Shingles that a task holds at once when it compares the full sets of a region.
SHINGLES_HELD = 1 << 24


def _sketcher():
    schema = pa.schema([("id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.binary()),
                        ("regions", pa.list_(pa.int64())), ("signature", pa.binary())])
    n_hashes = TREES * TREE_HASHES
    rng = np.random.default_rng(20240607)
    factors = rng.integers(0, 1 << 63, n_hashes, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = rng.integers(0, 1 << 63, n_hashes, dtype=np.uint64)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column(1)):
                names, _, _, words = hasher(data, offsets)
                values, bounds = distinct(*shingles(names, words, SHINGLE_WORDS))
                sizes = np.diff(bounds)
                full = np.flatnonzero(sizes)
                rows = end - first
                minima = np.zeros((rows, n_hashes), np.uint32)
                keys = np.zeros((rows, 2), np.uint64)
                if len(full):
                    at = bounds[full]
                    for k in range(n_hashes):
                        hashed = ((values * factors[k] + shifts[k]) >> np.uint64(32)).astype(np.uint32)
                        minima[full, k] = np.minimum.reduceat(hashed, at)
                    keys[full, 0] = np.add.reduceat(values, at)
                    keys[full, 1] = np.add.reduceat(mix(values + np.uint64(BASE)), at)
                regions = np.zeros((rows, TREES), np.uint64)
                trees = minima.reshape(rows, TREES, TREE_HASHES)
                for k in range(REGION_HASHES):
                    regions = mix(regions * np.uint64(BASE) + trees[:, :, k] + np.arange(1, TREES + 1, dtype=np.uint64))
                lists = pa.ListArray.from_arrays(np.arange(rows + 1, dtype=np.int32) * TREES,
                                                 pa.array(regions.reshape(-1).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, rows), pa.array(sizes), binary_column(keys), lists,
                     binary_column(minima.astype(np.uint8))], schema=schema)

    return sketch


SKETCH_SCHEMA = "id long, n_shingles long, set_key binary, regions array<long>, signature binary"


def _region_links(signatures: np.ndarray) -> Iterator[tuple[int, int]]:
    """Candidate pairs of one region: its strongest spanning links and each row's two closest partners."""
    n, width = signatures.shape
    need = CANDIDATE_SHARE * width
    if n <= ALL_PAIRS:
        agree = (signatures[:, None, :] == signatures[None, :, :]).sum(2)
        yield from zip(*np.nonzero(np.triu(agree >= need, 1)), strict=True)
        return
    joined = np.zeros(n, bool)
    best = np.full(n, -1, np.int32)
    source = np.zeros(n, np.int64)
    current = 0
    for _ in range(n):
        joined[current] = True
        agree = (signatures == signatures[current]).sum(1, dtype=np.int32)
        agree[current] = -1
        for partner in np.argpartition(agree, -2)[-2:]:
            if agree[partner] >= need:
                yield current, int(partner)
        closer = (agree > best) & ~joined
        best[closer] = agree[closer]
        source[closer] = current
        open_best = np.where(joined, -2, best)
        following = int(open_best.argmax())
        if open_best[following] >= need:
            yield int(source[following]), following
        current = following


WALK_SCHEMA = "a long, b long, region long"


def _region_walker():
    """Candidate pairs ``(a, b)`` of rows ``(region, id, signature)`` sorted by region.

    Members ``a`` of crowded regions, where not every pair is put forward, are
    named with their ``region`` and no ``b``.
    """
    width = TREES * TREE_HASHES

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        regions, ids = np.zeros(0, np.int64), np.zeros(0, np.int64)
        signatures = np.zeros((0, width), np.uint8)

        def links(cuts: np.ndarray) -> pa.RecordBatch:
            found_a, found_b, crowded = [], [], [np.zeros(0, np.int64)]
            sizes = np.diff(cuts)
            pairs = cuts[:-1][sizes == 2]
            agree = (signatures[pairs] == signatures[pairs + 1]).sum(1)
            pairs = pairs[agree >= CANDIDATE_SHARE * width]
            found_a.extend(ids[pairs].tolist())
            found_b.extend(ids[pairs + 1].tolist())
            for start, size in zip(cuts[:-1][sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
                for i, j in _region_links(signatures[start:start + size]):
                    found_a.append(int(ids[start + i]))
                    found_b.append(int(ids[start + j]))
                if size > ALL_PAIRS:
                    crowded.append(np.arange(start, start + size))
            more = np.concatenate(crowded)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([np.array(found_a, np.int64), ids[more]])),
                 pa.array(found_b + [None] * len(more), pa.int64()),
                 pa.array([None] * len(found_a) + regions[more].tolist(), pa.int64())], names=["a", "b", "region"])

        for batch in batches:
            regions = np.concatenate([regions, batch.column(0).to_numpy(zero_copy_only=False)])
            ids = np.concatenate([ids, batch.column(1).to_numpy(zero_copy_only=False)])
            signatures = np.concatenate([signatures, rows_of(batch.column(2), width)])
            cuts = np.concatenate([[0], np.flatnonzero(regions[1:] != regions[:-1]) + 1])
            yield links(cuts)
            keep = cuts[-1]
            while len(ids) - keep > WINDOW:
                yield links(np.array([keep, keep + WINDOW]))
                keep += WINDOW - WINDOW // 8
            regions, ids, signatures = regions[keep:], ids[keep:], signatures[keep:]
        if len(ids) > 1:
            yield links(np.array([0, len(ids)]))

    return walk


def _pairs(walked: DataFrame) -> DataFrame:
    return walked.where("b is not null").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def walk_forest(sketches: DataFrame) -> DataFrame:
    """First candidates, and the members of crowded regions, from every tree's sorted order."""
    deeper = f"substring(signature, tree * {TREE_HASHES} + {REGION_HASHES + 1}, {TREE_HASHES - REGION_HASHES})"
    orders = (sketches.select("id", "signature", F.posexplode("regions").alias("tree", "region"))
              .select("region", "id", "signature", F.expr(deeper).alias("deeper")))
    parts = int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (orders.repartitionByRange(parts, "region", "deeper", "id")
               .sortWithinPartitions("region", "deeper", "id").drop("deeper"))
    return ordered.mapInArrow(_region_walker(), WALK_SCHEMA)


def _set_maker():
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column(2)):
                names, _, _, words = hasher(data, offsets)
                values, bounds = distinct(*shingles(names, words, SHINGLE_WORDS))
                sets = pa.array([values[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), batch.column(1).slice(first, end - first), sets],
                    names=["a", "b", "shingles"])

    return make


def _confirmer():
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            found_a, found_b = [], []
            for a, b, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
                values = np.frombuffer(packed.as_buffer(), np.uint64)
                if last is None or last[:2] != (a, b):
                    last = (a, b, values)
                    continue
                shared = len(np.intersect1d(last[2], values, assume_unique=True))
                if 100 * shared >= SIMILAR_PERCENT * (len(last[2]) + len(values) - shared):
                    found_a.append(a)
                    found_b.append(b)
                last = None
            yield pa.RecordBatch.from_arrays([pa.array(found_a, pa.int64()), pa.array(found_b, pa.int64())],
                                             names=["a", "b"])

    return confirm


def confirmed_pairs(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets reach the similarity bound; ``docs`` has ``id`` and ``text``."""
    ends = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("id"))
    texts = docs.join(ends, "id").select("a", "b", "text")
    sets = texts.mapInArrow(_set_maker(), "a long, b long, shingles binary")
    return (sets.repartition("a", "b").sortWithinPartitions("a", "b")
            .mapInArrow(_confirmer(), "a long, b long"))


def _links_between(sets: list[np.ndarray], groups: np.ndarray) -> Iterator[tuple[int, int]]:
    """All similar pairs of different groups, from the rows that each shingle occurs in."""
    sizes = np.array([len(x) for x in sets])
    places = np.unique(np.concatenate(sets), return_inverse=True)[1]
    counts = np.bincount(places)
    holders = np.repeat(np.arange(len(sets)), sizes)[np.argsort(places, kind="stable")]
    first, own = np.cumsum(counts) - counts, np.cumsum(sizes) - sizes
    names, members = np.unique(groups, return_counts=True)
    for k in np.flatnonzero(groups != names[members.argmax()]):
        at = places[own[k]:own[k] + sizes[k]]
        shared = np.zeros(len(sets), np.int64)
        for place in at[counts[at] > 1]:
            shared[holders[first[place]:first[place] + counts[place]]] += 1
        near = 100 * shared >= SIMILAR_PERCENT * (sizes + sizes[k] - shared)
        for j in np.flatnonzero(near & (groups != groups[k])):
            yield int(k), int(j)


def _settler():
    """Similar pairs of rows ``(region, id, component, shingles)`` that share a region but not a component."""
    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, shingles_held = [], 0

        def links() -> pa.RecordBatch:
            ids, groups = [r[1] for r in held], np.array([r[2] for r in held])
            found = list(_links_between([r[3] for r in held], groups)) if len(held) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([ids[i] for i, _ in found], pa.int64()),
                                               pa.array([ids[j] for _, j in found], pa.int64())], names=["a", "b"])

        for batch in batches:
            columns = [batch.column(k).to_pylist() for k in range(4)]
            for region, row, group, packed in zip(*columns, strict=True):
                full = len(held) >= WINDOW or shingles_held > SHINGLES_HELD
                if held and (held[0][0] != region or full):
                    yield links()
                    held = held[-(len(held) // 8):] if held[0][0] == region and len(held) >= 8 else []
                    shingles_held = sum(len(r[3]) for r in held)
                held.append((region, row, group, np.frombuffer(packed, np.uint64)))
                shingles_held += len(held[-1][3])
        yield links()

    return settle


def remaining_links(docs: DataFrame, walked: DataFrame, groups: DataFrame) -> DataFrame:
    """Links between different groups ``(node, component)`` whose members still share a crowded region.

    Each member's shingles travel to the region once, and one task compares all of them.
    """
    members = (walked.where("b is null").select("region", F.col("a").alias("id")).distinct()
               .join(groups.withColumnRenamed("node", "id"), "id", "left")
               .withColumn("component", F.coalesce("component", "id")))
    split = members.groupBy("region").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    members = members.join(split.select("region"), "region", "left_semi").checkpoint()
    texts = docs.join(members.select("id").distinct(), "id").select("id", F.col("id").alias("b"), "text")
    sets = texts.mapInArrow(_set_maker(), "id long, b long, shingles binary").select("id", "shingles")
    return (members.join(sets, "id").select("region", "id", "component", "shingles")
            .repartition("region").sortWithinPartitions("region", F.xxhash64("region", "id"))
            .mapInArrow(_settler(), "a long, b long"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``(id, n_shingles, component_id, kept)``.

    Words are runs of non-space bytes with A-Z lower-cased.  Two documents are
    linked when their sets of four-word shingles overlap in at least 80% of
    their union; ``component_id`` is the smallest id reachable over links and
    ``kept`` marks the document that carries it.  A text of fewer than four
    words counts as one shingle; a null, empty or blank text has none, links
    with nothing and is kept.  Rows without an id are returned unlinked with a
    null component, and kept.  Rows that repeat an id are returned as often as
    they occur.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketches = source.mapInArrow(_sketcher(), SKETCH_SCHEMA).checkpoint()
    worded = sketches.where("n_shingles > 0 and id is not null")
    classes = worded.groupBy("set_key").agg(F.min("id").alias("first_id"))
    firsts = (worded.join(classes.select(F.col("first_id").alias("id")), "id", "left_semi")
              .dropDuplicates(["id"]).select("id", "regions", "signature")).checkpoint()
    walked = walk_forest(firsts).checkpoint()
    links = confirmed_pairs(source, _pairs(walked).checkpoint())
    groups = connected_components(links)
    more = remaining_links(source, walked, groups)
    groups = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))
    named = (classes.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
             .select("set_key", F.coalesce("component", "first_id").alias("component")))
    return (sketches.join(named, "set_key", "left")
            .select("id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document left of each group of near duplicates, all columns kept."""
    extra_id = free_name(docs, "extra_id")
    extra = near_duplicate_groups(docs, id_col, text_col).where("not kept").select(F.col("id").alias(extra_id)).distinct()
    return docs.join(extra, F.col(id_col) == F.col(extra_id), "left_anti")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group the near-identical documents of the corpus and mark the one to keep from each group."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return near_duplicate_groups(docs).withColumnRenamed("id", "doc_id")
