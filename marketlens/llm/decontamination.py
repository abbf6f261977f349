"""Benchmark decontamination by latent semantic retrieval.

Documents are cut into overlapping passages.  Passages and benchmark items are
TF-IDF vectors over the benchmark's words, with frequencies counted over the
whole corpus.  A randomised singular value decomposition, whose products Spark
sums over the benchmark's rows, gives the latent spaces; every passage of every
document is compared with every item in them.  A space holds no more items than
it has dimensions, so none of them loses its direction to the others.  A passage near an item is then
read: the longest common subsequence of their words must cover most of the
item, and the item's most telling words, which hold its answer, must be there.

Items are worked through in blocks of ``ITEMS_PER_PASS``, so what travels to
the tasks is bounded however large the benchmark is.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.arrays import WordHasher, text_blocks
from marketlens.llm.columns import free_name

ITEMS_PER_PASS = 2000
#: Items that share a latent space, and so the most dimensions it needs to hold each of them whole.
RANK = 256
#: Words per cell; a passage is two neighbouring cells.
CELL = 20
NEAR = 0.3
COMMON_SHARE = 0.6
ANSWER_WORDS = 6
ANSWER_SHARE = 0.5
#: A word in more than one cell of eight, and in at least a hundred, says nothing about the topic.
COMMON_CELLS = (1 / 8, 100)
#: Items with a smaller share of words that do say something are compared by plain word counts.
TOPICAL_SHARE = 0.25
TABLE_BITS = 20
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())


def _cells(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each cell's words begin, and the text of each cell."""
    counts = np.diff(words)
    cells = -(-counts // CELL)
    text = np.repeat(np.arange(len(counts)), cells)
    inner = np.arange(len(text)) - np.repeat(np.cumsum(cells) - cells, cells)
    return words[text] + inner * CELL, text


class Vocabulary:
    """The benchmark's words, found by hash through a table of fixed size."""

    def __init__(self, names: np.ndarray):
        self.names = np.unique(names)
        self.table = np.full(1 << TABLE_BITS, -1, np.int32)
        slots = self.names >> np.uint64(64 - TABLE_BITS)
        self.table[slots] = np.arange(len(self.names), dtype=np.int32)
        self.crowded = len(np.unique(slots)) < len(self.names)

    def places(self, names: np.ndarray) -> np.ndarray:
        """The place of each word in the vocabulary, or -1."""
        if self.crowded:
            found = np.minimum(np.searchsorted(self.names, names), len(self.names) - 1).astype(np.int32)
        else:
            found = self.table[names >> np.uint64(64 - TABLE_BITS)]
        return np.where(self.names[found] == names, found, -1)


def _counter(vocabulary: Vocabulary):
    """Cells that hold each word of the vocabulary, and (as word -1) all cells."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, size = WordHasher(SEPARATORS), len(vocabulary.names)
        held, cells = np.zeros(size, np.int64), 0
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column(0)):
                names, _, _, words = hasher(data, offsets)
                starts, _ = _cells(words)
                found = vocabulary.places(names)
                cell = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(names))))
                known = found >= 0
                pairs = np.unique(cell[known] * np.int64(size) + found[known])
                held += np.bincount(pairs % size, minlength=size)
                cells += len(starts)
        seen = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(seen, -1)), pa.array(np.append(held[seen], cells))],
                                         names=["word", "cells"])

    return count


def _weighted(texts: pa.Array, vocabulary: Vocabulary, idf: np.ndarray) -> np.ndarray:
    """TF-IDF rows of unit length over the vocabulary."""
    hasher, rows = WordHasher(SEPARATORS), []
    for first, end, data, offsets in text_blocks(texts):
        names, _, _, words = hasher(data, offsets)
        row = np.zeros((end - first, len(idf)), np.float32)
        found, text = vocabulary.places(names), np.repeat(np.arange(end - first), np.diff(words))
        np.add.at(row, (text[found >= 0], found[found >= 0]), idf[found[found >= 0]])
        rows.append(row / np.maximum(np.linalg.norm(row, axis=1, keepdims=True), 1e-9))
    return np.concatenate(rows) if rows else np.zeros((0, len(idf)), np.float32)


def latent_space(items: DataFrame, vocabulary: Vocabulary, idf: np.ndarray, rank: int) -> np.ndarray:
    """An orthonormal basis (words x rank) of the strongest directions of the items' TF-IDF rows.

    Randomised range finding with one power step: tasks multiply their own rows
    and Spark adds up the products, which have a fixed size.
    """
    def product(basis: np.ndarray):
        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(basis.shape, np.float32)
            for batch in batches:
                rows = _weighted(batch.column(0), vocabulary, idf)
                total += rows.T @ (rows @ basis)
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["product"])
        return multiply

    basis = np.random.default_rng(11).standard_normal((len(idf), rank)).astype(np.float32)
    for _ in range(2):
        total = np.zeros(basis.shape, np.float32)
        for part in items.select("body").mapInArrow(product(basis), "product binary").toLocalIterator():
            total += np.frombuffer(part.product, np.float32).reshape(basis.shape)
        basis = np.linalg.qr(total)[0]
    return basis


def common_words(item: list[int], text: list[int]) -> int:
    """Length of the longest common subsequence, by one addition per word of ``text``."""
    where: dict[int, int] = {}
    for k, word in enumerate(item):
        where[word] = where.get(word, 0) | 1 << k
    full = (1 << len(item)) - 1
    free = full
    for word in text:
        hit = free & where.get(word, 0)
        free = ((free + hit) | (free - hit)) & full
    return len(item) - free.bit_count()


class Space:
    """The latent space of some items: their places in the block, their vectors, and the weights of words."""

    def __init__(self, members: np.ndarray, places: list[np.ndarray], idf: np.ndarray, basis: np.ndarray, latent: np.ndarray):
        self.members, self.latent = members, latent
        self.usual, self.squares = float(np.median(idf)) ** 2, idf ** 2
        own = np.unique(np.concatenate([places[i] for i in members]))
        own = own[idf[own] > 0]
        self.weights = (basis[own] * idf[own, None]).astype(np.float32)
        #: The row of ``weights`` for each word of the vocabulary, or -1.
        self.rows = np.full(len(idf), -1, np.int32)
        self.rows[own] = np.arange(len(own))

    def near(self, found: np.ndarray, starts: np.ndarray, follows: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """``(cell, item, cosine)`` for each passage, named by its first cell, that is near an item."""
        known = found >= 0
        rows = np.where(known, self.rows[found], -1)
        weight = self.squares[found]
        mass = np.add.reduceat(np.where(known, weight, self.usual), starts)
        reach = np.add.reduceat(np.where(rows >= 0, weight, 0.0), starts)
        norm = mass + np.append(mass[1:], 0) * follows
        held = reach + np.append(reach[1:], 0) * follows
        # No item can be nearer than the share of the passage's weight that the items' words have.
        open_passages = np.flatnonzero((held > 0) & (held >= NEAR ** 2 * norm))
        needed = np.zeros(len(starts) + 1, bool)
        needed[open_passages] = True
        needed[open_passages + 1] |= follows[open_passages]
        cell = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(found))))
        use = np.flatnonzero((rows >= 0) & needed[cell])
        if not len(use):
            return
        filled, at = np.unique(cell[use], return_index=True)
        vectors = np.zeros((len(starts) + 1, self.weights.shape[1]), np.float32)
        for a in range(0, len(filled), 2048):
            stop = at[a + 2048] if a + 2048 < len(at) else len(use)
            part = self.weights[rows[use[at[a]:stop]]]
            vectors[filled[a:a + 2048]] = np.add.reduceat(part, at[a:a + 2048] - at[a])
        passages = vectors[open_passages] + vectors[open_passages + 1] * follows[open_passages, None]
        near = passages @ self.latent.T / np.sqrt(np.maximum(norm[open_passages], 1e-9))[:, None]
        for p, item in zip(*np.nonzero(near >= NEAR), strict=True):
            yield int(open_passages[p]), int(self.members[item]), float(near[p, item])


def _searcher(vocabulary: Vocabulary, idf: np.ndarray, spaces: list[Space], item_ids: list[int], item_words: list[list[int]],
              seen: np.ndarray):
    telling = []
    for words in item_words:
        place = dict(zip(words, vocabulary.places(np.array(words, np.uint64)).tolist(), strict=True))
        # A word that the corpus lacks would rank first but cannot speak for any text.
        telling.append(sorted((w for w in place if seen[place[w]]), key=lambda w: (-idf[place[w]], w))[:ANSWER_WORDS])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(SEPARATORS)
        for batch in batches:
            best: dict[tuple[int, int], tuple[float, float, float, int]] = {}
            ids = batch.column(0).to_pylist()
            for first, _, data, offsets in text_blocks(batch.column(1)):
                names, _, _, words = hasher(data, offsets)
                if not len(names):
                    continue
                starts, text = _cells(words)
                found = vocabulary.places(names)
                follows = np.append(text[1:] == text[:-1], False)
                for place, item, cosine in chain.from_iterable(s.near(found, starts, follows) for s in spaces):
                    size = len(item_words[item])
                    owner = text[place]
                    low = max(words[owner], starts[place] - size)
                    high = min(words[owner + 1], starts[place] + 2 * CELL + size)
                    around = names[low:high].tolist()
                    share = common_words(item_words[item], around) / size
                    if share < COMMON_SHARE:
                        continue
                    answer = len(set(telling[item]).intersection(around)) / max(len(telling[item]), 1)
                    key, value = (first + owner, item), (share, answer, cosine, int(starts[place] - words[owner]))
                    if answer >= ANSWER_SHARE and value > best.get(key, (0.0,)):
                        best[key] = value
            rows = [(ids[k], item_ids[item], *value) for (k, item), value in sorted(best.items())]
            columns = list(zip(*rows, strict=True)) if rows else [[]] * 6
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                                             names=["id", "item_id", "common_share", "answer_share", "cosine", "near_word"])

    return search


MATCH_SCHEMA = "id long, item_id long, common_share double, answer_share double, cosine double, near_word long"


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item whose wording it holds.

    ``common_share`` is the part of the item's words found in order,
    ``answer_share`` that of its most telling words, and ``near_word`` the word
    of the text where the closest passage begins.  Items without words match
    nothing, null and empty texts hold nothing, and a document without an id is
    searched and reported with a null id.  An empty benchmark gives no rows.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("body"))
    items = (benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).cast("string").alias("body"))
             .where("body is not null").distinct())
    spark, found = docs.sparkSession, None
    blocks = -(-items.count() // ITEMS_PER_PASS)
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item", "body"), F.lit(blocks)) == k)
        rows = block.toArrow().combine_chunks().sort_by([("item", "ascending"), ("body", "ascending")])
        hasher, item_words = WordHasher(SEPARATORS), []
        for _, _, data, offsets in text_blocks(rows.column("body")):
            names, _, _, words = hasher(data, offsets)
            item_words += [names[a:b].tolist() for a, b in zip(words[:-1], words[1:], strict=True)]
        kept = [i for i, w in enumerate(item_words) if w]
        if not kept:
            continue
        vocabulary = Vocabulary(np.array([w for words in item_words for w in words], np.uint64))
        counts = np.zeros(len(vocabulary.names) + 1)
        for row in (source.select("body").mapInArrow(_counter(vocabulary), "word long, cells long")
                    .groupBy("word").agg(F.sum("cells").alias("cells")).collect()):
            counts[row.word] = row.cells
        idf = np.log((counts[-1] + 1) / (counts[:-1] + 1)) + 0.01
        topical = np.where((counts[:-1] > COMMON_CELLS[0] * counts[-1]) & (counts[:-1] >= COMMON_CELLS[1]), 0.0, idf)
        bodies, item_words = rows.column("body").take(kept), [item_words[i] for i in kept]
        places = [vocabulary.places(np.array(words, np.uint64)) for words in item_words]
        plain = np.array([np.mean(topical[p] > 0) < TOPICAL_SHARE for p in places])
        spaces = []
        for weights, alike in ((topical, np.flatnonzero(~plain)), (np.ones(len(idf)), np.flatnonzero(plain))):
            for members in np.split(alike, range(RANK, len(alike), RANK)) if len(alike) else []:
                texts = bodies.take(pa.array(members))
                basis = latent_space(spark.createDataFrame(pa.table({"body": texts})), vocabulary, weights, min(len(members), len(idf)))
                spaces.append(Space(members, places, weights, basis, _weighted(texts, vocabulary, weights) @ basis))
        matches = source.mapInArrow(
            _searcher(vocabulary, idf, spaces, rows.column("item").take(kept).to_pylist(), item_words, counts[:-1] > 0), MATCH_SCHEMA)
        found = matches if found is None else found.union(matches)
    return found if found is not None else spark.createDataFrame([], MATCH_SCHEMA)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; rows without an id stay."""
    hit_id = free_name(docs, "hit_id")
    hit = benchmark_matches(docs, benchmark, id_col, text_col).select(F.col("id").alias(hit_id)).distinct()
    return docs.join(hit, F.col(id_col) == F.col(hit_id), "left_anti")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items, word for word or rephrased, with how much of each item they hold."""
    matches = benchmark_matches(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return matches.withColumnRenamed("id", "doc_id")
