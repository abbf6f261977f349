"""Training texts whose middle part stands last, so that a model learns to fill it in.

Each text is cut at two random places between units (runs of ASCII letters, or
single other characters) and written as prefix, suffix, middle or as suffix,
prefix, middle, with a marker before each part.

A text is divided into blocks of ``BLOCK_BYTES`` bytes.  A Fenwick tree over
its blocks holds how many units and how many characters begin in them; a
descent by powers of two finds the block of a cut and what stands before it, and only
that block is searched for the exact place.  The trees of many texts lie
behind one another in one array and are built and descended together.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.arrays import text_blocks

BLOCK_BYTES = 512
MARKERS = ("<P>", "<S>", "<M>")   # before the prefix, the suffix and the middle
SCHEMA = "id long, n long, form string, prefix_chars long, middle_chars long, output string"

_LETTER = np.isin(np.arange(256), np.frombuffer(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8))


class BlockTrees:
    """Fenwick trees of unit and character counts, one over the blocks of each text."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.offsets = offsets
        self.leads = (data & 0xC0) != 0x80
        letter = _LETTER[data]
        self.units = self.leads.copy()
        self.units[1:] &= ~(letter[1:] & letter[:-1])
        begins = offsets[:-1][offsets[:-1] < offsets[1:]]
        self.units[begins] = True
        self.sizes = -(-np.diff(offsets) // BLOCK_BYTES)
        self.first = np.concatenate([[0], np.cumsum(self.sizes)])
        self.place = np.arange(self.first[-1]) - np.repeat(self.first[:-1], self.sizes) + 1   # from 1 in each text
        self.tree = np.zeros((self.first[-1], 2), np.int64)
        if len(self.tree):
            starts = np.repeat(offsets[:-1], self.sizes) + (self.place - 1) * BLOCK_BYTES
            for k, marks in enumerate((self.units, self.leads)):
                self.tree[:, k] = np.add.reduceat(marks, starts, dtype=np.int64)
        self.top = 1
        while self.top < self.sizes.max(initial=0):
            late = np.flatnonzero(self.place % (2 * self.top) == 0)
            self.tree[late] += self.tree[late - self.top]
            self.top *= 2

    def totals(self) -> np.ndarray:
        """Units and characters of each text."""
        found, at = np.zeros((len(self.sizes), 2), np.int64), self.sizes.copy()
        while at.any():
            some = np.flatnonzero(at)
            found[some] += self.tree[self.first[some] + at[some] - 1]
            at &= at - 1
        return found

    def places(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each text, the byte and the character where unit number ``units`` (from 0, below its total) begins."""
        block = np.zeros(len(units), np.int64)
        before = np.zeros((len(units), 2), np.int64)
        step = self.top
        while step:
            fits = np.flatnonzero(block + step <= self.sizes)
            counts = before[fits] + self.tree[self.first[fits] + block[fits] + step - 1]
            on = counts[:, 0] <= units[fits]
            block[fits[on]] += step
            before[fits[on]] = counts[on]
            step //= 2
        starts = self.offsets[:-1] + block * BLOCK_BYTES
        inside = np.zeros(len(units), np.int64)
        for k, (a, end, rest) in enumerate(zip(starts.tolist(), self.offsets[1:].tolist(), (units - before[:, 0]).tolist(), strict=True)):
            if a < end:
                inside[k] = np.flatnonzero(self.units[a:min(end, a + BLOCK_BYTES)])[rest]
                before[k, 1] += np.count_nonzero(self.leads[a:a + inside[k]])
        return starts + inside - self.offsets[:-1], before[:, 1]


def _draws(seed: int, doc_id: int | None) -> tuple[int, int, int, int]:
    """Four random numbers below 2**32 that depend on the seed and the document's id alone."""
    name = f"{seed}:{'' if doc_id is None else doc_id}"
    return struct.unpack(">4I", hashlib.sha256(name.encode()).digest()[:16])


def _rearranger(seed: int, percent: int, suffix_first: int, markers: Sequence[str]):
    marks = [m.encode() for m in markers]

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column(1)):
                trees = BlockTrees(data, offsets)
                ids = batch.column(0).slice(first, end - first)
                draws = np.array([_draws(seed, i) for i in ids.to_pylist()], np.int64)
                units, chars = trees.totals().T
                cuts = np.sort(draws[:, :2] % (units + 1)[:, None], axis=1)
                found = []
                for cut in cuts.T:
                    whole = cut == units
                    byte, char = trees.places(np.where(whole, 0, cut))
                    found.append((np.where(whole, np.diff(offsets), byte).tolist(), np.where(whole, chars, char)))
                (a_bytes, a_chars), (b_bytes, b_chars) = found
                raw = data.tobytes()
                forms, outputs = [], []
                for k, (_, _, chosen, order) in enumerate(draws.tolist()):
                    text = raw[offsets[k]:offsets[k + 1]]
                    if not text or chosen % 100 >= percent or any(m in text for m in marks):
                        forms.append("plain")
                        outputs.append(text)
                        continue
                    prefix, middle, suffix = text[:a_bytes[k]], text[a_bytes[k]:b_bytes[k]], text[b_bytes[k]:]
                    if order % 100 < suffix_first:
                        forms.append("spm")
                        outputs.append(b"".join([marks[1], suffix, marks[0], prefix, marks[2], middle]))
                    else:
                        forms.append("psm")
                        outputs.append(b"".join([marks[0], prefix, marks[1], suffix, marks[2], middle]))
                plain = np.array([f == "plain" for f in forms])
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(units), pa.array(forms), pa.array(a_chars, mask=plain), pa.array(b_chars - a_chars, mask=plain),
                     pa.array(outputs, pa.binary()).cast(pa.string())],
                    names=["id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return rearrange


def move_middles(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1, percent: int = 90,
                 suffix_first: int = 20, markers: Sequence[str] = MARKERS) -> DataFrame:
    """Texts with their middle part moved to the end, one row per document.

    ``percent`` of the texts are rearranged, ``suffix_first`` percent of those
    with the suffix before the prefix (form ``spm``, else ``psm``).  Which ones, and
    where they are cut, follows from ``seed`` and the document's id alone; a
    missing id counts as an empty one.  ``n`` is the number of units;
    ``prefix_chars`` and ``middle_chars`` count characters.  Empty and null
    texts, and texts that hold a marker, stay as they are (form ``plain``, the
    counts null).
    """
    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(_rearranger(seed, percent, suffix_first, tuple(markers)), SCHEMA))


def original_text(output: Column, form: Column, markers: Sequence[str] = MARKERS) -> Column:
    """The text that an output of :func:`move_middles` was made from."""
    parts = F.split(output, "|".join(rf"\Q{m}\E" for m in markers), -1)
    prefix = F.when(form == "psm", parts[1]).otherwise(parts[2])
    suffix = F.when(form == "psm", parts[2]).otherwise(parts[1])
    return F.when(form == "plain", output).otherwise(F.concat(prefix, parts[3], suffix))


def middle_filling(spark: SparkSession, root: str) -> DataFrame:
    """How each document is cut and rearranged, with checksums of the result and of the text rebuilt from it."""
    moved = move_middles(spark.read.parquet(f"{root}/documents.parquet"))
    return moved.select(F.col("id").alias("doc_id"), "n", "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
