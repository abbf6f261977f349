"""Removal of long substrings that an earlier document already holds.

Conceptually all suffixes of all texts are sorted to a depth of ``LENGTH``
bytes, and a suffix that ties with one of an earlier document marks the bytes
they share.  The suffixes are never held together:

* A cover sample picks, from every window of ``LENGTH`` bytes, the position
  whose short prefix has the smallest hash.  Equal windows hold the sample at
  the same offset, which is the property a difference cover gives, with one
  sample for about sixteen suffixes.
* Suffixes that share a sample travel as one run to the bucket of that sample,
  and one bucket is sorted at a time.
* Inside a bucket, ties are resolved by the rank (hash) of the whole run.  Only
  where runs with one sample differ are their single windows compared.

Runs that tie within one batch of documents are settled there, so a passage
that very many documents share costs one record per batch.  Texts, runs and
windows are shuffled compressed; together they take less room than the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.arrays import BASE, BLOCK, byte_codes, mix, text_blocks
from marketlens.llm.packing import by_home, by_key, joined, pack, prime_from, text_packer, unpack, unpack_texts
from marketlens.session import ensure_checkpoint_dir

LENGTH = 50
#: Bytes whose hash decides where a window is sampled; long enough to be rare by chance in prose.
SAMPLE = 20
#: Runs that a task sorts before it sends them on.
HELD_RUNS = 1 << 20
RUN = [np.uint32, np.uint64, np.int64, np.int32, np.int32]
SPAN = [np.int64, np.int32, np.int32]
WINDOW = [np.uint64, np.uint64, np.int64, np.int32]


class _Windows:
    """Hashes of byte strings of a block of texts, from prefix sums."""

    def __init__(self):
        self.codes = byte_codes(fold_case=False)
        self.size = 0

    def load(self, data: np.ndarray) -> None:
        n = len(data)
        if self.size <= n:
            self.size = max(n, BLOCK) + 1
            steps = np.full(self.size, BASE, np.uint64)
            back = np.full(self.size, pow(BASE, -1, 1 << 64), np.uint64)
            steps[0] = back[0] = 1
            self.powers, self.inverse = np.multiply.accumulate(steps), np.multiply.accumulate(back)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.codes[data] * self.powers[:n], out=self.sums[1:])

    def named(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return mix((self.sums[starts + lengths] - self.sums[starts]) * self.inverse[starts])

    def samples(self) -> np.ndarray:
        """The smallest sample hash inside the window that starts at each byte."""
        n = len(self.sums) - 1
        least = mix((self.sums[SAMPLE:] - self.sums[:-SAMPLE]) * self.inverse[:n - SAMPLE + 1])
        width, span = LENGTH - SAMPLE + 1, 1
        while span * 2 <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        rest = width - span
        return np.minimum(least[:-rest], least[rest:]) if rest else least


def _runs(windows: _Windows, data: np.ndarray, offsets: np.ndarray, ids: np.ndarray) -> list[np.ndarray]:
    """``[sample, run hash, id, start, windows]`` of every run of windows with one sample."""
    counts = np.maximum(np.diff(offsets) - LENGTH + 1, 0)
    total = int(counts.sum())
    if not total:
        return [np.zeros(0, np.uint64), *(np.zeros(0, t) for t in RUN[1:])]
    windows.load(data)
    first = np.cumsum(counts) - counts
    starts = np.repeat(offsets[:-1] - first, counts) + np.arange(total)
    least = windows.samples()[starts]
    fresh = np.ones(total, bool)
    fresh[1:] = least[1:] != least[:-1]
    fresh[first[counts > 0]] = True
    at = np.flatnonzero(fresh)
    lengths = np.diff(np.append(at, total))
    owner = np.searchsorted(first + counts, at, side="right")
    return [least[at], windows.named(starts[at], lengths + LENGTH - 1) >> np.uint64(16), ids[owner],
            (starts[at] - offsets[owner]).astype(np.int32), lengths.astype(np.int32)]


def _bucketed(parts: list[list[np.ndarray]], buckets: int) -> pa.RecordBatch:
    """Runs packed for their buckets; runs that tie with another document here are settled and travel as spans."""
    sample, name, doc, start, length = joined(parts, [np.uint64, *RUN[1:]])
    order = np.lexsort((doc, name, sample))
    sample, name, doc, start, length = (c[order] for c in (sample, name, doc, start, length))
    fresh = np.ones(len(sample), bool)
    fresh[1:] = (sample[1:] != sample[:-1]) | (name[1:] != name[:-1])
    at = np.flatnonzero(fresh)
    settled = doc > np.repeat(doc[at], np.diff(np.append(at, len(doc))))
    share = (1 << 64) // buckets + 1
    edges = np.array([k * share for k in range(1, buckets)], np.uint64)
    cuts = [0, *np.searchsorted(sample, edges).tolist(), len(sample)]
    rows = ([], [], [])
    for bucket, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        if a == b:
            continue
        done, near = settled[a:b], (sample[a:b] - np.uint64(bucket * share))
        near = (near // np.uint64(share // (1 << 32) + 1)).astype(np.uint32)
        rows[0].append(bucket)
        rows[1].append(pack(c[~done] for c in (near, name[a:b], doc[a:b], start[a:b], length[a:b])))
        rows[2].append(pack(c[a:b][done] for c in (doc, start, length)))
    return pa.RecordBatch.from_arrays([pa.array(rows[0], pa.int32()), pa.array(rows[1], pa.binary()), pa.array(rows[2], pa.binary())],
                                      names=["bucket", "runs", "settled"])


def _run_maker(buckets: int):
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, parts, held = _Windows(), [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, end, data, offsets in text_blocks(batch.column(1)):
                parts.append(_runs(windows, data, offsets, ids[first:end]))
                held += len(parts[-1][0])
                if held >= HELD_RUNS:
                    yield _bucketed(parts, buckets)
                    parts, held = [], 0
        if held:
            yield _bucketed(parts, buckets)

    return make


def _home_rows(spans: list[np.ndarray], loose: list[np.ndarray], homes: int) -> pa.RecordBatch:
    rows = [(h, v, b"") for h, v in by_home(spans, homes)] + [(h, b"", v) for h, v in by_home(loose, homes)]
    home, first, second = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(home, pa.int64()), pa.array(first, pa.binary()),
                                       pa.array(second, pa.binary())], names=["home", "spans", "loose"])


def _by_homes(found: Iterator[tuple[list[np.ndarray], list[np.ndarray]]], homes: int) -> Iterator[pa.RecordBatch]:
    """Spans and loose runs of several buckets, gathered and packed for the home group of their documents."""
    spans, loose, held = [], [], 0
    for some, open_runs in found:
        spans.append(some)
        loose.append(open_runs)
        held += len(some[0]) + len(open_runs[0])
        if held >= HELD_RUNS:
            yield _home_rows(joined(spans, SPAN), joined(loose, SPAN), homes)
            spans, loose, held = [], [], 0
    if held:
        yield _home_rows(joined(spans, SPAN), joined(loose, SPAN), homes)


def _bucket_sorter(homes: int):
    """Sort one bucket of runs: runs tied with an earlier document are repeats, differing runs stay loose."""
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[np.ndarray], list[np.ndarray]]]:
        for _, values in by_key(batches):
            sample, name, doc, start, length = joined([unpack(v[0], RUN) for v in values], RUN)
            spans = joined([unpack(v[1], SPAN) for v in values], SPAN)
            if len(sample):
                order = np.lexsort((doc, name, sample))
                sample, name, doc, start, length = (c[order] for c in (sample, name, doc, start, length))
                group = np.ones(len(sample), bool)
                group[1:] = sample[1:] != sample[:-1]
                same = group.copy()
                same[1:] |= name[1:] != name[:-1]
                at, tie = np.flatnonzero(group), np.flatnonzero(same)
                sizes = np.diff(np.append(at, len(doc)))
                repeat = doc > np.repeat(doc[tie], np.diff(np.append(tie, len(doc))))
                mixed = np.add.reduceat(same.astype(np.int64), at) > 1
                shared = np.minimum.reduceat(doc, at) < np.maximum.reduceat(doc, at)
                loose = np.repeat(mixed & shared, sizes) & ~repeat
                spans = [np.concatenate([s, c[repeat]]) for s, c in zip(spans, (doc, start, length), strict=True)]
                yield spans, [c[loose] for c in (doc, start, length)]
            elif len(spans[0]):
                yield spans, [c[:0] for c in spans]

    return lambda batches: _by_homes(sort(batches), homes)


def _texts(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, bytes and offsets of a group of documents, one packed part at a time."""
    for records, data in zip(table.column("records"), table.column("data"), strict=True):
        yield unpack_texts(records.as_py(), data.as_py())


def _spans_of(ids: np.ndarray, spans: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """The spans of the given documents, with each one's place in ``ids``."""
    order = np.argsort(spans[0], kind="stable")
    doc, start, length = (c[order] for c in spans)
    low, high = np.searchsorted(doc, ids), np.searchsorted(doc, ids, side="right")
    place = np.repeat(np.arange(len(ids)), high - low)
    take = np.repeat(low - np.cumsum(high - low) + (high - low), high - low) + np.arange(len(place))
    return place, start[take].astype(np.int64), length[take].astype(np.int64)


def _window_maker(buckets: int):
    """Name every window of the loose runs of a group of documents."""
    def make(texts: pa.Table, found: pa.Table) -> pa.Table:
        spans = joined([unpack(v, SPAN) for v in found.column("loose").to_pylist() if v], SPAN)
        parts = []
        if len(spans[0]):
            windows = _Windows()
            for ids, data, offsets in _texts(texts):
                place, start, length = _spans_of(ids, spans)
                fits = start + length + LENGTH - 1 <= np.diff(offsets)[place]
                place, start, length = place[fits], start[fits], length[fits]
                if not len(place):
                    continue
                windows.load(data)
                inner = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
                start, place = np.repeat(start, length) + inner, np.repeat(place, length)
                at = offsets[place] + start
                sample, name = windows.samples()[at] >> np.uint64(16), windows.named(at, LENGTH) >> np.uint64(16)
                parts.append([sample, name, ids[place], start.astype(np.int32)])
        sample, name, doc, start = joined(parts, WINDOW)
        bucket = (sample % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
        rows = [(k, pack(c[order[a:b]] for c in (sample, name, doc, start)))
                for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
        return pa.table({"bucket": pa.array([r[0] for r in rows], pa.int32()),
                         "windows": pa.array([r[1] for r in rows], pa.binary())})

    return make


def _window_sorter(homes: int):
    """Sort one bucket of single windows and return those that tie with an earlier document, joined into spans."""
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[np.ndarray], list[np.ndarray]]]:
        for _, values in by_key(batches):
            sample, name, doc, start = joined([unpack(v[0], WINDOW) for v in values], WINDOW)
            order = np.lexsort((doc, name, sample))
            fresh = np.ones(len(order), bool)
            fresh[1:] = (sample[order][1:] != sample[order][:-1]) | (name[order][1:] != name[order][:-1])
            tie = np.flatnonzero(fresh)
            ordered = doc[order]
            late = ordered > np.repeat(ordered[tie], np.diff(np.append(tie, len(order))))
            doc, start = ordered[late], start[order][late]
            order = np.lexsort((start, doc))
            doc, start = doc[order], start[order]
            fresh = np.ones(len(doc), bool)
            fresh[1:] = (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1)
            at = np.flatnonzero(fresh)
            last = np.append(at[1:], len(doc)) - 1 if len(doc) else at
            spans = [doc[at], start[at], (start[last] - start[at] + 1).astype(np.int32)]
            yield spans, [c[:0] for c in spans]

    return lambda batches: _by_homes(sort(batches), homes)


KEPT_SCHEMA = "id long, n_bytes long, n_removed long, n_spans long, kept binary"


def _remover():
    """Cut the repeated spans out of a group of documents."""
    def remove(texts: pa.Table, found: pa.Table) -> pa.Table:
        spans = joined([unpack(v, SPAN) for v in found.column("spans").to_pylist() if v], SPAN)
        columns = ([], [], [], [], [])
        for ids, data, offsets in _texts(texts):
            place, start, length = _spans_of(ids, spans)
            depth = np.zeros(len(data) + 1, np.int64)
            begin = offsets[place] + start
            np.add.at(depth, np.minimum(begin, offsets[place + 1]), 1)
            np.add.at(depth, np.minimum(begin + length + LENGTH - 1, offsets[place + 1]), -1)
            gone = np.cumsum(depth[:-1]) > 0
            for k, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
                cut = gone[a:b]
                removed = int(cut.sum())
                columns[0].append(int(ids[k]))
                columns[1].append(b - a)
                columns[2].append(removed)
                columns[3].append(int(cut[0]) + int((cut[1:] & ~cut[:-1]).sum()) if removed else 0)
                columns[4].append((data[a:b][~cut] if removed else data[a:b]).tobytes())
        kinds = [pa.int64()] * 4 + [pa.binary()]
        names = ["id", "n_bytes", "n_removed", "n_spans", "kept"]
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=names)

    return remove


def remove_repeated_substrings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``(id, n_bytes, n_removed, n_spans, kept)``.

    Every byte covered by a string of 50 bytes that also starts in a document
    with a smaller id is removed; ``kept`` holds the remaining UTF-8 bytes.
    Overlaps count, repeats are judged on the input texts, and nothing matches
    across two documents.  A null text is empty.  Texts under 50 bytes are kept
    whole.  Rows without an id come after all others in no order, so they are
    returned whole.  Rows that repeat an id are one document: they never remove
    each other's bytes, and are expected to hold the same text.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets, homes = 8 * parts, prime_from(4 * parts)
    source = docs.select(F.col(id_col).cast("long").alias("id"),
                         F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    known = source.where("id is not null")
    runs = known.mapInArrow(_run_maker(buckets), "bucket int, runs binary, settled binary")
    home_schema = "home long, spans binary, loose binary"
    settled = (runs.repartition(parts, "bucket").sortWithinPartitions("bucket")
               .mapInArrow(_bucket_sorter(homes), home_schema).checkpoint())
    texts = known.mapInArrow(text_packer(homes), "home long, records binary, data binary").groupBy("home")
    windows = texts.cogroup(settled.groupBy("home")).applyInArrow(_window_maker(parts), "bucket int, windows binary")
    single = (windows.repartition(parts, "bucket").sortWithinPartitions("bucket")
              .mapInArrow(_window_sorter(homes), home_schema))
    kept = texts.cogroup(settled.union(single).groupBy("home")).applyInArrow(_remover(), KEPT_SCHEMA)
    whole = source.where("id is null").select(
        "id", F.octet_length("text").cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
        F.lit(0).cast("long").alias("n_spans"), F.col("text").cast("binary").alias("kept"))
    return kept.union(whole)


def repeated_substrings(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document once substrings that earlier documents hold are removed."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return remove_repeated_substrings(docs).select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
