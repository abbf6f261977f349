"""Token ids of documents in binary files that give random access to every token.

A file keeps its ids as directly addressable codes.  An id is split into
chunks of eight bits; the first level holds the lowest chunk of every id, and a
bitmap marks the ids that go on.  The next level holds the next chunks of only
those, in the same order, and so on.  The place of an id's next chunk is the
number of marks before it, which a rank directory gives from one entry and at
most 64 bytes of the bitmap.  So one token, or a run of tokens, is read with a
few small reads and without decoding what stands before it.

:func:`write_token_files` tokenises documents and writes the files in the order
of the documents' ids; a table named ``files`` beside them lists those that
count.  A task that is repeated writes new files, and only those of the
successful attempt are listed.  :func:`read_token_files` reads documents back.
"""

from __future__ import annotations

import functools
import json
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.arrays import SPACES, text_blocks
from marketlens.session import new_folder, source_tag

END_ID = 2                # closes every document
FILE_TOKENS = 1 << 23     # a file is closed once it holds this many ids
READ_TOKENS = 1 << 20     # ids that the reader holds at a time, or those of one longer document
RANK_BYTES = 64           # bytes of a bitmap between two entries of its rank directory
ENCODE_BYTES = 1 << 25    # text that is encoded at a time, or one longer text
MAGIC = b"idlevel1"


# Text to ids -----------------------------------------------------------------------

_ASCII = np.arange(256) < 128
_LETTER = np.isin(np.arange(256), np.frombuffer(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8))
_SPACE = np.isin(np.arange(256), list(SPACES))


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places in a block of texts where a byte-level tokenizer always starts anew.

    These are the starts of texts, an ASCII character that is no letter after a
    letter, and white space after a character that is none.  Characters of two
    or more bytes count as letters or as no space only where their first byte
    leaves no doubt; a missed place makes pieces longer but not wrong.
    """
    at = np.flatnonzero((_ASCII & ~_LETTER)[data])
    at = at[at > 2]
    one, two, three = data[at - 1], data[at - 2], data[at - 3]
    latin = (two == 0xC3) & (one != 0x97) & (one != 0xB7)          # À to ÿ without the signs × and ÷
    wide = (one >= 0x80) & (((two > 0xC2) & (two < 0xE0)) | ((two >= 0x80) & (two < 0xC0) & (three > 0xE3) & (three < 0xF0)))
    solid = wide | (_ASCII & ~_SPACE & (np.arange(256) > 32))[one]
    at = at[_LETTER[one] | latin | (solid & _SPACE[data[at]])]
    starts = np.zeros(len(data) + 1, bool)
    starts[at] = True
    starts[offsets] = True
    starts[-1] = False
    return np.flatnonzero(starts)


class TextEncoder:
    """Encodes whole texts with a tokenizer of the ``tokenizers`` library, given as its JSON text.

    Byte-level tokenizers split a text at known places and encode each piece
    for itself, so every different piece of a block of texts is encoded only
    once.  Other tokenizers get every text as a whole.  Strings that look like
    special tokens are ordinary text.
    """

    SIMPLE = r"^[ \n]?[!-~\p{L}]+$"
    JOINED = 4096   # simple pieces that are encoded as one text

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"   # a task has one core
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        parts = json.loads(definition)
        splitter = parts.get("pre_tokenizer") or {}
        model = parts["model"]
        self.in_pieces = (splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True)
                          and not splitter.get("add_prefix_space") and not parts.get("normalizer")
                          and all(t["special"] for t in parts.get("added_tokens") or [])
                          and model.get("type") == "BPE" and set(ByteLevel.alphabet()) <= model["vocab"].keys()
                          and not model.get("continuing_subword_prefix") and not model.get("end_of_word_suffix"))
        if self.in_pieces:   # every letter of the vocabulary stands for one byte
            self.sizes = np.zeros(max(model["vocab"].values()) + 1, np.int64)
            self.sizes[list(model["vocab"].values())] = [len(token) for token in model["vocab"]]

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_pieces(self, different: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and the first place and the number of those of each piece.

        A simple piece that begins with white space starts anew after any other one;
        the rest of them are put after a line end.  The bytes that each id stands for tell where a piece ends.
        """
        simple = pc.match_substring_regex(different, self.SIMPLE).to_numpy(zero_copy_only=False)
        order = np.concatenate([np.flatnonzero(simple), np.flatnonzero(~simple)])
        n = int(simple.sum())
        plain = different.filter(pa.array(simple))
        broken = pc.invert(pc.match_substring_regex(plain, r"^[ \n]"))
        text = pc.binary_join_element_wise(pc.if_else(broken, "\n", "").cast(pa.large_string()), plain, pa.scalar("", pa.large_string()))
        ends = np.cumsum(pc.binary_length(text).to_numpy(zero_copy_only=False))
        texts = ["".join(text.slice(k, self.JOINED).to_pylist()) for k in range(0, n, self.JOINED)]
        ids = np.concatenate([np.zeros(0, np.uint32), *self._encode(texts)])
        closed = np.searchsorted(np.cumsum(self.sizes[ids]), ends) + 1
        others = self._encode(different.filter(pa.array(~simple)).to_pylist())
        begins, counts = np.zeros((2, len(different)), np.int64)
        begins[order[:n]] = np.append(0, closed)[:n] + broken.to_numpy(zero_copy_only=False)
        counts[order[:n]] = closed - begins[order[:n]]
        counts[order[n:]] = [len(o) for o in others]
        begins[order[n:]] = len(ids) + np.cumsum(counts[order[n:]]) - counts[order[n:]]
        return np.concatenate([ids, *others]), np.stack([begins, counts])

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a block of UTF-8 texts, and where each text's begin, with their total at the end."""
        if not self.in_pieces or not len(data):
            found = self._encode([data[a:b].tobytes().decode() for a, b in zip(offsets[:-1], offsets[1:], strict=True)])
            return np.concatenate([np.zeros(0, np.uint32), *found]), np.concatenate([[0], np.cumsum([len(f) for f in found])])
        starts = piece_starts(data, offsets)
        bounds = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
        coded = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, bounds, pa.py_buffer(data)]).dictionary_encode()
        ids, places = self._encode_pieces(coded.dictionary.cast(pa.large_string()))
        begins, counts = places[:, coded.indices.to_numpy()]
        ends = np.concatenate([[0], np.cumsum(counts)])
        take = np.repeat(begins - ends[:-1], counts) + np.arange(ends[-1])
        return ids[take], ends[np.searchsorted(starts, offsets)]


@functools.lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """The encoder of a tokenizer, which the tasks of a worker process share."""
    return TextEncoder(definition)


# Ids to levels and back --------------------------------------------------------------

def levels_of(ids: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(chunks, bitmap, marks before every RANK_BYTES bytes of the bitmap)`` of each level."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        more = rest > 0xFF
        bitmap = np.packbits(more, bitorder="little")
        steps = np.add.reduceat(np.bitwise_count(bitmap), np.arange(0, len(bitmap), RANK_BYTES), dtype=np.int64) \
            if len(bitmap) else np.zeros(0, np.int64)
        levels.append(((rest & 0xFF).astype(np.uint8), bitmap, np.concatenate([[0], np.cumsum(steps)]).astype("<i8")))
        if not more.any():
            return levels
        rest = rest[more] >> 8


def file_sections(doc_ids: pa.Array, counts: np.ndarray, ids: np.ndarray) -> list[np.ndarray]:
    """The parts of a file: sizes, the documents' ids and first tokens, and the levels of all token ids."""
    levels = levels_of(ids)
    sizes = np.array([len(doc_ids), len(levels), *[len(chunks) for chunks, _, _ in levels]], "<i8")
    return [np.frombuffer(MAGIC, np.uint8), sizes, doc_ids.fill_null(0).to_numpy().astype("<i8"),
            doc_ids.is_valid().to_numpy(zero_copy_only=False).astype(np.uint8),
            np.concatenate([[0], np.cumsum(counts)]).astype("<i8"), *[part for level in levels for part in level]]


class TokenFile:
    """Reads single tokens, runs of tokens and documents of one file through small reads."""

    def __init__(self, source: pa.NativeFile):
        self.source = source
        if self._read(0, len(MAGIC), np.uint8).tobytes() != MAGIC:
            raise ValueError("not a file of token ids")
        n_docs, n_levels = self._read(8, 2, "<i8").tolist()
        sizes = self._read(24, n_levels, "<i8").tolist()
        at = 24 + 8 * n_levels
        self.doc_ids = self._read(at, n_docs, "<i8")
        self.known = self._read(at + 8 * n_docs, n_docs, np.uint8).astype(bool)
        self.starts = self._read(at + 9 * n_docs, n_docs + 1, "<i8")
        at += 17 * n_docs + 8
        self.levels = []
        for size in sizes:
            bitmap = at + size
            ranks = bitmap + -(-size // 8)
            self.levels.append((at, bitmap, ranks))
            at = ranks + 8 * (-(-(-(-size // 8)) // RANK_BYTES) + 1)

    def __len__(self) -> int:
        return int(self.starts[-1])

    def _read(self, at: int, n: int, kind: type | str) -> np.ndarray:
        return np.frombuffer(self.source.read_at(n * np.dtype(kind).itemsize, at), kind)

    def _marks_before(self, level: int, i: int) -> int:
        """How many of the first ``i`` ids of a level go on."""
        _, bitmap, ranks = self.levels[level]
        block = i // (8 * RANK_BYTES)
        bits = np.unpackbits(self._read(bitmap + block * RANK_BYTES, -(-i // 8) - block * RANK_BYTES, np.uint8), bitorder="little")
        return int(self._read(ranks + 8 * block, 1, "<i8")[0]) + int(bits[:i - block * 8 * RANK_BYTES].sum())

    def tokens(self, first: int, end: int) -> np.ndarray:
        """The ids at places ``first`` to ``end - 1``."""
        ids = np.zeros(end - first, np.uint32)
        here = np.arange(end - first)
        for level, (chunks, bitmap, _) in enumerate(self.levels):
            if first == end:
                break
            ids[here] |= self._read(chunks + first, end - first, np.uint8).astype(np.uint32) << np.uint32(8 * level)
            bits = np.unpackbits(self._read(bitmap + first // 8, -(-end // 8) - first // 8, np.uint8), bitorder="little")
            here = here[bits[first % 8:first % 8 + end - first].astype(bool)]
            if level + 1 < len(self.levels):
                first = self._marks_before(level, first)
                end = first + len(here)
        return ids

    def __getitem__(self, i: int) -> int:
        return int(self.tokens(i, i + 1)[0])


# Whole tables --------------------------------------------------------------------------

def _uri(folder: str) -> str:
    """The folder with its scheme, which both Spark and Arrow understand."""
    if "://" in folder:
        return folder
    return "file://" + os.path.abspath(folder.removeprefix("file:"))


FILES_SCHEMA = "part int, piece int, name string, n_docs long, n_tokens long"


def _writer(folder: str, definition: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        encode = text_encoder(definition)
        part, piece, size = TaskContext.get().partitionId(), 0, 0
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def close() -> pa.RecordBatch:
            name = f"{part:07d}-{piece:04d}-{uuid.uuid4().hex}.ids"
            doc_ids = pa.concat_arrays([h[0] for h in held])
            with store.open_output_stream(f"{base}/{name}") as out:
                for section in file_sections(doc_ids, np.concatenate([h[2] for h in held]), np.concatenate([h[1] for h in held])):
                    out.write(section.tobytes())
            held.clear()
            return pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "piece": pa.array([piece], pa.int32()),
                                               "name": [name], "n_docs": [len(doc_ids)], "n_tokens": [size]})

        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column(1), ENCODE_BYTES):
                ids, bounds = encode(data, offsets)
                closed = np.insert(ids, bounds[1:], end_id)
                held.append((batch.column(0).slice(first, end - first), closed, np.diff(bounds) + 1))
                size += len(closed)
                if size >= FILE_TOKENS:
                    yield close()
                    piece, size = piece + 1, 0
        if held:
            yield close()

    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int = END_ID) -> None:
    """Tokenise every text and write the ids to files in ``folder``, in ascending order of the documents' ids.

    ``tokenizer`` is the path of a tokenizer's JSON file on the driver, and
    ``folder`` a new folder that all executors share.  Each document's ids end
    with ``end_id``; a null or empty text has that id alone.  Documents without
    an id come first, and rows that share an id are ordered by their texts.
    """
    spark = docs.sparkSession
    folder = _uri(folder)
    store, base = fs.FileSystem.from_uri(folder)
    store.create_dir(base, recursive=True)
    with open(tokenizer, encoding="utf-8") as source:
        definition = source.read()
    order = ["id", "content", "row"]
    rows = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
            .withColumns({"content": F.xxhash64("text"), "row": F.monotonically_increasing_id()}))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).select("id", "text")
     .mapInArrow(_writer(folder, definition, end_id), FILES_SCHEMA).write.parquet(f"{folder}/files"))


def _reader(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, first_token in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                with store.open_input_file(f"{base}/{name}") as source:
                    tokens = TokenFile(source)
                    starts, n, a = tokens.starts, len(tokens.doc_ids), 0
                    while a < n:
                        b = max(a + 1, int(np.searchsorted(starts, starts[a] + READ_TOKENS, side="right")) - 1)
                        ids = tokens.tokens(int(starts[a]), int(starts[b])).astype("<u4")
                        bounds = (4 * (starts[a:b + 1] - starts[a])).astype(np.int32)
                        values = pa.Array.from_buffers(pa.binary(), b - a, [None, pa.py_buffer(bounds), pa.py_buffer(ids)])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(tokens.doc_ids[a:b], mask=~tokens.known[a:b]), pa.array(first_token + starts[a:b]),
                             pa.array(np.diff(starts[a:b + 1])), values], names=["id", "start", "n_tokens", "ids"])
                        a = b

    return read


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a folder of token files: ``id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before this one, and ``ids`` holds
    the document's own as little-endian unsigned 32-bit integers.
    """
    folder = _uri(folder)
    before = Window.orderBy("part", "piece").rowsBetween(Window.unboundedPreceding, -1)   # over one small row per file
    files = (spark.read.parquet(f"{folder}/files")
             .select("name", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first_token")))
    return (files.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
            .mapInArrow(_reader(folder), "id long, start long, n_tokens long, ids binary"))


def token_index(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token files of all documents, and list each document's place, length and checksum as read back.

    ``tokenizer`` defaults to the byte-level one in the folder that
    ``TOKENIZER_DIR`` names.
    """
    folder = new_folder(spark, "token-files", source_tag(root))
    write_token_files(spark.read.parquet(f"{root}/documents.parquet"), folder,
                      tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_files(spark, folder).select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
