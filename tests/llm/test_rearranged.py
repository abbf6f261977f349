"""Rearranged texts, token files and exact clusters against brute force on small invented rows."""

from __future__ import annotations

import functools
import hashlib
import json
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from marketlens.llm import centroid_clusters, middle_filling, token_files
from marketlens.llm.arrays import text_blocks

SCHEMA = "doc_id long, text string, id string, form string, content int, row int"


def corpus() -> list[tuple]:
    """Invented texts: odd characters, markers, blanks, repeated ids and rows, missing values, a very long one."""
    rng = random.Random(5)
    pieces = ["word", "Ünï", " ", "  ", "\n", "\n\n", "'s", "don't", "1.5", "中文", "😀", "é", "***", " ", "　", "\x1c", "ł", "<|endoftext|>"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(60))) for _ in range(300)]
    texts += ["", None, "a", " ", "has <P> inside", "<M>", "<", "P><S", "x" * 3000, "\n".join(texts) * 40, "same", "same", "same"]
    rows = [(k, t, "extra", "extra", k, None) for k, t in enumerate(texts)]
    return rows + [(7, "another text with that id", None, None, 0, 0), rows[3], rows[3], (None, "no id", None, None, 0, 0)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(5)


def rearranged(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    name = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(name[k:k + 8], 16) for k in (0, 8, 16, 24))
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    form, output = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if h4 % 100 < 20 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
    return doc_id, len(units), form, len(prefix), len(middle), output


def test_middles_match_brute_force(docs):
    moved = middle_filling.move_middles(docs)
    found = sorted(map(tuple, moved.collect()), key=repr)
    assert found == sorted((rearranged(r[0], r[1]) for r in corpus()), key=repr)
    rebuilt = moved.select("id", middle_filling.original_text(moved.output, moved.form).alias("text")).collect()
    assert sorted(map(repr, map(tuple, rebuilt))) == sorted(repr((r[0], r[1] or "")) for r in corpus())


def test_middles_of_an_empty_table(docs):
    assert middle_filling.move_middles(docs.limit(0)).count() == 0


def test_block_trees_find_every_unit():
    texts = ["ab c" * 700, "", "é1" * 999, "z" * 5000 + "!" + "z" * 600]
    _, _, data, offsets = next(text_blocks(pa.array(texts)))
    trees = middle_filling.BlockTrees(data, offsets)
    starts = [[m.start() for m in re.finditer("[A-Za-z]+|[^A-Za-z]", t)] for t in texts]
    assert trees.totals().tolist() == [[len(s), len(t)] for s, t in zip(starts, texts, strict=True)]
    for share in (0, 0.3, 0.7, 0.999):
        at = np.array([int(share * len(s)) for s in starts])
        byte, char = trees.places(at)
        for k, s in enumerate(starts):
            if s:
                assert char[k] == s[at[k]] and byte[k] == len(texts[k][:s[at[k]]].encode())


# Token files --------------------------------------------------------------------------

@pytest.fixture(scope="module")
def tokenizer() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


@functools.cache
def whole_text_encoder(tokenizer: str):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer)
    whole.encode_special_tokens = True
    return whole


def whole_text_ids(tokenizer: str, text: str | None) -> list[int]:
    whole = whole_text_encoder(tokenizer)
    return whole.encode(text or "", add_special_tokens=False).ids


def test_simple_pieces_are_encoded_together_without_separators(tokenizer, monkeypatch):
    with open(tokenizer, encoding="utf-8") as source:
        encode = token_files.TextEncoder(source.read())
    sent = []
    monkeypatch.setattr(encode, "_encode", lambda texts, inner=encode._encode: sent.extend(texts) or inner(texts))
    # Made-up texts whose pieces begin with a space, a line end, a letter or a sign.
    texts = ["One two, three's (four)\nFive été <P> 12 3.5", "", "two\n\nOne  two\t\u00a0x\r\nFive", "(four) naïve\u2028two 'll 🔧 -x"]
    data = "".join(texts).encode()
    offsets = np.cumsum([0, *[len(t.encode()) for t in texts]])
    ids, bounds = encode(np.frombuffer(data, np.uint8), offsets)
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == [whole_text_ids(tokenizer, t) for t in texts]
    sent.clear()
    encode(np.frombuffer(b"one two three\nfour", np.uint8), np.array([0, 18]))
    assert sent == ["\none two three\nfour"]


def test_token_files_hold_whole_encodings(spark, docs, tokenizer, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_TOKENS", 500)
    monkeypatch.setattr(token_files, "ENCODE_BYTES", 1000)
    monkeypatch.setattr(token_files, "READ_TOKENS", 300)
    folder = str(tmp_path / "ids")
    token_files.write_token_files(docs, folder, tokenizer)
    rows = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert spark.read.parquet(f"{folder}/files").count() > 8
    assert [r.id for r in rows] == sorted((r[0] for r in corpus()), key=lambda i: -1 if i is None else i)
    expected: dict = {}
    for doc_id, text, *_ in corpus():
        expected.setdefault(doc_id, []).append([*whole_text_ids(tokenizer, text), token_files.END_ID])
    start = 0
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        expected[r.id].remove(ids)
        assert (r.start, r.n_tokens) == (start, len(ids))
        start += len(ids)
    assert not any(expected.values())


def test_token_index(spark, docs, tokenizer, tmp_path):
    unique = docs.where("doc_id > 20").dropDuplicates(["doc_id"])
    unique.write.parquet(str(tmp_path / "documents.parquet"))
    texts = {r.doc_id: r.text for r in unique.collect()}
    rows = token_files.token_index(spark, str(tmp_path), tokenizer).collect()
    assert {r.doc_id: r.ids_crc32 for r in rows} == {
        i: zlib.crc32(np.array([*whole_text_ids(tokenizer, t), 2], "<u4").tobytes()) for i, t in texts.items()}


def test_token_files_of_an_empty_table(spark, docs, tokenizer, tmp_path):
    token_files.write_token_files(docs.limit(0), str(tmp_path / "ids"), tokenizer)
    assert token_files.read_token_files(spark, str(tmp_path / "ids")).count() == 0


def test_any_token_is_read_on_its_own(tmp_path):
    rng = np.random.default_rng(4)
    ids = rng.integers(0, 1 << rng.integers(1, 32, 20000), dtype=np.uint32)
    path = tmp_path / "one.ids"
    sections = token_files.file_sections(pa.array([5, None]), np.array([12000, 8000]), ids)
    path.write_bytes(b"".join(s.tobytes() for s in sections))
    with pa.OSFile(str(path)) as source:
        tokens = token_files.TokenFile(source)
        assert len(tokens) == len(ids) and len(tokens.levels) == 4
        for i in [0, 1, 511, 512, 4095, 4096, 19999, *rng.integers(0, 20000, 200).tolist()]:
            assert tokens[i] == ids[i]
        for a, b in rng.integers(0, 20001, (100, 2)).tolist():
            assert tokens.tokens(min(a, b), max(a, b)).tolist() == ids[min(a, b):max(a, b)].tolist()


def test_other_tokenizers_encode_whole_texts(tokenizer):
    with open(tokenizer, encoding="utf-8") as source:
        definition = json.load(source)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    encode = token_files.TextEncoder(json.dumps(definition))
    assert not encode.in_pieces
    _, _, data, offsets = next(text_blocks(pa.array(["word one", "", "two"])))
    ids, bounds = encode(data, offsets)
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)] == [
        encode.tokenizer.encode(t, add_special_tokens=False).ids for t in ("word one", "", "two")]


# Clusters -----------------------------------------------------------------------------

def clusters_by_brute_force(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    kept = {i: [math.floor(1024 * x) for x in v] for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)}
    centroids = [kept[i] for i in sorted(kept, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:8]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centroids))

    for _ in range(10):
        members: dict[int, list] = {}
        for v in kept.values():
            members.setdefault(nearest(v)[1], []).append(v)
        for k, vs in members.items():
            centroids[k] = [sum(column) // len(vs) for column in zip(*vs, strict=True)]
    return {i: nearest(v)[::-1] for i, v in kept.items()}


def test_clusters_match_brute_force(spark, tmp_path):
    rng = random.Random(2)
    centres = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, 0.7) for x in rng.choice(centres)]) for i in range(400)]
    rows += [(400 + i, rows[3][1]) for i in range(30)] + [(500 + i, [float(i % 2)] * 64) for i in range(20)]
    rows += [(600, None), (601, []), (602, [1.0] * 63), (603, [None] + [1.0] * 63), (604, [math.nan] * 64), (605, [math.inf] * 64)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    table.selectExpr("*", "1 AS cluster", "2 AS id").repartition(3).write.parquet(str(tmp_path / "embeddings.parquet"))
    found = centroid_clusters.centroid_clusters(spark, str(tmp_path)).collect()
    expected = clusters_by_brute_force(rows)
    assert {r.vec_id: (r.cluster, r.distance) for r in found} == expected
    assert {r.inertia for r in found} == {sum(d for _, d in expected.values())}
    for r in found:
        assert r.cluster_inertia == sum(d for c, d in expected.values() if c == r.cluster)


def test_walks_find_the_nearest_of_many_centroids():
    rng = np.random.default_rng(3)
    centroids, vectors = rng.integers(-40, 40, (200, 3)), rng.integers(-60, 60, (3000, 3))
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    label, best = centroid_clusters.SortedCentroids(centroids).nearest(vectors)
    assert (label == distances.argmin(axis=1)).all() and (best == distances.min(axis=1)).all()


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    rows, centroids = centroid_clusters.cluster_vectors(spark.createDataFrame([(4, [0.5] * 64), (4, [0.5] * 64), (None, [2.0] * 64)], schema))
    assert len(centroids) == 3 and [r.distance for r in rows.collect()] == [0, 0, 0]
    rows, centroids = centroid_clusters.cluster_vectors(spark.createDataFrame([(4, [0.5])], schema))
    assert (rows.collect(), centroids) == ([], [])
