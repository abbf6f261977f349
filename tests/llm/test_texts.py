"""Line, substring, passage and near-duplicate removal against brute force on small invented texts."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from marketlens.llm import near_duplicates, packing, repeated_lines, repeated_substrings

SCHEMA = "doc_id long, text string, id string, name string, b int"


def invented(seed: int, words: int, vocabulary: int = 3000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(words)]


def corpus() -> list[tuple]:
    """Invented texts: copies, edited copies, shared passages, odd bytes, blanks, nulls and a very long one."""
    base = invented(1, 300)
    edited = base[:40] + ["changed"] + base[41:]
    shared = invented(2, 80)
    texts = [
        " ".join(base), " ".join(base), " ".join(edited), " ".join(invented(3, 60) + shared + invented(4, 60)),
        " ".join(invented(5, 90) + shared), None, "", " \n\t ", "one two", "One  TWO", "é" * 60, "é" * 60 + "ü",
        "a" * 300, "a" * 200, " ".join(invented(6, 30000)), " ".join(base[:150]), "short line\nshort line\n" + " ".join(shared[:12]),
        " ".join(shared[:12]) + "\nnew words here\n\n" + "short line", "x\ny\nz\nw\nv", "q\nx\ny\nz\nw\nv",
    ]
    return [(k, t, "extra", None, k) for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA)


def test_packed_columns_and_texts_are_small_and_come_back():
    steady = np.repeat(np.arange(500, dtype=np.int64) * 1_000_003, 20)
    columns = [steady, np.arange(10_000, dtype=np.int32) - 7, steady.astype(np.uint64) << np.uint64(30), np.array([-(1 << 63), (1 << 63) - 1] * 5000)]
    packed = packing.pack(columns)
    assert len(packed) < 10_000
    for before, after in zip(columns, packing.unpack(packed, [c.dtype.type for c in columns]), strict=True):
        assert before.dtype == after.dtype and (before == after).all()
    texts = {k: " ".join(invented(k % 3, 200)) for k in range(50)} | {-3: "", 99: "é"}
    batch = pa.RecordBatch.from_pydict({"id": list(texts), "text": list(texts.values())})
    found, size = {}, 0
    for part in packing.text_packer(7)(iter([batch])):
        for home, records, data in zip(*(c.to_pylist() for c in part.columns), strict=True):
            ids, raw, offsets = packing.unpack_texts(records, data)
            assert all(k % 7 == home for k in ids.tolist())
            found |= {k: raw[a:b].tobytes().decode() for k, a, b in zip(ids.tolist(), offsets[:-1], offsets[1:], strict=True)}
            size += len(records) + len(data)
    assert found == texts and size < sum(map(len, texts.values())) / 2


def test_substrings_match_brute_force(docs):
    found = {r.id: r for r in repeated_substrings.remove_repeated_substrings(docs).collect()}
    seen: set[bytes] = set()
    for doc_id, text, *_ in corpus():
        data = (text or "").encode()
        windows = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = bytearray(len(data))
        for k, window in enumerate(windows):
            if window in seen:
                gone[k:k + 50] = b"\1" * 50
        seen.update(windows)
        row = found[doc_id]
        assert (row.n_bytes, row.n_removed) == (len(data), sum(gone))
        assert row.n_spans == len(re.findall(b"\1+", bytes(gone)))
        kept = bytes(c for c, g in zip(data, gone, strict=True) if not g)
        assert hashlib.sha256(row.kept).digest() == hashlib.sha256(kept).digest()


def groups_by_brute_force(rows: list[tuple]) -> dict[int, tuple[int, int, bool]]:
    sets = {}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[k:k + 4]) for k in range(max(len(words) - 3, min(len(words), 1)))}
    links = [(a, b) for a in sets for b in sets if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    group = {k: k for k in sets}
    for _ in sets:
        before = dict(group)
        for a, b in links:
            group[a] = min(group[a], group[b])
        if group == before:
            break
    return {k: (len(s), group[k], group[k] == k) for k, s in sets.items()}


def test_near_duplicates_match_brute_force(docs):
    rows = near_duplicates.near_duplicate_groups(docs).collect()
    assert {r.id: (r.n_shingles, r.component_id, r.kept) for r in rows} == groups_by_brute_force(corpus())


def test_crowded_regions_lose_no_link(spark):
    # Invented edits of one text, most pairs of which lie close to the similarity bound on either side.
    rng, base, rows = random.Random(12), invented(20, 200), []
    for k in range(150):
        words = list(base)
        for _ in range(rng.choice([3, 4, 5, 6, 7])):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(10 ** 6)}"
        rows.append((k, " ".join(words)))
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = groups_by_brute_force(rows)
    assert {r.id: (r.n_shingles, r.component_id, r.kept) for r in found} == want
    assert len({component for _, component, _ in want.values()}) > 1


def test_one_text_of_each_group_stays(docs):
    left = near_duplicates.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    kept = {r.doc_id for r in left.collect()}
    assert 0 in kept and not {1, 2, 9} & kept and {3, 4, 5, 6, 7, 8} <= kept


def test_lines_match_brute_force(docs):
    lines = {k: [(i, x.strip(" ")) for i, x in enumerate((t or "").split("\n")) if x.strip(" ")] for k, t, *_ in corpus()}
    gone = {k: set() for k in lines}
    for size in range(1, 13):
        seen = set()
        for k, own in lines.items():
            for a in range(len(own) - size + 1):
                piece = tuple(x for _, x in own[a:a + size])
                if piece in seen and sum(len(x.split()) for x in piece) >= 5:
                    gone[k].update(i for i, _ in own[a:a + size])
                seen.add(piece)
    out = repeated_lines.drop_repeated_lines(docs, removed_col="cut")
    assert out.columns == [*docs.columns, "cut"]
    for row in out.collect():
        text = corpus()[row.doc_id][1]
        assert row.cut == len(gone[row.doc_id])
        assert row.text == (None if text is None else "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone[row.doc_id]))
    assert gone[17] == {0} and gone[19] == {1, 2, 3, 4, 5}
