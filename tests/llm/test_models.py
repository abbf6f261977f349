"""Toxicity, decontamination, mixing, embeddings, licences and page text on small invented inputs."""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlens.llm import decontamination, embedding_duplicates, licenses, mixing, page_text, toxicity


def sentence(rng: random.Random, words: int) -> list[str]:
    return [f"word{rng.randrange(400)}" for _ in range(words)]


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented texts; the toxic ones hold made-up insults."""
    rng, rows = random.Random(3), []
    for k in range(600):
        words = sentence(rng, rng.randrange(5, 150))
        if k % 5 == 0:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(["grumblehead", "Snotface!", "fizzlebrain"]))
        rows.append((k, " ".join(words), int(k % 5 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int").cache()


def test_toxicity_finds_held_out_texts_and_their_words(spark, labelled):
    model = toxicity.train_toxicity(labelled.select("doc_id", "text"), labelled.where("doc_id % 4 <> 2").select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(labelled, model).join(labelled.withColumnRenamed("doc_id", "id"), "id").where("id % 4 = 2").collect()
    right = [(r.score >= toxicity.THRESHOLD) == bool(r.toxic) for r in scored]
    assert sum(right) / len(right) > 0.97
    row = next(r for r in scored if r.toxic)
    assert {row.text[s.start:s.end].lower() for s in row.spans} <= {"grumblehead", "snotface", "fizzlebrain"} and row.spans
    odd = spark.createDataFrame([(1, None), (2, ""), (None, "é Snotface! ü")], "doc_id long, text string")
    scores = {r.id: r for r in toxicity.score_toxicity(odd, model).collect()}
    assert 0 <= scores[1].score == scores[2].score < 0.3 <= scores[None].score
    assert (scores[None].spans[0].start, scores[None].spans[0].end) == (2, 10)
    assert {r.doc_id for r in toxicity.drop_toxic(odd, model).collect()} == {1, 2}


def test_chain_marginals_match_enumeration():
    scores, moves, start = np.array([0.5, -1.0, 2.0]), np.array([[0.2, -0.3], [0.4, 0.9]]), np.array([0.1, -0.2])
    total, toxic = 0.0, np.zeros(3)
    for path in np.ndindex(2, 2, 2):
        weight = np.exp(start[path[0]] + sum(s * p for s, p in zip(scores, path, strict=True))
                        + sum(moves[a, b] for a, b in zip(path[:-1], path[1:], strict=True)))
        total, toxic = total + weight, toxic + weight * np.array(path)
    found, _, _ = toxicity.marginals(scores, np.zeros(3, int), np.arange(3), moves, start)
    assert np.allclose(found, toxic / total)


def test_labels_of_one_kind_do_not_stop_the_fit(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, none)).count() == 2


def test_leaks_are_found_word_for_word_and_rephrased(spark):
    rng = random.Random(8)
    items = [[f"fact{rng.randrange(900)}" for _ in range(30)] for _ in range(12)]
    rephrased = [w for k, w in enumerate(items[1]) if k % 7]
    rephrased[5] = "other"
    docs = [(1, " ".join(sentence(rng, 90) + items[0] + sentence(rng, 40)), 0), (2, " ".join(sentence(rng, 200)), 0),
            (3, " ".join(sentence(rng, 33) + rephrased + sentence(rng, 50)).upper(), 0), (4, None, 0), (5, "", 0),
            (6, " ".join(items[2][:9] + sentence(rng, 60)), 0), (None, "x", 0)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)] + [(99, None), (98, " ")], "item_id long, text string")
    assert {(r.id, r.item_id) for r in decontamination.benchmark_matches(docs, bench).collect()} == {(1, 0), (3, 1)}
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, bench).collect()} == {2, 4, 5, 6, None}
    assert decontamination.benchmark_matches(docs, bench.limit(0)).count() == 0


def test_no_leak_is_lost_among_many_items(spark):
    rng = random.Random(18)
    items = [[f"fact{rng.randrange(5000)}" for _ in range(30)] for _ in range(2000)]
    docs = spark.createDataFrame([(k, " ".join(sentence(rng, 25) + items[k] + sentence(rng, 25))) for k in range(0, 2000, 10)],
                                 "doc_id long, text string")
    bench = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)], "item_id long, text string")
    found = {(r.id, r.item_id) for r in decontamination.benchmark_matches(docs, bench).collect()}
    assert found == {(k, k) for k in range(0, 2000, 10)}


def test_an_item_that_a_third_of_the_documents_hold_is_found_in_each(spark):
    rng = random.Random(28)
    items = [[f"fact{rng.randrange(900)}" for _ in range(20)] for _ in range(5)]
    texts = [items[0] if k % 3 == 0 else sentence(rng, 20) for k in range(600)] + [sentence(rng, 50) + items[0] + sentence(rng, 50)]
    docs = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)], "item_id long, text string")
    found = {(r.id, r.item_id) for r in decontamination.benchmark_matches(docs, bench).collect()}
    assert found == {(k, 0) for k in range(0, 601, 3)}


def test_common_words_is_the_longest_common_subsequence():
    rng = random.Random(1)
    for _ in range(50):
        a, b = ([rng.randrange(5) for _ in range(rng.randrange(1, 12))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        assert decontamination.common_words(a, b) == best[-1][-1]


def test_mix_reaches_its_targets(spark):
    rng = random.Random(4)
    rows = [(k, "w " * rng.randrange(0, 20), rng.choice(["a", "a", "a", "b", "c", None])) for k in range(3000)]
    docs = spark.createDataFrame([*rows, (5000, None, "a"), (None, "x y", "zz")], "doc_id long, text string, source string")
    plan = mixing.mixing_plan(docs).toPandas()
    assert len(plan) == 3002
    by_source = plan.assign(taken=plan["size"] * plan.copies).groupby(["source_size", "target"], as_index=False).taken.sum()
    assert len(by_source) == 5 and abs(by_source.target.sum() - plan["size"].sum()) < 1e-6
    assert ((by_source.taken - by_source.target).abs() <= 12).all() and (by_source.target <= 3 * by_source.source_size + 1e-9).all()
    assert plan.copies.between(0, 3).all()
    mixed = mixing.mix_documents(docs).toPandas()
    assert mixed.mix_time.is_monotonic_increasing and mixed.mix_time.max() < 1.1
    assert mixing.mixing_plan(docs.limit(0)).count() == 0


def test_embedding_groups_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((40, 24))
    vectors = [c + rng.standard_normal(24) * rng.choice([0.05, 0.2, 0.3]) for c in centres for _ in range(6)]
    vectors += [vectors[0], vectors[0] * 2, np.zeros(24)]
    rows = [(k, [float(x) for x in v], "n") for k, v in enumerate(vectors)]
    rows += [(900, None, "n"), (901, [], "n"), (902, [1.0, None] * 12, "n"), (903, [float("nan")] * 24, "n"), (904, [1.0, 2.0], "n")]
    found = embedding_duplicates.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, cell string"))
    unit = np.array(vectors[:-1]) / np.linalg.norm(vectors[:-1], axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    group = np.arange(len(unit))
    for _ in range(len(unit)):
        group = np.where(near, group[None, :], len(unit)).min(1)
    want = {k: (int(near[k].sum()) - 1, int(group[k])) for k in range(len(unit))}
    want |= {k: (0, k) for k in (len(unit), 900, 901, 902, 903, 904)}
    assert {r.id: (r.n_links, r.component_id) for r in found.collect()} == want


def test_lattice_points_are_nearest():
    steps = embedding_duplicates.lattice_neighbours()
    assert len(steps) == 240 and np.allclose((steps ** 2).sum(1), 2)
    x = np.random.default_rng(0).standard_normal((300, 8)) * 2
    home = embedding_duplicates.lattice_points(x)
    assert (((x - home) ** 2).sum(1)[:, None] <= ((x[:, None] - home[:, None] - steps) ** 2).sum(2) + 1e-9).all()


def test_licence_notices_and_phrases(spark):
    rows = [(1, "Licensed under the GNU Lesser General Public License, version 3. All rights reserved."), (2, "CC BY-NC 4.0, cc\nby; license"),
            (3, None), (4, ""), (5, "SPDX-License-Identifier: Apache-2.0"), (6, "mit der Zeit"), (7, "General public licenses accc by")]
    found = {r.id: r for r in licenses.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].labels == "gpl,lgpl,reserved" and found[1].base_labels == "gpl,reserved"
    assert (found[1].n_words, found[1].n_base, found[1].first_word, found[1].last_word) == (13, 2, 5, 10)
    assert found[2].n_base == 2 and "cc-by-nc" in found[2].labels
    assert (found[3].n_words, found[3].first_word, found[3].labels, found[3].score) == (0, None, "", 0.0)
    assert found[5].labels == "apache-2.0" and found[5].score == 1.0
    assert found[4].labels == found[6].labels == found[7].labels == ""


@pytest.mark.parametrize(("notice", "label"), [
    ("This work is in the public domain", "public-domain"), ("(c) 2021 Acme", "copyright"), ("CC0 1.0", "cc0-1.0"), ("WTFPL", "wtfpl"),
    ("licensed under the AGPLv3", "agpl-3.0"), ("Creative Commons Attribution 4.0 International License", "cc-by"),
    ("see https://www.apache.org/licenses/LICENSE-2.0.txt", "apache-2.0"), ("released under the\nMIT licence", "mit")])
def test_each_notice_is_found_on_its_own(spark, notice, label):
    rows = [(1, "accounts"), (2, notice), (3, notice + " and so on")]
    found = licenses.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.labels for r in sorted(found)] == ["", label, label]


@settings(max_examples=400, deadline=None)
@given(st.sampled_from(licenses.signature_rules()).flatmap(lambda r: st.tuples(st.just(r[0]), st.from_regex(r[2], fullmatch=True))))
def test_every_match_of_a_rule_holds_its_keywords(rule_and_match):
    lists, match = rule_and_match
    assert all(any(word in match for word in keywords.split("|")) for keywords in lists)


def test_notices_inside_surer_ones_are_suppressed():
    rules = [(("a",), "long", re.compile("a b c"), 0.9), (("a",), "part", re.compile("b|d"), 0.5), (("z",), "other", re.compile("a"), 0.5)]
    assert licenses.detections("d a b c b", rules, {"a"}) == [(0, 1, "part", 0.5), (2, 7, "long", 0.9), (8, 9, "part", 0.5)]
    assert len(licenses.detections("a b c d " * 50000, rules, {"a"})) == 100000


def test_page_layout():
    page = ("<head><title>t</title></head><p>One &amp; two<br>three<p>four<div style='display:NONE'>no</div><ul><li>a<li>b<ul><li>c</ul></ul>"
            "<ol start=3><li>x<li>y</ol><table><tr><th>Name<th>Age<tr><td>Alexander<td>4</table><script>no</script><pre>i\n  j</pre>end")
    assert page_text.visible_text(page) == (
        "One & two\nthree\n\nfour\n\n- a\n- b\n  - c\n\n3. x\n4. y\n\nName       Age\nAlexander  4\n\ni\n  j\n\nend")


@pytest.mark.parametrize(("html", "text"), [
    ("<head><title>T</title><h1>Hello</h1><p>there", "Hello\n\nthere"),
    ("<html><head><meta charset=utf-8><title>T</title>\nHello <b>there</b>", "Hello there"),
    ("<head><noscript><img src=x>no</noscript><title>T</title></head><body>Hello", "Hello"),
    ("<table><tr><form><td>a</td><td>b</td></form></tr><tr><td>c<td>d</table>", "a  b\nc  d"),
    ("<table><form><tr><td>a<td>b<tr><td>c<td>d</form></table>", "a  b\nc  d"),
    ("<table>one <i>two</i><tr>three<td>a</td><td>b</td></tr></table>", "one twothree\na  b"),
    ("<table><tr><td rowspan=2>ab<td>c<td>d<tr><td>e<td>f<tr><td>g<td>h</table>", "ab  c  d\n    e  f\ng   h"),
    ("<table><tr><td colspan=2>wide cell<td>x<tr><td>a<td>b<td>c</table>", "wide cell  x\na  b  c"),
    ("<table><tr><td colspan=2>ab<td>x<tr><td>one<td>two<td>c<tr><td rowspan=0>r<td>s<tr><td>t</table>", "ab        x\none  two  c\nr    s\n     t"),
])
def test_text_outside_its_proper_place_is_kept(html, text):
    assert page_text.visible_text(html) == text


@pytest.mark.parametrize(("html", "text"), [
    ("<table><tr><td>a" * 5000, " ".join("a" * 5000)),
    ("<div>" * 100000 + "deep" + "</b></div>" * 100000 + "<p>end", "deep\n\nend"),
    ("<table>" + "<tr><td rowspan=9999>a" * 5000 + "</table>", None),
])
def test_deep_and_wide_pages_take_seconds(html, text):
    begun = time.monotonic()
    found = page_text.visible_text(html)
    assert text is None or found == text
    assert time.monotonic() - begun < 30


def test_pages_of_any_kind(spark):
    deep = "<div>" * 5000 + "deep" + "</b>" * 10
    rows = [(1, None), (2, ""), (3, deep), (4, "<p hidden>x"), (5, "a < b <!-- c --> <![CDATA[d]]> &lt;e&gt;"), (None, "z")]
    found = {r.id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, html string")).collect()}
    assert (found[1], found[2], found[3], found[4], found[None]) == (None, "", "deep", "", "z")
    assert re.match(r"a < b.*<e>$", found[5])


def test_crowded_cells_lose_no_links(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "SCALE", 0.02)             # all vectors share one cell
    monkeypatch.setattr(embedding_duplicates, "TABLES", 1)
    monkeypatch.setattr(embedding_duplicates, "NEIGHBOURS", 0)
    monkeypatch.setattr(embedding_duplicates, "WINDOW", 4)
    monkeypatch.setattr(embedding_duplicates, "BLOCK_ROWS", 50)
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")  # no cell arrives whole
    try:
        test_embedding_groups_match_brute_force(spark)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
