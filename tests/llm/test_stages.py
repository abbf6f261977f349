"""The stages of a corpus pipeline on tables with odd column names, and mixes that do not depend on partitions."""

from __future__ import annotations

import random

import pytest

from marketlens.llm import decontamination, mixing, near_duplicates, repeated_lines


def texts() -> list[tuple]:
    """Invented documents of uneven sources, with copies, a null and an empty text."""
    rng = random.Random(11)
    rows = [(i, " ".join(f"w{rng.randrange(900)}" for _ in range(rng.randrange(5, 120))), "abc"[min(i % 7, 2)]) for i in range(300)]
    rows += [(300 + i, rows[i][1], None) for i in range(20)] + [(400, None, "a"), (401, "", "b")]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(texts(), "doc_id long, text string, source string")


def test_mixes_agree_whatever_the_partitions(spark, docs):
    before, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for parts in (3, 8, 12):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            found.append(sorted(map(tuple, mixing.mixing_plan(docs.repartition(parts)).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1] == found[2] and len(found[0]) == len(texts())


def test_mix_spends_its_budget_in_the_order_of_time(docs):
    plan = mixing.mixing_plan(docs).toPandas()
    targets = plan.groupby(plan["target"])["target"].first()
    taken = (plan["copies"] * plan["size"]).groupby(plan["target"]).sum()
    assert abs(taken.sum() - targets.sum()) <= plan["size"].max() / 2
    assert (abs(taken - targets) <= plan["size"].max()).all()
    assert plan["copies"].max() <= 3


def test_helper_columns_never_clash(spark, docs):
    names = ["extra_id", "cut_id", "cut_rows", "hit_id", "Mix_ID", "mix_times", "mix_round", "mix_time", "id", "name", "row", "size"]
    odd = docs.selectExpr("*", *[f"{i} AS `{n}`" for i, n in enumerate(names)])
    benchmark = spark.createDataFrame([(1, texts()[5][1])], "item_id long, text string")
    for stage in (repeated_lines.drop_repeated_lines, near_duplicates.drop_near_duplicates,
                  lambda d: decontamination.drop_contaminated(d, benchmark)):
        kept = stage(odd)
        assert kept.columns == odd.columns
        assert sorted(map(repr, kept.select(*docs.columns).collect())) == sorted(map(repr, stage(docs).collect()))
    assert mixing.mix_documents(odd).columns == [*odd.columns, "mix_round_", "mix_time_"]
    assert mixing.mix_documents(odd).count() == mixing.mix_documents(docs).count()
