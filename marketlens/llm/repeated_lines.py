"""Removal of repeated runs of lines.

All suffixes of the documents' line sequences are grouped by their first line,
then by their first two to five lines: prefix doubling joins the group of a
suffix with the group of the suffix that many lines later.  A suffix that
shares its group with an earlier one starts a repeated run.  Suffixes whose
group has no second member leave after the round, so later rounds carry only
what is still repeated.  Neighbouring repeated pieces join into maximal runs,
and every copy of a run but the first is removed.

A run counts if it holds at least five words.  Each of its lines then lies in a
piece of the run that has five lines at most and five words at least, so longer
pieces would decide nothing new.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.columns import free_name
from marketlens.session import ensure_checkpoint_dir

#: Words a repeated run needs to count; shorter ones ("The end.") repeat by chance.
MIN_WORDS = 5
#: How pieces of two to five lines are put together from two shorter ones.
PIECES = {2: (1, 1), 3: (2, 1), 4: (2, 2), 5: (4, 1)}


def _suffixes(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per line that is not blank: its place among them, its place in the text, name and words."""
    lines = F.filter(F.transform(F.split(F.col(text_col).cast("string"), "\n"),
                                 lambda x, i: F.struct(i.alias("row"), F.trim(x).alias("line"))),
                     lambda x: x["line"] != "")
    return (docs.select(F.col(id_col).cast("long").alias("id"), F.posexplode(lines).alias("at", "x"))
            .where("id is not null")
            .select("id", "at", F.col("x.row").alias("row"), F.xxhash64("x.line").alias("name"),
                    F.regexp_count("x.line", F.lit(r"\S+")).alias("words")))


def _shared(suffixes: DataFrame) -> DataFrame:
    """The suffixes that are not alone in their group, each with whether an earlier one has the same start."""
    groups = (suffixes.groupBy("name").agg(F.min(F.struct("id", "at")).alias("first"), F.max(F.struct("id", "at")).alias("last"))
              .where("first <> last").drop("last"))
    return (suffixes.join(groups, "name")
            .withColumn("late", F.struct("id", "at") > F.col("first")).drop("first"))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, row)``: the places, from 0, of the lines to remove from each text.

    A line goes when it lies in a run of consecutive lines that holds at least
    five words and occurs earlier: in a document with a smaller id, or further
    up in the same one.  Lines are compared without the white space around
    them, and blank lines are passed over.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    shared = {1: _shared(_suffixes(docs, id_col, text_col)).checkpoint()}
    rows = shared[1].select("id", "at", "row")
    counts = F.col("late") & (F.col("words") >= MIN_WORDS)
    gone = shared[1].where(counts).select("id", "at")
    for size, (front, back) in PIECES.items():
        further = shared[back].select("id", (F.col("at") - front).alias("at"), F.col("name").alias("name2"),
                                      F.col("words").alias("words2"))
        longer = shared[front].join(further, ["id", "at"]).select(
            "id", "at", F.xxhash64("name", "name2").alias("name"), (F.col("words") + F.col("words2")).alias("words"))
        shared[size] = _shared(longer).checkpoint()
        piece = F.explode(F.sequence(F.col("at"), F.col("at") + size - 1)).alias("at")
        gone = gone.union(shared[size].where(counts).select("id", piece))
    return rows.join(gone.distinct(), ["id", "at"]).select("id", "row").distinct()


def _without_lines():
    def strip(text: pa.Array, gone: pa.Array) -> pa.Array:
        out = []
        for value, rows in zip(text, gone, strict=True):
            value, rows = value.as_py(), rows.as_py()
            if value is not None and rows:
                drop = set(rows)
                value = "\n".join(x for i, x in enumerate(value.split("\n")) if i not in drop)
            out.append(value)
        return pa.array(out, pa.string())

    return strip


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        removed_col: str | None = None) -> DataFrame:
    """``docs`` with repeated runs of lines cut from the text, all rows and columns kept.

    ``removed_col`` names an optional column for the number of lines removed.
    A null text stays null, and rows without an id are left as they are.  Rows
    that repeat an id are one document whose lines do not count as copies of
    each other.
    """
    cut_id, cut_rows = free_name(docs, "cut_id"), free_name(docs, "cut_rows")
    gone = (repeated_lines(docs, id_col, text_col).groupBy(F.col("id").alias(cut_id))
            .agg(F.collect_list("row").alias(cut_rows)))
    strip = F.arrow_udf(_without_lines(), "string")
    out = docs.join(gone, F.col(id_col) == F.col(cut_id), "left").withColumn(text_col, strip(F.col(text_col), F.col(cut_rows)))
    if removed_col:
        out = out.withColumn(removed_col, F.coalesce(F.size(cut_rows), F.lit(0)))
    return out.drop(cut_id, cut_rows)


def line_deduplication(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that earlier text already holds, and how many were removed."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs, removed_col="n_removed").select("doc_id", "n_removed", "text")
