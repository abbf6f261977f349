"""From raw documents to a training mix, in stages that are each written before the next one reads them.

``run`` applies the stages to the ``documents`` table of a folder; ``STAGES``
lists them by name.  A stage takes ``(spark, docs, root)`` and returns the
documents it keeps, with their columns; the last one returns the mix.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from marketlens.llm import decontamination, mixing, near_duplicates, repeated_lines, toxicity
from marketlens.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that a tagger trained on the labelled ones finds toxic."""
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~toxicity.held_out())
    return toxicity.drop_toxic(docs, toxicity.train_toxicity(docs, labels))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut runs of lines that an earlier text already holds."""
    return repeated_lines.drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that hold items of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat and order the documents so that every source reaches its target weight."""
    return mixing.mix_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_deduplication", drop_repeated_lines),
    ("near_deduplication", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of ``root``; results are kept in a new folder of the shared work folder."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
