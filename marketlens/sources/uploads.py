"""Ingest uploaded CSV files (rows of ``upload_batches``) into typed order and member rows.

Each upload row holds a whole file.  Splitting a file into records is the one
step Spark's column functions cannot express (quoted fields may hold commas
and newlines), so a small Arrow-batched helper runs Python's ``csv`` reader
per file inside the tasks and emits one row per record with the file's header.
Everything after that stays in Spark: header names are normalised, cells are
trimmed, missing-value markers become NULL, and numbers and dates are parsed
with strict patterns so that a bad cell becomes NULL instead of failing the
file.  Parsing is per file, so files are spread over tasks; a single file is
read by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import clean
from marketlens.session import ensure_checkpoint_dir

RECORD_SCHEMA = "batch_id bigint, line bigint, header array<string>, cells array<string>"

# Cell texts (compared case-insensitively after trimming) that mean "no value".
MISSING_MARKERS = ["", "n/a", "na", "null", "nan"]

# Typed columns of the ingested tables, in output order.
ORDER_COLUMNS = {"id": "bigint", "status": "string", "category": "string", "client_username": "string",
                 "worker_username": "string", "commission": "double", "latitude": "double",
                 "longitude": "double", "created_at": "timestamp", "completed_at": "timestamp"}
# Columns that every stored order has.
REQUIRED_COLUMNS = ["id", "client_username", "created_at"]
MEMBER_COLUMNS = {"id": "bigint", "username": "string", "name": "string", "role": "string",
                  "governorate": "string", "date_joined": "timestamp", "phone": "string"}

_CHUNK = 10000


def record_splitter(chunk: int = _CHUNK):
    """The per-task helper that splits each file into (batch_id, line, header, cells).

    It is built as a nested function so that it travels to the Python workers
    by value: the workers need only the standard library and pandas, not this
    package.  Blank records are skipped; output comes in chunks of ``chunk`` rows.
    """
    import csv as csv_module
    import io as io_module

    import pandas as pandas_module

    def split(batches):
        csv_module.field_size_limit(2**31 - 1)  # the reader's own limit would fail a file for one long cell
        for pdf in batches:
            out = {"batch_id": [], "line": [], "header": [], "cells": []}
            for batch_id, content in zip(pdf["batch_id"], pdf["content"]):
                if content is None:
                    continue
                reader = csv_module.reader(io_module.StringIO(content, newline=""))
                header = next(reader, None)
                if header is None:
                    continue
                line = 0
                for record in reader:
                    if not any(cell.strip() for cell in record):
                        continue
                    line += 1
                    out["batch_id"].append(int(batch_id))
                    out["line"].append(line)
                    out["header"].append(header)
                    out["cells"].append(record)
                    if len(out["line"]) >= chunk:
                        yield pandas_module.DataFrame(out)
                        out = {k: [] for k in out}
            if out["line"]:
                yield pandas_module.DataFrame(out)

    return split


def csv_records(uploads: DataFrame) -> DataFrame:
    """One row per non-blank record of every uploaded file: (batch_id, line, header, cells)."""
    return uploads.select("batch_id", "content").mapInPandas(record_splitter(), RECORD_SCHEMA)


def normalize_header(name: Column) -> Column:
    """Trimmed, lower-cased header name with spaces and hyphens turned into '_'."""
    return F.regexp_replace(F.lower(clean(name)), r"[ \-]", "_")


def cell_text(cell: Column) -> Column:
    """Trimmed cell text, NULL for a missing-value marker.

    Most cells begin and end with a visible character and are longer than any
    marker, which costs less to see than trimming and comparing them.
    """
    visible = (F.ascii(cell) > 32) & (F.ascii(F.substring(cell, -1, 1)) > 32)
    text = clean(cell)
    return (F.when(visible & (F.octet_length(cell) > max(map(len, MISSING_MARKERS))), cell)
            .when(~F.lower(text).isin(MISSING_MARKERS), text))


def parse_integer(text: Column) -> Column:
    """Integer text, or an integer-valued decimal such as '123.0'; otherwise NULL."""
    return F.regexp_extract(text, r"^([+-]?\d+)(\.0*)?$", 1).try_cast("bigint")   # '' without a match, which is no number


def parse_decimal(text: Column) -> Column:
    """Plain decimal text (optionally with an exponent); otherwise NULL."""
    return F.when(text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), text.try_cast("double"))


def parse_timestamp(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' or 'MM/dd/yyyy HH:mm' as a zone-less timestamp; otherwise NULL."""
    iso = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{2}):(\d{2})$"
    us = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$"

    def part(pattern: str, i: int) -> Column:
        return F.regexp_extract(text, pattern, i).try_cast("int")

    return (F.when(text.rlike(iso), F.try_make_timestamp_ntz(part(iso, 1), part(iso, 2), part(iso, 3),
                                                             part(iso, 4), part(iso, 5), part(iso, 6)))
            .when(text.rlike(us), F.try_make_timestamp_ntz(part(us, 3), part(us, 1), part(us, 2),
                                                           part(us, 4), part(us, 5), F.lit(0))))


_PARSERS = {"bigint": parse_integer, "double": parse_decimal, "timestamp": parse_timestamp,
            "string": lambda c: c}


def typed_rows(records: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Map records to the named typed columns by normalised header name; absent columns are NULL."""
    names = F.transform("header", normalize_header)
    out = [F.col("batch_id"), F.col("line")]
    for name, kind in columns.items():
        pos = F.array_position(names, F.lit(name)).cast("int")
        raw = F.when(pos > 0, F.try_element_at(F.col("cells"), pos))
        out.append(_PARSERS[kind](cell_text(raw)).alias(name))
    return records.select(*out)


def ingest_order_uploads(uploads: DataFrame) -> DataFrame:
    """Typed order rows of every uploaded orders file, keyed by (batch_id, line)."""
    files = uploads.where(F.col("table_name") == "orders")
    return typed_rows(csv_records(files), ORDER_COLUMNS)


def ingest_member_uploads(uploads: DataFrame) -> DataFrame:
    """Typed member rows of every uploaded users file, keyed by (batch_id, line)."""
    files = uploads.where(F.col("table_name") == "users")
    return typed_rows(csv_records(files), MEMBER_COLUMNS)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and return the table as read back."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def merge_order_uploads(orders: DataFrame, uploads: DataFrame, folder: str) -> DataFrame:
    """Merge every uploaded orders file into ``orders``; returns what became of each file's records.

    A record without an id, client or creation time is rejected.  Of the others
    with one id, the one uploaded last wins: it replaces the uploaded columns of
    every stored row with that id, or becomes a new row.  ``folder`` receives
    the merged ``orders`` and the ``rejected`` records with a reason.

    One row per file: ``records`` and how many were ``rejected``, ``superseded``
    by a later record, ``updated`` a stored order or were ``inserted``.
    """
    ensure_checkpoint_dir(orders.sparkSession)
    files = uploads.where(F.col("table_name") == "orders").select("batch_id", "uploaded_at")
    gaps = F.concat_ws(", ", *[F.when(F.col(c).isNull(), F.lit(f"no {c}")) for c in REQUIRED_COLUMNS])
    records = ingest_order_uploads(uploads).join(files, "batch_id").withColumn("reason", gaps).checkpoint()
    records.where("reason <> ''").write.parquet(f"{folder}/rejected")

    columns = [c for c in ORDER_COLUMNS if c != "id"]
    newest = (records.where("reason = ''").groupBy("id")
              .agg(F.max(F.struct("uploaded_at", "batch_id", "line", *columns)).alias("r")).select("id", "r.*"))
    stored = orders.select("id").join(newest.select("id"), "id", "left_semi").distinct().withColumn("is_stored", F.lit(True))
    winners = newest.join(stored, "id", "left").withColumn("is_stored", F.col("is_stored").isNotNull()).checkpoint()
    update = winners.select("id", F.struct(*columns).alias("new"))
    kept = orders.join(update, "id", "left").select(
        *[F.when(F.col("new").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
          for c in orders.columns])
    added = winners.where("not is_stored").select("id", *columns)
    kept.unionByName(added, allowMissingColumns=True).write.parquet(f"{folder}/orders")

    read = records.groupBy("batch_id").agg(F.count(F.lit(1)).alias("records"), F.count_if(F.col("reason") != "").alias("rejected"))
    won = winners.groupBy("batch_id").agg(F.count_if("is_stored").alias("updated"), F.count_if(~F.col("is_stored")).alias("inserted"))
    counts = files.join(read, "batch_id", "left").join(won, "batch_id", "left").na.fill(0)
    return counts.select("batch_id", "records", "rejected",
                         (F.col("records") - F.col("rejected") - F.col("updated") - F.col("inserted")).alias("superseded"),
                         "updated", "inserted")
