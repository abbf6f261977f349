"""CSV upload ingestion, snapshots and streaming jobs."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import re
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.operators import services
from marketlens.sources import uploads
from marketlens.sources.tables import load_marketplace
from marketlens.streaming import running
from tests.conftest import same_rows

MISSING = {"", "n/a", "na", "null", "nan"}


def _cell(text):
    text = text.strip(" \t\n\r\f\v")
    return None if text.lower() in MISSING else text


def _int(text):
    m = re.fullmatch(r"([+-]?\d+)(\.0*)?", text or "")
    return int(m.group(1)) if m else None


def _float(text):
    return float(text) if text and re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text) else None


def _time(text):
    for fmt in ("%Y-%m-%d %H:%M:%S", "%m/%d/%Y %H:%M"):
        try:
            return dt.datetime.strptime(text or "", fmt)
        except ValueError:
            pass
    return None


def brute_force(root, table, columns):
    """Independent plain-Python parse of every uploaded file of ``table``."""
    con = duckdb.connect()
    files = con.execute("SELECT batch_id, content FROM read_parquet(?) WHERE table_name = ?",
                        [f"{root}/upload_batches.parquet", table]).fetchall()
    out = []
    for batch_id, content in files:
        records = list(csv.reader(io.StringIO(content, newline="")))
        header = [re.sub(r"[ -]", "_", h.strip().lower()) for h in records[0]]
        line = 0
        for rec in records[1:]:
            if not any(c.strip() for c in rec):
                continue
            line += 1
            row = [batch_id, line]
            for name, kind in columns.items():
                raw = _cell(rec[header.index(name)]) if name in header and header.index(name) < len(rec) else None
                row.append({"bigint": _int, "double": _float, "timestamp": _time, "string": lambda v: v}[kind](raw))
            out.append(tuple(row))
    return out


@pytest.mark.parametrize("which", ["sf0001", "sf001", "odd"])
def test_order_uploads_match_plain_parse(spark, request, which):
    root = request.getfixturevalue(which)
    got = uploads.ingest_order_uploads(load_marketplace(spark, root, ["uploads"]).uploads).collect()
    same_rows(got, brute_force(root, "orders", uploads.ORDER_COLUMNS))


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_member_uploads_match_plain_parse(spark, request, which):
    root = request.getfixturevalue(which)
    got = uploads.ingest_member_uploads(load_marketplace(spark, root, ["uploads"]).uploads).collect()
    same_rows(got, brute_force(root, "users", uploads.MEMBER_COLUMNS))


def test_messy_file(spark):
    # Made-up upload: odd headers, a blank-named index column, quoting and bad cells.
    content = (',ID , Status,Worker-Username,Commission,Created At\n'
               '0,12.0, completed ,"w ""x""",N/A,01/31/2024 14:05\n'
               '\n'
               '1,x,CANCELLED\t,"w,1",12.5,not a date\n'
               '2,7,"multi\nline",w2,3e1,2024-02-30 10:00:00\n')
    df = spark.createDataFrame([(9, "orders", content)], "batch_id bigint, table_name string, content string")
    rows = uploads.ingest_order_uploads(df).orderBy("line").collect()
    assert [r.line for r in rows] == [1, 2, 3]
    assert rows[0].id == 12 and rows[0].status == "completed" and rows[0].worker_username == 'w "x"'
    assert rows[0].commission is None and rows[0].created_at == dt.datetime(2024, 1, 31, 14, 5)
    assert rows[1].id is None and rows[1].status == "CANCELLED" and rows[1].worker_username == "w,1"
    assert rows[1].created_at is None and rows[1].category is None
    assert rows[2].status == "multi\nline" and rows[2].commission == 30.0 and rows[2].created_at is None


def test_snapshot_job_round_trip(spark, sf0001):
    got = {r.name: r.rows for r in jobs.snapshot_save_restore(spark, sf0001).collect()}
    con = duckdb.connect()
    for table in ["service_orders", "members", "worker_profiles", "reviews", "service_categories"]:
        assert got[table] == con.execute(f"SELECT count(*) FROM read_parquet('{sf0001}/{table}.parquet')").fetchone()[0]
    assert got["exec_kpis"] == got["workforce_kpis"] == got["customer_kpis"] == 1


def _split_into_files(spark, root, table, parts):
    """Write ``table`` as ``parts`` separate files in a fresh folder, ordered by arrival."""
    folder = tempfile.mkdtemp(prefix="arrivals-")
    df = spark.read.parquet(f"{root}/{table}.parquet").withColumn("_slot", F.monotonically_increasing_id() % parts)
    files = []
    for i in range(parts):
        path = os.path.join(folder, f"part{i}")
        df.where(F.col("_slot") == i).drop("_slot").coalesce(1).write.parquet(path)
        files.append(path)
    return folder, files


def test_stream_restarts_without_loss_or_double_count(spark, odd):
    _, parts = _split_into_files(spark, odd, "service_orders", 3)
    inbox = tempfile.mkdtemp(prefix="inbox-")
    state = running.StreamPaths.under(tempfile.mkdtemp(prefix="state-"))
    schema = spark.read.parquet(parts[0]).schema

    def deliver(i):
        src = [f for f in os.listdir(parts[i]) if f.endswith(".parquet")][0]
        os.link(os.path.join(parts[i], src), os.path.join(inbox, f"batch{i}.parquet"))

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(inbox)
        return running.stream_service_revenue(spark, stream, state).collect()

    deliver(0)
    run()
    deliver(1)
    deliver(2)
    run()
    final = run()
    whole = load_marketplace(spark, odd, ["orders"])
    same_rows(final, services.service_revenue_cancel(whole).collect())


@pytest.mark.parametrize("job,batch", [
    (jobs.stream_service_revenue, lambda ds: services.service_revenue_cancel(ds)),
])
def test_stream_jobs_equal_batch_results(spark, odd, job, batch):
    ds = load_marketplace(spark, odd)
    same_rows(job(spark, odd).collect(), batch(ds).collect())
    same_rows(job(spark, odd).collect(), batch(ds).collect())


def test_stream_upload_ingest_equals_batch_and_is_exactly_once(spark, odd):
    first = jobs.stream_upload_ingest(spark, odd).collect()
    again = jobs.stream_upload_ingest(spark, odd).collect()
    expected = uploads.ingest_order_uploads(load_marketplace(spark, odd, ["uploads"]).uploads).collect()
    same_rows(first, expected)
    same_rows(again, expected)


def test_long_cells_and_open_quotes_do_not_fail_a_file(spark):
    # Invented uploads: one cell of 200,000 characters, and one quote that is never closed.
    long = "id,status,category\n1,COMPLETED," + "x" * 200_000 + "\n2,PENDING,y\n"
    unclosed = 'id,status\n3,"COMPLETED\n' + "4,PENDING\n" * 30_000
    files = spark.createDataFrame([(1, "a.csv", "orders", long), (2, "b.csv", "orders", unclosed)],
                                  "batch_id long, file_name string, table_name string, content string")
    records = uploads.csv_records(files).collect()
    assert sorted((r.batch_id, r.line, len(r.cells)) for r in records) == [(1, 1, 3), (1, 2, 3), (2, 1, 2)]
    assert max(len(c) for r in records for c in r.cells) > 200_000


def test_uploads_merge_into_stored_orders(spark):
    # Made-up uploads: file 2 is newer than file 1; order 10 is stored twice.
    head = "id,status,client_username,created_at,commission\n"
    files = spark.createDataFrame([
        (1, "orders", dt.datetime(2025, 1, 1), head + "10,PENDING,c,2024-01-01 00:00:00,5\n11,PENDING,c,2024-01-01 00:00:00,5\n,X,c,2024-01-01 00:00:00,1\n"),
        (2, "orders", dt.datetime(2025, 1, 2), head + "10,COMPLETED,c,2024-01-01 00:00:00,\n10,CANCELLED,c,2024-01-01 00:00:00,N/A\n12,X,,bad,1\n"),
        (3, "orders", dt.datetime(2025, 1, 3), head), (4, "users", dt.datetime(2025, 1, 3), "id\n1\n")],
        "batch_id long, table_name string, uploaded_at timestamp_ntz, content string")
    stored = spark.createDataFrame([(10, "PENDING", "urgent", 9.0), (10, "X", None, 8.0), (7, "X", None, 7.0), (None, "X", None, 6.0)],
                                   "id long, status string, urgency string, commission double")
    stored = stored.selectExpr("*", *[f"CAST(NULL AS {'timestamp_ntz' if t == 'timestamp' else t}) AS {c}"
                                      for c, t in uploads.ORDER_COLUMNS.items() if c not in stored.columns])
    folder = tempfile.mkdtemp(prefix="merge-")
    assert {tuple(r) for r in uploads.merge_order_uploads(stored, files, f"{folder}/a").collect()} == {
        (1, 3, 1, 1, 0, 1), (2, 3, 1, 1, 1, 0), (3, 0, 0, 0, 0, 0)}
    merged = spark.read.parquet(f"{folder}/a/orders")
    assert merged.columns == stored.columns
    same_rows(merged.select("id", "status", "urgency", "commission").collect(), [
        (10, "CANCELLED", "urgent", None), (10, "CANCELLED", None, None), (7, "X", None, 7.0), (None, "X", None, 6.0), (11, "PENDING", None, 5.0)])
    assert {r.reason for r in spark.read.parquet(f"{folder}/a/rejected").collect()} == {"no id", "no client_username, no created_at"}
    uploads.merge_order_uploads(merged, files, f"{folder}/b")
    same_rows(spark.read.parquet(f"{folder}/b/orders").collect(), merged.collect())
