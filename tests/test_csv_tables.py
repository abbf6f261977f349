"""Reading marketplace tables from messy CSV files."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile

from marketlens.operators import services
from marketlens.sources.csv_tables import clean_cells, convert_csv_tables, load_csv_dataset, read_csv_table


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_messy_orders_file(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up orders: blank-named index column, odd headers, padding, markers and bad cells.
    path = _write(folder, "orders.csv",
                  ',ID, Status ,Category,Commission ,Created-At,Client Username,is_available\n'
                  '0,1, completed ,سباكة ,12.50,2024-01-05 10:00:00,c1,True\n'
                  '1,2.0,CANCELLED\t,سباكة,N/A,01/31/2024 14:05,c2,no\n'
                  '2,x,PENDING,"Paint, walls",3e1,not a date,"c,3",maybe\n'
                  '3,4,COMPLETED,🔧,7,2024-02-01,c4,1\n')
    df = read_csv_table(spark, path, "orders")
    assert df.columns == ["id", "status", "category", "commission", "created_at", "client_username", "is_available"]
    rows = {r.client_username: r for r in df.collect()}
    assert rows["c1"].id == 1 and rows["c1"].status == "completed" and rows["c1"].category == "سباكة"
    assert rows["c1"].commission == 12.5 and rows["c1"].is_available is True
    assert rows["c2"].id == 2 and rows["c2"].commission is None
    assert rows["c2"].created_at == dt.datetime(2024, 1, 31, 14, 5) and rows["c2"].is_available is False
    assert rows["c,3"].id is None and rows["c,3"].category == "Paint, walls" and rows["c,3"].created_at is None
    assert rows["c,3"].is_available is None and rows["c,3"].commission == 30.0
    assert rows["c4"].created_at == dt.datetime(2024, 2, 1) and rows["c4"].category == "🔧"


def test_phone_keeps_leading_zero_and_dataset_runs(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up tables.
    users = _write(folder, "users.csv", "id,username,phone,role\n1,c1,01012345678,client\n")
    orders = _write(folder, "orders.csv", "id,status,category,client_username,commission\n"
                                          "1,COMPLETED,a,c1,10\n2,CANCELLED,a,c1,5\n")
    ds = load_csv_dataset(spark, {"users": users, "orders": orders})
    assert ds.members.first().phone == "01012345678"
    row = services.service_revenue_cancel(ds).first()
    assert (row.category, row.total_orders, row.cancelled, row.cancel_rate, row.revenue) == ("a", 2, 1, 50.0, 15.0)


def test_header_only_file_is_empty(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = _write(folder, "ratings.csv", "id,stars,order_id\n")
    df = read_csv_table(spark, path, "ratings")
    assert df.count() == 0 and df.columns == ["id", "stars", "order_id"]


def test_exported_tables_come_back_unchanged(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up members with everything that CSV can garble.
    rows = [(1, 'say "hi", \\ then\nleave\r\nnow', "007", True, dt.datetime(2024, 1, 2, 3, 4, 5, 678901)), (1, " padded\t", "n/a", None, None),
            (None, "🔧 سباكة", "", False, dt.datetime(2024, 1, 2))]
    table = spark.createDataFrame(rows, "id long, name string, phone string, is_active boolean, date_joined timestamp_ntz")
    (table.write.option("header", True).option("escape", '"').option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
     .csv(f"{folder}/members"))
    report = convert_csv_tables(spark, {"members": f"{folder}/members"}, f"{folder}/out")
    loaded = spark.read.parquet(f"{folder}/out/members.parquet")
    assert loaded.dtypes == table.dtypes
    want = [rows[0], (1, "padded", None, None, None), (None, "🔧 سباكة", None, False, rows[2][4])]
    assert sorted(map(tuple, loaded.collect()), key=str) == sorted(want, key=str)
    assert {tuple(r) for r in report.collect()} == {
        ("members", "id", "bigint", 3, 2, 1), ("members", "name", "string", 3, 3, 3), ("members", "phone", "string", 3, 1, 1),
        ("members", "is_active", "boolean", 3, 2, 2), ("members", "date_joined", "timestamp_ntz", 3, 2, 2)}


def test_cleaning_cells_of_wide_tables_is_compiled(spark, capsys):
    # Made-up cells with white space, markers and other control characters at their ends.
    cells = {"a b": "a b", " \tx\r\n": "x", "سباكة ": "سباكة", "\x0bNull\x0c": None, "NaN": None, "n/a": None, "nan?": "nan?", "N/A N/A": "N/A N/A",
             "": None, "  ": None, "\x01abcdef": "\x01abcdef", "\u00a0abcdef\u00a0": "\u00a0abcdef\u00a0", "abcdef\n": "abcdef", "🔧": "🔧"}
    wide = spark.createDataFrame([tuple(cells)] * 2, ", ".join(f"c{i} string" for i in range(len(cells))))
    cleaned = clean_cells(wide)
    assert [tuple(r) for r in cleaned.collect()] == [tuple(cells.values())] * 2
    clean_cells(spark.range(9).selectExpr(*[f"string(id + {i}) AS c{i}" for i in range(40)])).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000   # bytes; the JVM only interprets longer methods
