"""Integrity checks of the marketplace tables: repeated keys, links that lead nowhere, impossible times.

The bad keys of a check are found first, from distinct keys, and saved.  Each
table is then read in full only once, to pick out the rows that hold a bad key.
Up to ``SENT_KEYS`` bad keys go to the rows, so that whole rows stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marketlens.functions import clean
from marketlens.functions import sql as q
from marketlens.session import ensure_checkpoint_dir
from marketlens.sources.tables import TABLE_FILES, Marketplace

# The column that names each row of a table.
KEYS = {"orders": "id", "members": "id", "workers": "user_id", "reviews": "id"}
# Links between tables: check, table and column, and the table and column that must hold the value.
LINKS = [("unknown_client", "orders", "client_username", "members", "username"),
         ("unknown_worker", "orders", "worker_username", "workers", "username"),
         ("unknown_service", "orders", "category", "categories", "name"),
         ("unknown_member", "workers", "user_id", "members", "id"),
         ("unknown_order", "reviews", "order_id", "orders", "id")]
REPEATED, EARLY = "repeated_key", "completed_too_early"
#: Bad keys of one check that are sent to every task; with more, the table's rows are shuffled by key.
SENT_KEYS = 2_000_000


def _values(table: DataFrame, column: str) -> DataFrame:
    text = isinstance(table.schema[column].dataType, StringType)
    return table.select((clean(column) if text else F.col(column)).alias("value")).where("value is not null")


def _bad_values(ds: Marketplace, table: str) -> dict[str, tuple[str, DataFrame]]:
    """Per check of ``table``: the column it looks at and the distinct values that fail."""
    rows, key = getattr(ds, table), KEYS[table]
    found = {REPEATED: (key, _values(rows, key).groupBy("value").count().where("count > 1").select("value"))}
    for check, source, column, target, target_column in LINKS:
        if source == table:
            known = _values(getattr(ds, target), target_column).distinct()
            found[check] = (column, _values(rows, column).distinct().join(known, "value", "left_anti"))
    return found


def failing_rows(ds: Marketplace) -> DataFrame:
    """``(check_name, table_name, record)``: every failing row as JSON, once for each check it fails.

    Text is compared trimmed with its case kept, and a NULL never fails.
    """
    ds.require(*KEYS, "categories")
    ensure_checkpoint_dir(ds.orders.sparkSession)
    parts = []
    for table in KEYS:
        rows = getattr(ds, table)
        marked, failed = rows.select(F.struct("*").alias("row")), []
        for check, (column, bad) in _bad_values(ds, table).items():
            value: Column = F.col(f"row.{column}")
            value = clean(value) if isinstance(rows.schema[column].dataType, StringType) else value
            bad = bad.withColumnRenamed("value", check).checkpoint()
            marked = marked.join(F.broadcast(bad) if bad.count() <= SENT_KEYS else bad, value == F.col(check), "left")
            failed.append(F.when(F.col(check).isNotNull(), F.lit(check)))
        if table == "orders":
            failed.append(F.when(F.col("row.completed_at") < F.col("row.created_at"), F.lit(EARLY)))
        parts.append(marked.select("row", F.explode(F.array_compact(F.array(*failed))).alias("check_name"))
                     .select("check_name", F.lit(TABLE_FILES[table]).alias("table_name"),
                             F.to_json("row", {"ignoreNullFields": "false"}).alias("record")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def audit_tables(ds: Marketplace, quarantine: str) -> DataFrame:
    """One row per check and table: ``checked`` and ``failed`` rows, also where nothing fails.

    The failing rows are written to ``quarantine``, a folder that must not exist yet.
    """
    failing_rows(ds).write.parquet(quarantine)
    spark = ds.orders.sparkSession
    failed = (spark.read.parquet(quarantine).groupBy("check_name", "table_name")
              .agg(F.count(F.lit(1)).alias("failed")))
    checks = [(REPEATED, t) for t in KEYS] + [(check, t) for check, t, *_ in LINKS] + [(EARLY, "orders")]
    out = None
    for table in KEYS:
        names = F.array(*[F.lit(check) for check, t in checks if t == table])
        rows = (getattr(ds, table).agg(F.count(F.lit(1)).alias("checked"))
                .select(F.explode(names).alias("check_name"), F.lit(TABLE_FILES[table]).alias("table_name"), "checked"))
        out = rows if out is None else out.unionByName(rows)
    return (out.join(failed, ["check_name", "table_name"], "left")
            .select("check_name", "table_name", "checked", F.coalesce("failed", F.lit(0)).alias("failed")))


# Equivalent DuckDB SQL ----------------------------------------------------------

def _repeated_sql(table: str, key: str) -> str:
    return (f"SELECT '{REPEATED}', '{table}', count(*), count(*) FILTER (WHERE {key} IN "
            f"(SELECT {key} FROM {table} GROUP BY 1 HAVING count(*) > 1)) FROM {table}")


def _link_sql(check: str, table: str, column: str, target: str, target_column: str) -> str:
    def key(name: str) -> str:
        return name if name.endswith("id") else q.t(name)
    return (f"SELECT '{check}', '{table}', count(*), count(*) FILTER (WHERE {column} IS NOT NULL AND {key(column)} NOT IN "
            f"(SELECT {key(target_column)} FROM {target} WHERE {target_column} IS NOT NULL)) FROM {table}")


AUDIT_TABLES_SQL = "\nUNION ALL\n".join(
    [_repeated_sql(TABLE_FILES[t], key) for t, key in KEYS.items()]
    + [_link_sql(check, TABLE_FILES[t], column, TABLE_FILES[target], known) for check, t, column, target, known in LINKS]
    + [f"SELECT '{EARLY}', 'service_orders', count(*), count(*) FILTER (WHERE completed_at < created_at) FROM service_orders"])
