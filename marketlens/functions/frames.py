"""Small DataFrame building blocks shared by operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import ensure_checkpoint_dir


def ranked(df: DataFrame, order: Sequence[Column], k: int | None = None,
           name: str = "rank") -> DataFrame:
    """Rows in ``order`` numbered 1.. in column ``name``, optionally only the first ``k``.

    With ``k`` the plan is a distributed top-k (TakeOrderedAndProject) and the
    numbering window only sees ``k`` rows.  Without ``k`` it is meant for
    already aggregated, small inputs such as one row per category.
    """
    if k is not None:
        df = df.orderBy(*order).limit(k)
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def dense_codes(values: DataFrame, column: str, code: str) -> DataFrame:
    """Number the distinct values of ``column`` from 0 in code-point order.

    ``values`` should already be reduced to distinct values (a dimension), so
    the numbering runs over the dimension and not over fact rows.  The values
    are sorted in ranges, each numbered on its own from where the one before ends,
    so the dimension may be large.
    """
    ensure_checkpoint_dir(values.sparkSession)
    ranges = (values.select(column).distinct().repartitionByRange(F.col(column)).withColumn("_range", F.spark_partition_id())
              .checkpoint())
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)       # over one row per range
    offsets = (ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
               .select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(column)) - 1
    return ranges.join(F.broadcast(offsets), "_range").select(column, (place + F.col("_before")).cast("int").alias(code))


#: A lookup table of at most this many bytes of keys travels whole to every task.
SMALL_LOOKUP_BYTES = 8 << 20
#: A larger one is joined by key, with each key's rows dealt to this many tasks.
LOOKUP_SPREAD = 32


def look_up(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """``rows`` with the other columns of ``table``, which has one row per text value of ``key``; NULL where it has none.

    The table's size is measured first.  A small one is broadcast, so the rows
    stay where they are.  Beyond that every entry is copied ``LOOKUP_SPREAD``
    times and the rows of a key are spread over the copies, so a key that
    holds much of the rows does not land in one task.
    """
    size = table.agg(F.coalesce(F.sum(F.octet_length(key) + 16), F.lit(0))).first()[0]
    if size <= SMALL_LOOKUP_BYTES:
        return rows.join(F.broadcast(table), key, "left")
    copies = table.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(LOOKUP_SPREAD - 1))))
    part = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(LOOKUP_SPREAD)).cast("int")
    return rows.withColumn("_part", part).join(copies, [key, "_part"], "left").drop("_part")


def long_form(df: DataFrame, columns: Sequence[str], key: str, value: str) -> DataFrame:
    """Unpivot ``columns`` of a (usually one-row) frame into (key, value) rows."""
    return df.unpivot([], list(columns), key, value)
