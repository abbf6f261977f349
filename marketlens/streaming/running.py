"""Running aggregates and upload ingestion over streams of arriving rows.

Sources are Parquet file streams, so new files dropped into a table's folder
are picked up in arrival order.  Aggregates keep their running state in the
checkpoint, and each micro-batch's updated rows are written to the result
table under a folder named by the batch id.  Re-running a batch after a
failure rewrites the same folder, so with the checkpoint a restart neither
loses nor double-counts rows; readers take the newest row per key.  No
watermark is set, so late rows (older than rows before them) still update
their group; the state is one row per group, bounded by the number of groups.
Uploaded files go through the exactly-once Parquet file sink.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions import clean, month_of, pct, status_key, status_label
from marketlens.functions.expressions import MONEY
from marketlens.sources.uploads import ORDER_COLUMNS, csv_records, typed_rows


@dataclasses.dataclass(frozen=True)
class StreamPaths:
    """Where a running job keeps its checkpoint and writes its result table."""

    checkpoint: str
    table: str

    @classmethod
    def under(cls, folder: str) -> "StreamPaths":
        folder = folder.rstrip("/")
        return cls(f"{folder}/checkpoint", f"{folder}/table")


def table_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files in ``folder`` (optionally only names matching ``file_glob``)."""
    reader = spark.read
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    schema = reader.parquet(folder).schema
    stream = spark.readStream.schema(schema)
    if file_glob:
        stream = stream.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return stream.parquet(folder)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a folder on the session's file system."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isDirectory()


def marketplace_stream(spark: SparkSession, root: str, table: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``<root>/<table>.parquet``: the folder's files when it is a folder, else that one file."""
    path = f"{root.rstrip('/')}/{table}.parquet"
    if is_directory(spark, path):
        return table_stream(spark, path, max_files_per_trigger=max_files_per_trigger)
    return table_stream(spark, root, f"{table}.parquet", max_files_per_trigger)


def _versioned_sink(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("bigint")) \
            .write.mode("overwrite").parquet(f"{table}/batch={batch_id}")
    return write


def run_updates(aggregate: DataFrame, paths: StreamPaths) -> None:
    """Run a streaming aggregate over everything available now, writing updated rows per batch."""
    query = (aggregate.writeStream.outputMode("update").foreachBatch(_versioned_sink(paths.table))
             .option("checkpointLocation", paths.checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def latest_rows(spark: SparkSession, table: str, keys: Sequence[str]) -> DataFrame:
    """The newest written row of every key of a result table."""
    rows = spark.read.parquet(table)
    w = Window.partitionBy(*keys).orderBy(F.desc("batch"))
    return rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "_batch", "batch")


def service_revenue_updates(orders: DataFrame) -> DataFrame:
    """Running per-service orders, cancellations and exact revenue of a stream of orders."""
    return (orders.withColumn("category", clean("category")).where(F.col("category").isNotNull())
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.count_if(status_key() == "CANCELLED").alias("cancelled"),
                 F.sum(F.col("commission").cast(MONEY)).alias("revenue")))


def stream_service_revenue(spark: SparkSession, orders: DataFrame, paths: StreamPaths) -> DataFrame:
    run_updates(service_revenue_updates(orders), paths)
    rows = latest_rows(spark, paths.table, ["category"])
    return rows.select("category", "total_orders", "cancelled",
                       pct("cancelled", "total_orders").alias("cancel_rate"),
                       F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("revenue"))


def status_count_updates(orders: DataFrame) -> DataFrame:
    return (orders.select(status_label().alias("status")).where(F.col("status").isNotNull())
            .groupBy("status").agg(F.count(F.lit(1)).alias("orders")))


def stream_status_counts(spark: SparkSession, orders: DataFrame, paths: StreamPaths) -> DataFrame:
    run_updates(status_count_updates(orders), paths)
    return latest_rows(spark, paths.table, ["status"]).select("status", "orders")


def monthly_satisfaction_updates(reviews: DataFrame) -> DataFrame:
    return (reviews.where(F.col("created_at").isNotNull())
            .groupBy(month_of("created_at").alias("month"))
            .agg(F.sum("stars").alias("_stars"), F.count("stars").alias("_rated")))


def stream_monthly_satisfaction(spark: SparkSession, reviews: DataFrame, paths: StreamPaths) -> DataFrame:
    run_updates(monthly_satisfaction_updates(reviews), paths)
    rows = latest_rows(spark, paths.table, ["month"])
    return rows.select("month", (F.col("_stars") / F.when(F.col("_rated") > 0, F.col("_rated"))).alias("avg_rating"))


def stream_upload_ingest(spark: SparkSession, uploads: DataFrame, paths: StreamPaths) -> DataFrame:
    """Append the typed rows of each newly arrived orders file to the orders table, exactly once."""
    parsed = typed_rows(csv_records(uploads.where(F.col("table_name") == "orders")), ORDER_COLUMNS)
    query = (parsed.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", paths.checkpoint).trigger(availableNow=True).start(paths.table))
    query.awaitTermination()
    return spark.read.parquet(paths.table)
