"""Read the marketplace tables from CSV files with a header.

Every column is read as text (so phone numbers keep their leading zero),
then header names are normalised, text is trimmed and missing-value markers
become NULL, and the columns the marketplace knows are typed by name,
whatever table they appear in.  A cell that does not parse becomes NULL; the
file and the rest of the column are kept.  Unknown columns stay text.

Reading is a plain Spark CSV scan, split across tasks; quoted fields holding
newlines need ``multiline=True``, which reads each file in one task.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.expressions import WHITESPACE
from marketlens.sources.tables import Marketplace, table_path
from marketlens.sources.uploads import cell_text, parse_decimal, parse_integer, parse_timestamp

# Column types by name, for every table.
COLUMN_TYPES = {
    **{c: "bigint" for c in ["id", "user_id", "order_id", "experience_years", "completed_jobs", "stars"]},
    **{c: "double" for c in ["hourly_rate", "minimum_charge", "commission", "latitude", "longitude",
                             "average_rating", "accept_rate"]},
    **{c: "boolean" for c in ["is_active", "is_staff", "is_available", "is_verified", "is_featured"]},
    **{c: "timestamp" for c in ["created_at", "accepted_at", "completed_at", "cancelled_at", "date_joined",
                                "last_login", "profile_created_at"]},
}

# Names the files may go by, mapped to the dataset's tables.
TABLE_ALIASES = {"orders": "orders", "service_orders": "orders", "users": "members", "members": "members",
                 "workers": "workers", "worker_profiles": "workers", "ratings": "reviews", "reviews": "reviews",
                 "categories": "categories", "service_categories": "categories"}

# Text accepted as true and as false in flag columns (compared lower-cased).
TRUE_TEXT = ["true", "t", "yes", "y", "1"]
FALSE_TEXT = ["false", "f", "no", "n", "0"]


def parse_boolean(text: Column) -> Column:
    lowered = F.lower(text)
    return F.when(lowered.isin(TRUE_TEXT), F.lit(True)).when(lowered.isin(FALSE_TEXT), F.lit(False))


def parse_flexible_timestamp(text: Column) -> Column:
    """The upload date forms, plus ISO 'T' separators, fractional seconds to the microsecond, and bare dates."""
    iso = r"^\d{4}-\d{1,2}-\d{1,2}([ T]\d{1,2}:\d{2}:\d{2}(\.\d+)?)?$"
    return F.coalesce(F.when(text.rlike(iso), text.try_cast("timestamp_ntz")), parse_timestamp(text))


_PARSERS = {"bigint": parse_integer, "double": parse_decimal, "boolean": parse_boolean,
            "timestamp": parse_flexible_timestamp}


def header_name(name: str) -> str:
    """Trimmed, lower-cased header name with spaces and hyphens turned into '_'."""
    return re.sub(r"[ \-]", "_", name.strip(WHITESPACE).lower())


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its normalised header name."""
    return df.toDF(*[header_name(c) for c in df.columns])


def _called(function: Callable[[Column], Column], name: str) -> Column:
    """``function`` of a column, kept as a function: written out per column, wide tables get code too long to be compiled."""
    return F.transform(F.array(F.col(f"`{name}`")), function)[0].alias(name)


def clean_cells(df: DataFrame) -> DataFrame:
    """Every text column trimmed, with missing-value markers turned into NULL."""
    return df.select(*[_called(cell_text, c) for c in df.columns])


def type_columns(df: DataFrame, types: Mapping[str, str] = COLUMN_TYPES) -> DataFrame:
    """Type the known columns by name; unknown columns stay text."""
    return df.select(*[_called(_PARSERS[types[c]], c) if c in types else F.col(f"`{c}`") for c in df.columns])


def drop_unnamed_columns(df: DataFrame) -> DataFrame:
    """Drop index columns saved without a name ('unnamed...', Spark's '_c<N>', or blank)."""
    keep = [c for c in df.columns
            if c and not c.startswith("unnamed") and not (c.startswith("_c") and c[2:].isdigit())]
    return df.select(*[F.col(f"`{c}`") for c in keep])


def read_csv_table(spark: SparkSession, path: str, name: str | None = None, multiline: bool = False) -> DataFrame:
    """Read one CSV table and normalise, clean and type it; order tables also lose unnamed columns."""
    reader = (spark.read.option("header", True).option("escape", '"').option("multiLine", multiline)
              .option("inferSchema", False).option("enforceSchema", False))
    # With a fixed line end, line breaks inside cells stay as they are.
    raw = (reader.option("lineSep", "\n") if multiline else reader).csv(path)
    table = type_columns(clean_cells(normalize_headers(raw)))
    if name is not None and TABLE_ALIASES.get(name) == "orders":
        table = drop_unnamed_columns(table)
    return table


def load_csv_dataset(spark: SparkSession, paths: Mapping[str, str], multiline: bool = False) -> Marketplace:
    """Read the named CSV tables (orders, users, workers, ratings, categories) into a dataset."""
    tables = {}
    for name, path in paths.items():
        field = TABLE_ALIASES.get(name)
        if field is None:
            raise ValueError(f"unknown table name {name!r}")
        tables[field] = read_csv_table(spark, path, name, multiline)
    return Marketplace(**tables)


def column_contents(table: DataFrame) -> DataFrame:
    """Per column of ``table``: its type, the table's rows, the values that are not NULL and how many differ."""
    def text(field) -> Column:
        value = F.col(f"`{field.name}`")
        return (value + 0.0 if field.dataType.typeName() == "double" else value).cast("string")

    entries = [F.struct(F.lit(i).alias("at"), text(f).alias("value")) for i, f in enumerate(table.schema.fields)]
    values = (table.select(F.explode(F.array(*entries)).alias("x")).select("x.*")
              .groupBy("at", "value").agg(F.count(F.lit(1)).alias("n")))
    counts = values.groupBy("at").agg(F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("filled"),
                                      F.count("value").alias("distinct_values"))
    columns = table.sparkSession.createDataFrame(
        [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(table.schema.fields)], "at int, column_name string, type string")
    return columns.join(counts, "at", "left").na.fill(0).select("column_name", "type", "rows", "filled", "distinct_values")


def convert_csv_tables(spark: SparkSession, paths: Mapping[str, str], folder: str, multiline: bool = True) -> DataFrame:
    """Turn CSV exports into typed Parquet tables under ``folder`` and report what each column holds.

    The tables are stored under the names that ``load_marketplace`` reads.
    """
    report = None
    for name, table in load_csv_dataset(spark, paths, multiline).tables().items():
        table.write.parquet(table_path(folder, name))
        contents = column_contents(spark.read.parquet(table_path(folder, name))).select(F.lit(name).alias("table_name"), "*")
        report = contents if report is None else report.unionByName(contents)
    return report
