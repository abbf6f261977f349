"""Names for helper columns that no column of the caller's table has."""

from __future__ import annotations

from pyspark.sql import DataFrame


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``rows`` has no such column in any case of letters."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name
