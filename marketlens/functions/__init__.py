"""Column expressions shared by every operator (text cleaning, rounding, time)."""

from marketlens.functions.expressions import (
    ALL,
    clean,
    exact_avg,
    exact_sum,
    hours_between,
    month_of,
    pct,
    round_half_even,
    safe_ratio,
    status_key,
    status_label,
    timestamp_literal,
    weekday_index,
    weekday_name,
)

__all__ = [
    "ALL",
    "clean",
    "exact_avg",
    "exact_sum",
    "hours_between",
    "month_of",
    "pct",
    "round_half_even",
    "safe_ratio",
    "status_key",
    "status_label",
    "timestamp_literal",
    "weekday_index",
    "weekday_name",
]
