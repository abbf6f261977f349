"""DuckDB spellings of the conventions in :mod:`marketlens.functions.expressions`.

The equivalent SQL that tests compare each query with is written for DuckDB over
the raw tables; these helpers keep those statements short and consistent.
"""

from __future__ import annotations

WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"


def t(expr: str) -> str:
    """Trimmed text."""
    return f"trim({expr}, {WS})"


def st(expr: str = "status") -> str:
    """Trimmed, upper-cased status."""
    return f"upper({t(expr)})"


def label(expr: str = "status") -> str:
    """Status label: lower-case, '_' to space, each word capitalised; NULL if blank."""
    words = f"string_split(replace(lower({t(expr)}), '_', ' '), ' ')"
    joined = f"array_to_string(list_transform({words}, lambda w: upper(w[1:1]) || w[2:]), ' ')"
    return f"nullif({joined}, '')"


def r(expr: str, places: int) -> str:
    """Round half to even on the double, as ``rint(x * 10^d) / 10^d``."""
    scale = float(10**places)
    return f"(round_even(({expr})::DOUBLE * {scale}, 0) / {scale})"


def pct(num: str, den: str) -> str:
    return (f"(CASE WHEN coalesce(({den}), 0) = 0 THEN 0.0 "
            f"ELSE {r(f'100 * ({num})::DOUBLE / ({den})', 1)} END)")


def ratio(num: str, den: str, places: int | None = None, zero: float = 0.0) -> str:
    value = f"({num})::DOUBLE / ({den})"
    if places is not None:
        value = r(value, places)
    return f"(CASE WHEN coalesce(({den}), 0) = 0 THEN {zero} ELSE {value} END)"


def xsum(expr: str) -> str:
    """Exact sum of a double column, as double."""
    return f"sum(({expr})::DECIMAL(38,10))::DOUBLE"


def xavg(expr: str) -> str:
    return f"(sum(({expr})::DECIMAL(38,10))::DOUBLE / count({expr}))"


def hours(end: str, start: str) -> str:
    return f"(date_diff('microsecond', {start}, {end}) / 3600000000.0)"


def month(expr: str) -> str:
    return f"strftime({expr}, '%Y-%m')"
