"""Expressions that encode the marketplace's business conventions.

All of them are built-in Spark expressions, so they stay inside whole-stage
codegen.  Text keys are compared after trimming surrounding white space,
statuses are compared upper-cased, percentages and rounded measures round half
to even on the binary double (``rint(x * 10^d) / 10^d``), and money is summed
exactly as a decimal so totals do not depend on partitioning.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The value a UI filter uses to mean "no filter".
ALL = "All"

# Characters removed from both ends of text values: space, tab, newline,
# carriage return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\x0b"

# Exact money arithmetic: doubles are summed as decimals of this type.
MONEY = "decimal(38,10)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c: Column | str) -> Column:
    """Text with surrounding white space removed; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def status_key(c: Column | str = "status") -> Column:
    """Status trimmed and upper-cased, the form every status test uses."""
    return F.upper(clean(c))


def status_label(c: Column | str = "status") -> Column:
    """Display label of a status: 'IN_PROGRESS' and ' in_progress' give 'In Progress'.

    NULL or blank statuses give NULL.
    """
    label = F.initcap(F.replace(F.lower(clean(c)), F.lit("_"), F.lit(" ")))
    return F.when(label != "", label)


def round_half_even(c: Column | str, places: int) -> Column:
    """Round half to even at ``places`` decimals on the double value."""
    scale = float(10**places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def safe_ratio(num: Column | str, den: Column | str, places: int | None = None,
               zero: float = 0.0) -> Column:
    """``num / den`` (optionally rounded); ``zero`` when ``den`` is 0 or NULL."""
    den_c = _col(den)
    value = _col(num).cast("double") / den_c.cast("double")
    if places is not None:
        value = round_half_even(value, places)
    return F.when(den_c.isNull() | (den_c == 0), F.lit(zero)).otherwise(value)


def pct(num: Column | str, den: Column | str) -> Column:
    """``100 * num / den`` rounded half to even to 1 place, or 0 when ``den`` is 0."""
    den_c = _col(den)
    value = F.lit(100.0) * _col(num).cast("double") / den_c.cast("double")
    return F.when(den_c.isNull() | (den_c == 0), F.lit(0.0)).otherwise(round_half_even(value, 1))


def exact_sum(c: Column | str) -> Column:
    """Sum of a double column computed exactly as a decimal, returned as double.

    The result does not depend on the order in which partitions are merged.
    NULL when there is no non-null value.
    """
    return F.sum(_col(c).cast(MONEY)).cast("double")


def exact_avg(c: Column | str) -> Column:
    """Mean of the non-null values, from an exact decimal sum and a count."""
    col = _col(c)
    return (F.sum(col.cast(MONEY)).cast("double") / F.count(col)).cast("double")


def hours_between(end: Column | str, start: Column | str) -> Column:
    """Fractional hours from ``start`` to ``end`` at microsecond precision."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(3.6e9)


def month_of(c: Column | str) -> Column:
    """Calendar month of a timestamp as 'yyyy-MM'."""
    return F.date_format(_col(c), "yyyy-MM")


def weekday_name(c: Column | str) -> Column:
    """Full English day name, 'Monday' to 'Sunday'."""
    return F.date_format(_col(c), "EEEE")


def weekday_index(c: Column | str) -> Column:
    """0 for Monday up to 6 for Sunday."""
    return F.weekday(_col(c))


def timestamp_literal(value: str | _dt.date | _dt.datetime) -> Column:
    """A zone-less timestamp literal; a date means midnight at its start."""
    if isinstance(value, _dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, _dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = value if len(value) > 10 else f"{value} 00:00:00"
    return F.lit(text).cast("timestamp_ntz")
