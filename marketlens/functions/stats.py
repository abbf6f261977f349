"""Exact statistics built from Spark aggregates.

``exact_quantiles`` gives linearly interpolated quantiles computed as
``a + (b - a) * f`` from the two bracketing order statistics, the arithmetic
NumPy, pandas and DuckDB use, so rounded quantiles agree with them to the
last bit.  There is one method for every size: the data is reduced to a
histogram of distinct values per group, the histogram is range-partitioned by
(group, value), and running counts are taken inside each range partition, with
a small table of per-partition totals supplying each partition's offset.  No
task ever holds more than one range partition, and nothing per group reaches
the driver.  The histogram is checkpointed, so that its partition numbers hold
for both of its uses.

``feature_quantiles`` gives the same quantiles over whole columns, where two
passes of plain aggregates do and nothing needs to be sorted or kept.
"""

from __future__ import annotations

import dataclasses
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import ensure_checkpoint_dir


def exact_quantiles(df: DataFrame, value: Column | str, probs: Mapping[str, float],
                    by: Sequence[str] = ()) -> DataFrame:
    """Linearly interpolated quantiles of ``value`` per group ``by``.

    Returns one row per group, a NULL group included, with a column per entry
    of ``probs`` plus ``_n``, the number of non-null values.  Groups without
    values give no row; without ``by`` there is always one row, with NULL
    quantiles if nothing has a value.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys = list(by)
    v = F.col(value) if isinstance(value, str) else value
    hist = (df.select(*keys, v.cast("double").alias("_v")).where(F.col("_v").isNotNull())
            .groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c")))
    ranged = (hist.repartitionByRange(*[F.col(k) for k in keys], F.col("_v"))
              .withColumn("_p", F.spark_partition_id()).checkpoint())
    before = Window.partitionBy(*keys).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (ranged.groupBy(*keys, "_p").agg(F.sum("_c").alias("_s"))
              .select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)], F.col("_p").alias("_block"),
                      F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_off"),
                      F.sum("_s").over(Window.partitionBy(*keys)).alias("_n")))
    local = Window.partitionBy(*keys, "_p").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    same = F.col("_p") == F.col("_block")
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_key{i}"))
    cum = ranged.withColumn("_local", F.sum("_c").over(local)).join(blocks, same).withColumn("_cum", F.col("_off") + F.col("_local"))
    aggs = [F.coalesce(F.first("_n"), F.lit(0)).alias("_n")]
    for name, p in probs.items():
        pos = (F.col("_n") - 1).cast("double") * F.lit(float(p))
        aggs += [F.min(F.when(F.col("_cum") > F.floor(pos), F.col("_v"))).alias(f"_{name}_lo"),
                 F.min(F.when(F.col("_cum") > F.ceil(pos), F.col("_v"))).alias(f"_{name}_hi"),
                 F.first(pos - F.floor(pos)).alias(f"_{name}_f")]
    grouped = cum.groupBy(*keys).agg(*aggs) if keys else cum.agg(*aggs)
    out = [F.col(k) for k in keys] + [F.col("_n")]
    for name in probs:
        lo, hi = F.col(f"_{name}_lo"), F.col(f"_{name}_hi")
        out.append((lo + (hi - lo) * F.col(f"_{name}_f")).alias(name))
    return grouped.select(*out)


SKETCH_ACCURACY = 1000   # the first guess is off by at most one part in this many of all values
BINS = 4096              # parts that a pass divides the values around a sought one into


@dataclasses.dataclass(frozen=True)
class _Span:
    """Where a sought value lies: between ``first`` and ``last`` (None: anywhere), after ``before`` smaller values.

    ``low`` and ``high`` bound the range that is divided into bins.
    """

    column: int
    low: float
    high: float
    first: float | None = None
    last: float | None = None
    before: int = 0

    def binned(self, number: int, name: str) -> Column:
        """``(number, bin, value)`` for a value of the span, else NULL; bins are in the order of their values."""
        v = F.col(name)
        part = F.nanvl((v - F.lit(self.low)) / F.nullif(F.lit(self.high) - F.lit(self.low), F.lit(0.0)), F.lit(0.0))
        inner = F.lit(1) + F.floor(part * (BINS - 2)).cast("int")
        place = (F.when(v < self.low, -1).when(v == self.low, 0).when(v > self.high, BINS + 1).when(v == self.high, BINS)
                 .otherwise(F.coalesce(inner, F.lit(1))))
        within = v.isNotNull() if self.first is None else v.between(self.first, self.last)
        return F.when(within, F.struct(F.lit(number).alias("span"), place.alias("bin"), v.alias("v")))


def _bins(rows: DataFrame, spans: list[_Span]) -> dict[_Span, list]:
    """For every span the counts of its values by bin, with each bin's smallest and largest, in one pass."""
    members = F.array_compact(F.array(*[s.binned(i, f"_f{s.column}") for i, s in enumerate(spans)]))
    counted = (rows.select(F.inline(members)).groupBy("span", "bin")
               .agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("least"), F.max("v").alias("most")).collect())
    found: dict[_Span, list] = {s: [] for s in spans}
    for r in sorted(counted, key=lambda r: (r["span"], r["bin"])):
        found[spans[r["span"]]].append(r)
    return found


def _narrowed(span: _Span, bins: list, place: int) -> _Span:
    """The bin that holds the value at ``place`` of the column's ascending order."""
    before = span.before
    for r in bins:
        if place < before + r["n"]:
            break
        before += r["n"]
    return _Span(span.column, r["least"], r["most"], r["least"], r["most"], before)


def quantile_hints(df: DataFrame, features: Sequence[str], probs: Mapping[str, float]) -> dict[str, dict]:
    """Ranges around the quantiles of several columns, as {column: {name: (low, high)}}, from one pass of sketches."""
    if not features:
        return {}
    margin = 4 / SKETCH_ACCURACY
    edges = F.array(*[F.lit(min(max(p + side, 0.0), 1.0)) for p in probs.values() for side in (-margin, margin)])
    row = df.agg(*[F.percentile_approx(F.col(f"`{c}`").cast("double"), edges, SKETCH_ACCURACY).alias(f"e{i}")
                   for i, c in enumerate(features)]).first()
    return {c: {name: tuple(row[f"e{i}"][2 * k:2 * k + 2]) if row[f"e{i}"] else (0.0, 0.0) for k, name in enumerate(probs)}
            for i, c in enumerate(features)}


def feature_quantiles(df: DataFrame, features: Sequence[str], probs: Mapping[str, float],
                      hints: Mapping[str, Mapping[str, tuple]] | None = None) -> dict[str, dict]:
    """Exact quantiles of several columns over all rows, as {column: {name: value}}, computed together.

    ``hints`` tell where to look (see :func:`quantile_hints`, which is the
    default).  They may come from other, similar rows: they decide how many
    passes are needed, not the result.  A pass counts the values around every
    quantile by bin; a quantile whose bin holds one value is settled, and the
    next pass divides the bins of the others.  Nothing is sorted or kept, and
    what reaches the driver is at most ``BINS`` counts per quantile and pass.
    """
    if not features:
        return {}
    hints = hints or quantile_hints(df, features, probs)
    rows = df.select(*[F.col(f"`{c}`").cast("double").alias(f"_f{i}") for i, c in enumerate(features)])
    start = {(i, name): _Span(i, *hints[c][name]) for i, c in enumerate(features) for name in probs}
    counted = _bins(rows, list(dict.fromkeys(start.values())))
    at, spans = {}, {}
    for (i, name), span in start.items():
        n = sum(r["n"] for r in counted[span])
        if n:
            at[i, name] = (n - 1) * float(probs[name])
            for place in (math.floor(at[i, name]), math.ceil(at[i, name])):
                spans[i, place] = _narrowed(span, counted[span], place)
    while True:
        open_ = {key: s for key, s in spans.items() if s.first != s.last and s.first == s.first}   # NaN sorts last
        if not open_:
            break
        counted = _bins(rows, list(dict.fromkeys(open_.values())))
        spans |= {(i, place): _narrowed(s, counted[s], place) for (i, place), s in open_.items()}
    found: dict[str, dict] = {c: dict.fromkeys(probs) for c in features}
    for (i, name), place in at.items():
        low, high = spans[i, math.floor(place)].first, spans[i, math.ceil(place)].first
        found[features[i]][name] = low if low == high else low + (high - low) * (place - math.floor(place))
    return found


def pearson(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation over rows where both are present; NULL for a constant side or < 2 rows."""
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    sxy, sxx, syy = F.regr_sxy(yc, xc), F.regr_sxx(yc, xc), F.regr_syy(yc, xc)
    return F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
