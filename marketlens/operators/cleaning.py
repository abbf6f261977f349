"""Feature cleaning for model inputs: empty columns, missing targets, gaps, outliers and scale.

:class:`FeatureCleaner` fits the statistics of each step on the rows left by
the previous step and returns a :class:`CleaningModel` that holds them
(medians, modes, outlier bands, clip bounds, means and deviations) for reuse
on new data.  Statistics are a handful of numbers per feature, gathered with
plain aggregates, all features in one pass where a step allows it;
transforming is a lazy projection with literals.

Steps, in order:

1. drop columns with no value at all;
2. drop rows without a target;
3. fill numeric feature gaps with the feature median;
4. fill text gaps with the most frequent trimmed value (smallest on ties);
5. feature by feature, each on the survivors of the previous one, keep rows
   within ``[p1 - 1.5 s, p99 + 1.5 s]`` where ``s = p99 - p1``;
6. clip each feature to its 1st and 99th percentile;
7. z-score each feature with the sample deviation unless it is constant.

Quantiles interpolate linearly between order statistics.
"""

from __future__ import annotations

import dataclasses
import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from marketlens.functions import clean
from marketlens.functions import sql as q
from marketlens.functions.stats import feature_quantiles, quantile_hints
from marketlens.sources.tables import Marketplace

# Numeric worker-profile features cleaned by the stand-alone steps, in order.
WORKER_FEATURES = ["experience_years", "average_rating", "completed_jobs", "accept_rate",
                   "hourly_rate", "minimum_charge"]

# The quantiles that bands and clip bounds are made of.
OUTER = {"p1": 0.01, "p99": 0.99}


def numeric_features(df: DataFrame, target: str | None = None) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name != target]


def text_columns(df: DataFrame, target: str | None = None) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name != target]


# Fitting helpers (each is one job) -------------------------------------------

def non_empty_columns(df: DataFrame) -> list[str]:
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"_{i}") for i, c in enumerate(df.columns)]).first()
    return [c for i, c in enumerate(df.columns) if counts[f"_{i}"] > 0]


def feature_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    """Most frequent trimmed non-null value per text column, smallest on ties, in one job."""
    if not columns:
        return {}
    long = (df.select(*[clean(F.col(f"`{c}`")).alias(c) for c in columns])
            .unpivot([], list(columns), "_column", "_value").where(F.col("_value").isNotNull())
            .groupBy("_column", "_value").agg(F.count(F.lit(1)).alias("_n")))
    w = Window.partitionBy("_column").orderBy(F.desc("_n"), F.asc("_value"))
    rows = long.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).collect()
    found = {r["_column"]: r["_value"] for r in rows}
    return {c: found.get(c) for c in columns}


def feature_scales(df: DataFrame, features: Sequence[str]) -> dict[str, tuple]:
    if not features:
        return {}
    row = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(features)],
                 *[F.stddev_samp(c).alias(f"s{i}") for i, c in enumerate(features)]).first()
    return {c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(features)}


# Transform helpers (lazy) ----------------------------------------------------

def fill_values(df: DataFrame, values: dict) -> DataFrame:
    present = {c: v for c, v in values.items() if v is not None and c in df.columns}
    return df.withColumns({c: F.coalesce(F.col(f"`{c}`"), F.lit(v)) for c, v in present.items()})


def within_band(c: str, lo: float | None, hi: float | None) -> Column:
    """The band test of the outlier step; NULL values and undefined bands fail."""
    if lo is None or hi is None:
        return F.lit(False)
    return F.col(c).between(F.lit(lo), F.lit(hi)).eqNullSafe(True)


def clip(df: DataFrame, bounds: dict[str, tuple]) -> DataFrame:
    return df.withColumns({
        c: F.when(F.col(c).isNull(), F.col(c)).otherwise(F.least(F.greatest(F.col(c), F.lit(lo)), F.lit(hi)))
        for c, (lo, hi) in bounds.items() if lo is not None and hi is not None})


def standardize(df: DataFrame, scales: dict[str, tuple]) -> DataFrame:
    return df.withColumns({
        c: (F.col(c) - F.lit(m)) / F.lit(s) for c, (m, s) in scales.items() if s is not None and s != 0})


def band_of(p1: float | None, p99: float | None, widen: float = 1.5) -> tuple:
    if p1 is None or p99 is None:
        return (None, None)
    spread = p99 - p1
    return (p1 - widen * spread, p99 + widen * spread)


def within_bands(df: DataFrame, features: Sequence[str], widen: float = 1.5,
                 hints: dict[str, dict] | None = None) -> tuple[DataFrame, list[tuple]]:
    """Rows inside every feature's widened band, and the bands; each band is fitted on the survivors of the ones before.

    One pass over the rows guesses all bands, and then usually one per feature
    settles its own.
    """
    hints, bands = hints or quantile_hints(df, features, OUTER), []
    for c in features:
        outer = feature_quantiles(df, [c], OUTER, hints)[c]
        bands.append((c, *band_of(outer["p1"], outer["p99"], widen)))
        df = df.where(within_band(*bands[-1]))
    return df, bands


# Estimator / model -----------------------------------------------------------

@dataclasses.dataclass
class CleaningModel:
    """Fitted cleaning statistics; :meth:`transform` replays them on any frame."""

    target: str | None
    kept_columns: list[str]
    features: list[str]
    texts: list[str]
    medians: dict[str, float | None]
    modes: dict[str, str | None]
    bands: list[tuple[str, float | None, float | None]]
    clips: dict[str, tuple]
    scales: dict[str, tuple]

    def transform(self, df: DataFrame) -> DataFrame:
        out = df.select(*[F.col(f"`{c}`") for c in self.kept_columns])
        if self.target is not None:
            out = out.where(F.col(self.target).isNotNull())
        out = out.withColumns({c: F.col(c).cast("double") for c in self.features})
        out = fill_values(out, self.medians)
        out = fill_values(out, self.modes)
        for c, lo, hi in self.bands:
            out = out.where(within_band(c, lo, hi))
        return standardize(clip(out, self.clips), self.scales)

    def prepare(self, df: DataFrame) -> DataFrame:
        """New rows in the form a model was trained on: gaps filled, clipped and scaled, none dropped."""
        filled = fill_values(fill_values(df, self.medians), self.modes)
        return standardize(clip(filled, self.clips), self.scales)

    def save(self, spark: SparkSession, path: str) -> None:
        """Keep the fitted statistics as one row of JSON."""
        row = [(json.dumps(dataclasses.asdict(self)),)]
        spark.createDataFrame(row, "statistics string").write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CleaningModel:
        return cls(**json.loads(spark.read.parquet(path).first()["statistics"]))


class FeatureCleaner:
    """Fits the seven cleaning steps; ``features`` default to every numeric non-target column."""

    def __init__(self, target: str | None = None, features: Sequence[str] | None = None,
                 texts: Sequence[str] | None = None, widen: float = 1.5, drop_empty: bool = True,
                 impute_text: bool = True):
        self.target, self.widen, self.drop_empty, self.impute_text = target, widen, drop_empty, impute_text
        self._features = list(features) if features is not None else None
        self._texts = list(texts) if texts is not None else None

    def fit(self, df: DataFrame) -> CleaningModel:
        kept = non_empty_columns(df) if self.drop_empty else list(df.columns)
        cur = df.select(*[F.col(f"`{c}`") for c in kept])
        if self.target is not None:
            cur = cur.where(F.col(self.target).isNotNull())
        features = [c for c in (self._features if self._features is not None
                                else numeric_features(cur, self.target)) if c in kept and c != self.target]
        texts = [c for c in (self._texts if self._texts is not None else text_columns(cur, self.target))
                 if c in kept] if self.impute_text else []
        cur = cur.withColumns({c: F.col(c).cast("double") for c in features})
        hints = quantile_hints(cur, features, {"m": 0.5} | OUTER)
        medians = {c: v["m"] for c, v in feature_quantiles(cur, features, {"m": 0.5}, hints).items()}
        cur = fill_values(cur, medians)
        modes = feature_modes(cur, texts)
        cur = fill_values(cur, modes)
        cur, bands = within_bands(cur, features, self.widen, hints)
        clips = {c: (v["p1"], v["p99"]) for c, v in feature_quantiles(cur, features, OUTER, hints).items()}
        cur = clip(cur, clips)
        # The last digits of a mean follow the order of partitions.  Without them, equal rows always scale alike,
        # and what is derived from their content (hold-out split, training order) stays the same on any cluster.
        scales = {c: tuple(None if v is None else float(f"{v:.12g}") for v in stats)
                  for c, stats in feature_scales(cur, features).items()}
        return CleaningModel(self.target, kept, features, texts, medians, modes, bands, clips, scales)


def clean_for_ml(df: DataFrame, target: str | None = None, **options) -> tuple[DataFrame, DataFrame, CleaningModel]:
    """Fit and apply the cleaning steps; returns (cleaned rows, audit row, fitted model).

    The audit row counts ``samples_before``, ``target_nulls_dropped``,
    ``imputed_values`` (numeric and text cells filled), ``outliers_removed``
    (rows) and ``samples_after``.
    """
    model = FeatureCleaner(target=target, **options).fit(df)
    kept = df.select(*[F.col(f"`{c}`") for c in model.kept_columns])
    if target is not None:
        kept = kept.where(F.col(target).isNotNull())
    gaps = [F.col(f"`{c}`").isNull().cast("bigint") for c in model.features + model.texts]
    filled = model.transform(df)
    counts = df.agg(F.count(F.lit(1)).alias("samples_before"),
                    (F.count_if(F.col(target).isNull()) if target is not None else F.lit(0)).alias("target_nulls_dropped"))
    imputed = kept.agg(F.coalesce(F.sum(sum(gaps, F.lit(0))) if gaps else F.lit(0), F.lit(0)).alias("v")).scalar()
    after = filled.agg(F.count(F.lit(1))).scalar()
    audit = counts.select(
        F.col("samples_before").cast("bigint"), F.col("target_nulls_dropped").cast("bigint"),
        imputed.cast("bigint").alias("imputed_values"),
        (F.col("samples_before") - F.col("target_nulls_dropped") - after).cast("bigint").alias("outliers_removed"),
        after.cast("bigint").alias("samples_after"))
    return filled, audit, model


# Stand-alone worker-profile steps -------------------------------------------

def _worker_features(ds: Marketplace) -> DataFrame:
    ds.require("workers")
    return ds.workers.select("user_id", "username", *[F.col(c).cast("double").alias(c) for c in WORKER_FEATURES])


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop the columns that are NULL in every row (an empty string counts as a value)."""
    return df.select(*[F.col(f"`{c}`") for c in non_empty_columns(df)])


def drop_null_target(df: DataFrame, target: str) -> DataFrame:
    return df.where(F.col(target).isNotNull())


def impute_medians(ds: Marketplace) -> DataFrame:
    """Worker features with gaps filled by the feature median over all rows."""
    rows = _worker_features(ds)
    medians = {c: v["m"] for c, v in feature_quantiles(rows, WORKER_FEATURES, {"m": 0.5}).items()}
    return fill_values(rows, medians)


def impute_modes(ds: Marketplace, columns: Sequence[str] = ("profession", "governorate")) -> DataFrame:
    """Profession and province gaps filled by the most frequent trimmed value (smallest on ties)."""
    ds.require("workers")
    rows = ds.workers.select("user_id", "username", *columns)
    return fill_values(rows, feature_modes(rows, list(columns)))


def remove_outliers(ds: Marketplace, widen: float = 1.5) -> DataFrame:
    """Worker features kept within widened 1st-99th percentile bands, feature by feature."""
    return within_bands(_worker_features(ds), WORKER_FEATURES, widen)[0]


def winsorize_features(ds: Marketplace) -> DataFrame:
    """Worker features clipped to their 1st and 99th percentiles over all rows."""
    rows = _worker_features(ds)
    bounds = {c: (v["p1"], v["p99"]) for c, v in feature_quantiles(rows, WORKER_FEATURES, OUTER).items()}
    return clip(rows, bounds)


def standardize_features(ds: Marketplace) -> DataFrame:
    """Worker features z-scored with the sample deviation; constant features unchanged."""
    rows = _worker_features(ds)
    return standardize(rows, feature_scales(rows, WORKER_FEATURES))


def clean_worker_features(ds: Marketplace) -> tuple[DataFrame, DataFrame, CleaningModel]:
    """The full cleaning sequence on worker profiles with target ``average_rating``."""
    ds.require("workers")
    return clean_for_ml(ds.workers, target="average_rating")


# Equivalent DuckDB SQL ----------------------------------------------------------

_FEATS_SQL = ", ".join(f"{c}::DOUBLE AS {c}" for c in WORKER_FEATURES)

IMPUTE_MEDIANS_SQL = f"""
WITH r AS (SELECT user_id, username, {_FEATS_SQL} FROM worker_profiles),
m AS (SELECT {', '.join(f'quantile_cont({c}, 0.5) AS {c}' for c in WORKER_FEATURES)} FROM r)
SELECT r.user_id, r.username, {', '.join(f'coalesce(r.{c}, m.{c}) AS {c}' for c in WORKER_FEATURES)}
FROM r CROSS JOIN m
"""


def _mode_sql(c: str) -> str:
    return (f"(SELECT v FROM (SELECT {q.t(c)} AS v, count(*) AS n FROM worker_profiles WHERE {c} IS NOT NULL "
            f"GROUP BY 1) ORDER BY n DESC, v LIMIT 1)")


IMPUTE_MODES_SQL = f"""
SELECT user_id, username, coalesce(profession, {_mode_sql('profession')}) AS profession,
       coalesce(governorate, {_mode_sql('governorate')}) AS governorate
FROM worker_profiles
"""


def _outlier_chain_sql() -> str:
    steps = [f"s0 AS (SELECT user_id, username, {_FEATS_SQL} FROM worker_profiles)"]
    for i, c in enumerate(WORKER_FEATURES):
        prev = f"s{i}"
        bounds = (f"(SELECT quantile_cont({c}, 0.01) AS p1, quantile_cont({c}, 0.99) AS p99 FROM {prev})")
        steps.append(f"s{i + 1} AS (SELECT {prev}.* FROM {prev} CROSS JOIN {bounds} b "
                     f"WHERE {c} BETWEEN b.p1 - 1.5 * (b.p99 - b.p1) AND b.p99 + 1.5 * (b.p99 - b.p1))")
    return "WITH " + ",\n".join(steps) + f"\nSELECT * FROM s{len(WORKER_FEATURES)}"


REMOVE_OUTLIERS_SQL = _outlier_chain_sql()

WINSORIZE_FEATURES_SQL = f"""
WITH r AS (SELECT user_id, username, {_FEATS_SQL} FROM worker_profiles),
b AS (SELECT {', '.join(f'quantile_cont({c}, 0.01) AS {c}_lo, quantile_cont({c}, 0.99) AS {c}_hi' for c in WORKER_FEATURES)} FROM r)
SELECT user_id, username,
       {', '.join(f'CASE WHEN {c} IS NOT NULL THEN least(greatest({c}, {c}_lo), {c}_hi) END AS {c}' for c in WORKER_FEATURES)}
FROM r CROSS JOIN b
"""

STANDARDIZE_FEATURES_SQL = f"""
WITH r AS (SELECT user_id, username, {_FEATS_SQL} FROM worker_profiles),
s AS (SELECT {', '.join(f'avg({c}) AS {c}_m, stddev_samp({c}) AS {c}_s' for c in WORKER_FEATURES)} FROM r)
SELECT user_id, username,
       {', '.join(f'CASE WHEN coalesce({c}_s, 0) = 0 THEN {c} ELSE ({c} - {c}_m) / {c}_s END AS {c}' for c in WORKER_FEATURES)}
FROM r CROSS JOIN s
"""

DROP_EMPTY_COLUMNS_SQL = "SELECT id, name, name_ar, description, description_ar, icon FROM service_categories"

DROP_NULL_TARGET_SQL = "SELECT * FROM worker_profiles WHERE average_rating IS NOT NULL"
