"""Reports over the feature table: rates, profiles, histograms and densities.

Each report takes the feature table as a DataFrame. Passes that need global
parameters (a range, a bandwidth, a bin count) first compute a bounded summary
and then run one distributed aggregation with those parameters as literals.
Inputs scanned more than once are narrowed to the columns they need and
checkpointed, so the feature table behind them is not rebuilt.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.functions import recode
from cohortflow.operators import stats
from cohortflow.operators.sampling import balance_classes
from cohortflow.plans.clinical import (
    AGE_HISTOGRAM_BINS, DENSITY_GRID_POINTS, RACE_TO_ETHNICITY, RATE_BREAKDOWNS)
from cohortflow.session import checkpoint_root
from cohortflow.sources.tables import nan_to_null

LABEL = "readmitted_next"


def with_ethnicity(features: DataFrame) -> DataFrame:
    """Add ``ethnicity``: the race text recoded to five groups."""
    return features.withColumn("ethnicity", recode("race", RACE_TO_ETHNICITY))


def rate_report(features: DataFrame) -> DataFrame:
    """The twelve readmission-rate breakdowns in one pass."""
    return stats.rate_report(with_ethnicity(features), RATE_BREAKDOWNS, LABEL)


def _narrow(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Project to ``cols`` with NaN as NULL and materialise in the shared
    checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return nan_to_null(df.select(*cols)).checkpoint()


def _memoized(memo: dict | None, key: tuple, compute):
    """``compute()``, remembered in ``memo`` under ``key`` when a memo is
    given (reports that ask for the same summary of the same data)."""
    if memo is None:
        return compute()
    if key not in memo:
        memo[key] = compute()
    return memo[key]


def _value_summary(df: DataFrame, column: str, by: str | None = None,
                   memo: dict | None = None, scope: str | None = None) -> dict:
    """count, min, max and sample std of a column, per class if ``by``.
    ``scope`` names the class column ``df`` was restricted to (for ``memo``)."""
    return _memoized(memo, ("summary", scope, column, by),
                     lambda: _compute_value_summary(df, column, by))


def _compute_value_summary(df: DataFrame, column: str, by: str | None) -> dict:
    vals = df.where(F.col(column).isNotNull())
    keys = [by] if by else []
    if by:
        vals = vals.where(F.col(by).isNotNull())
    rows = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.min(column).cast("double").alias("lo"),
        F.max(column).cast("double").alias("hi"),
        F.stddev_samp(column).alias("std")).collect()
    return {(r[by] if by else None): (r["n"], r["lo"], r["hi"], r["std"]) for r in rows if r["n"]}


def _auto_bins(df: DataFrame, column: str, memo: dict | None = None,
               scope: str | None = None) -> tuple[float, float, int]:
    """Edges and bin count of the automatic rule over all non-NULL values."""
    return _memoized(memo, ("auto_bins", scope, column),
                     lambda: _compute_auto_bins(df, column, memo, scope))


def _compute_auto_bins(df: DataFrame, column: str, memo: dict | None,
                       scope: str | None) -> tuple[float, float, int]:
    spark = df.sparkSession
    summary = _value_summary(df, column, None, memo, scope)
    if not summary:
        return 0.0, 1.0, 1
    n, lo, hi, _ = summary[None]
    long = df.select(F.lit(column).alias("column"), F.col(column).cast("double").alias("value"))
    q = stats.exact_quantiles(spark, long, "column", "value", (0.25, 0.75))
    k = stats.auto_bin_count(n, lo, hi, q[(column, 0.25)], q[(column, 0.75)])
    lo, hi = stats.histogram_edges(lo, hi)
    return lo, hi, k


def _fixed_bins(df: DataFrame, column: str, k: int, memo: dict | None = None,
                scope: str | None = None) -> tuple[float, float, int]:
    summary = _value_summary(df, column, None, memo, scope)
    if not summary:
        return 0.0, 1.0, k
    _, lo, hi, _ = summary[None]
    lo, hi = stats.histogram_edges(lo, hi)
    return lo, hi, k


def _prepared(features: DataFrame, cols: Sequence[str], narrowed: bool) -> DataFrame:
    """``features`` itself when the caller already narrowed and checkpointed
    it, else its narrowed checkpoint."""
    return features if narrowed else _narrow(features, cols)


def histogram_fixed(features: DataFrame, column: str = "age",
                    bins: int = AGE_HISTOGRAM_BINS, *, narrowed: bool = False,
                    memo: dict | None = None) -> DataFrame:
    data = _prepared(features, [column], narrowed)
    lo, hi, k = _fixed_bins(data, column, bins, memo)
    return stats.histogram(data, column, lo, hi, k)


def histogram_auto(features: DataFrame, column: str = "los", *, narrowed: bool = False,
                   memo: dict | None = None) -> DataFrame:
    data = _prepared(features, [column], narrowed)
    lo, hi, k = _auto_bins(data, column, memo)
    return stats.histogram(data, column, lo, hi, k)


def histogram_by_class(features: DataFrame, column: str = "los", by: str = LABEL, *,
                       narrowed: bool = False, memo: dict | None = None) -> DataFrame:
    """Per-class histograms on edges computed over both classes together."""
    data = _prepared(features, [column, by], narrowed).where(
        F.col(column).isNotNull() & F.col(by).isNotNull())
    lo, hi, k = _auto_bins(data, column, memo, by)
    classes = sorted(_value_summary(data, column, by, memo, by))
    return stats.histogram(data, column, lo, hi, k, by=by, classes=classes)


def _kde(data: DataFrame, column: str, summary: dict, grids: dict, by: str | None,
         points: int = DENSITY_GRID_POINTS) -> tuple[DataFrame, dict]:
    """Density per class for classes with two or more values and nonzero
    variance; bandwidth by Scott's rule, ``std * n^(-1/5)``."""
    usable = {c: s for c, s in summary.items() if s[0] >= 2 and s[3] and s[3] > 0}
    bw = {c: s[3] * s[0] ** (-1.0 / 5.0) for c, s in usable.items()}
    if not usable:
        return None, bw
    grid_of = grids
    grids = {c: grid_of(c, usable[c], bw[c]) for c in usable}
    counts = {c: s[0] for c, s in usable.items()}
    return stats.gaussian_kde(data, column, grids, bw, counts, by=by, points=points), bw


def _empty(spark, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def density_overlay(features: DataFrame, column: str = "age",
                    bins: int = AGE_HISTOGRAM_BINS, *, narrowed: bool = False,
                    memo: dict | None = None) -> DataFrame:
    """Density of ``column`` scaled to the counts of a ``bins``-bin histogram
    (``bins=None``: the automatic bin count)."""
    schema = "grid_index int, x double, density double, count_density double"
    data = _prepared(features, [column], narrowed)
    summary = _value_summary(data, column, None, memo)
    if bins is None:
        lo, hi, k = _auto_bins(data, column, memo)
    else:
        lo, hi, k = _fixed_bins(data, column, bins, memo)
    dens, _ = _kde(data, column, summary, lambda c, s, h: (s[1], s[2]), None)
    if dens is None:
        return _empty(features.sparkSession, schema)
    n = summary[None][0]
    width = (hi - lo) / k
    return dens.select("grid_index", "x", "density",
                       (F.col("density") * F.lit(float(n) * width)).alias("count_density"))


def density_by_class(features: DataFrame, column: str = "age", by: str = LABEL, *,
                     narrowed: bool = False, memo: dict | None = None) -> DataFrame:
    """Per-class density over each class's range widened by three bandwidths,
    weighted by the class's share of rows."""
    schema = f"{by} bigint, grid_index int, x double, density double, weighted_density double"
    data = _prepared(features, [column, by], narrowed).where(
        F.col(column).isNotNull() & F.col(by).isNotNull())
    summary = _value_summary(data, column, by, memo, by)
    total = sum(s[0] for s in summary.values())
    dens, _ = _kde(data, column, summary,
                   lambda c, s, h: (s[1] - 3 * h, s[2] + 3 * h), by)
    if dens is None:
        return _empty(features.sparkSession, schema)
    share = None
    for c, s in summary.items():
        cond = F.col(by) == F.lit(c)
        share = (F.when(cond, F.lit(s[0] / total)) if share is None
                 else share.when(cond, F.lit(s[0] / total)))
    return dens.select(by, "grid_index", "x", "density",
                       (F.col("density") * share).alias("weighted_density"))


def density_by_class_on_bins(features: DataFrame, column: str = "los", by: str = LABEL, *,
                             narrowed: bool = False, memo: dict | None = None) -> DataFrame:
    """Per-class density on the shared overall range, scaled to each class's
    counts in the shared automatic bins."""
    schema = f"{by} bigint, grid_index int, x double, density double, count_density double"
    data = _prepared(features, [column, by], narrowed).where(
        F.col(column).isNotNull() & F.col(by).isNotNull())
    overall = _value_summary(data, column, None, memo, by)
    if not overall:
        return _empty(features.sparkSession, schema)
    _, lo_all, hi_all, _ = overall[None]
    lo, hi, k = _auto_bins(data, column, memo, by)
    width = (hi - lo) / k
    summary = _value_summary(data, column, by, memo, by)
    dens, _ = _kde(data, column, summary, lambda c, s, h: (lo_all, hi_all), by)
    if dens is None:
        return _empty(features.sparkSession, schema)
    scale = None
    for c, s in summary.items():
        cond = F.col(by) == F.lit(c)
        scale = (F.when(cond, F.lit(float(s[0]) * width)) if scale is None
                 else scale.when(cond, F.lit(float(s[0]) * width)))
    return dens.select(by, "grid_index", "x", "density",
                       (F.col("density") * scale).alias("count_density"))


# --------------------------------------------------------------------------
# Distribution reports

REPORT_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("feature", T.StringType()),
    T.StructField(LABEL, T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("lo", T.DoubleType()),
    T.StructField("hi", T.DoubleType()),
    T.StructField("value", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("density", T.DoubleType()),
])


def _as_report(df: DataFrame, kind: str, feature, **cols) -> DataFrame:
    out = []
    for field in REPORT_SCHEMA.fields:
        name = field.name
        if name == "kind":
            expr = F.lit(kind)
        elif name == "feature":
            expr = feature if not isinstance(feature, str) else F.lit(feature)
        elif name in cols:
            expr = cols[name]
        else:
            expr = F.lit(None)
        out.append(expr.cast(field.dataType).alias(name))
    return df.select(*out)


def _hist_rows(h: DataFrame, feature: str, by: str | None) -> DataFrame:
    return _as_report(h, "histogram", feature, position=F.col("bin_index"),
                      lo=F.col("bin_lo"), hi=F.col("bin_hi"), n=F.col("n"),
                      **({LABEL: F.col(by)} if by else {}))


def _count_rows(c: DataFrame, by: str | None) -> DataFrame:
    return _as_report(c, "count", F.col("column"), value=F.col("value"), n=F.col("n"),
                      **({LABEL: F.col(by)} if by else {}))


def _density_rows(d: DataFrame, feature: str, by: str | None, scaled: str) -> DataFrame:
    return _as_report(d, "density", feature, position=F.col("grid_index"), lo=F.col("x"),
                      hi=F.col("x"), density=F.col(scaled), **({LABEL: F.col(by)} if by else {}))


def distribution_report(features: DataFrame) -> DataFrame:
    """Distributions of age, gender, stay length, ethnicity and prior stays,
    overall and by readmission class, as one long table.

    ``kind`` is histogram (``position`` = bin, ``lo``/``hi`` its edges),
    count (``value`` = category) or density (``position`` = grid point, ``lo``
    = ``hi`` = x, ``density`` scaled to histogram counts, or by class share
    for the per-class age curve). ``readmitted_next`` is NULL for overall rows.
    """
    df = _narrow(with_ethnicity(features),
                 ["age", "gender", "los", "ethnicity", "prior_admissions", LABEL])
    # One checkpoint serves every part; each summary and bin rule is computed once.
    shared = {"narrowed": True, "memo": {}}
    parts = [
        _hist_rows(histogram_fixed(df, "age", **shared), "age", None),
        _density_rows(density_overlay(df, "age", **shared), "age", None, "count_density"),
        _hist_rows(histogram_auto(df, "los", **shared), "los", None),
        _density_rows(density_overlay(df, "los", bins=None, **shared), "los", None,
                      "count_density"),
        _count_rows(stats.value_counts(df, ["gender", "ethnicity", "prior_admissions"]), None),
        _count_rows(stats.value_counts(df, ["gender", "prior_admissions"], by=LABEL), LABEL),
        _hist_rows(histogram_by_class(df, "los", **shared), "los", LABEL),
        _density_rows(density_by_class_on_bins(df, "los", **shared), "los", LABEL,
                      "count_density"),
        _density_rows(density_by_class(df, "age", **shared), "age", LABEL, "weighted_density"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def balanced_distribution_report(features: DataFrame, seed: int = 0) -> DataFrame:
    """Age, gender, stay length and prior-stay distributions by class after
    balancing the classes (all class-0 rows plus as many class-1 draws)."""
    narrow = features.select("stay_id", "note_id", "age", "gender", "los", "prior_admissions",
                             LABEL)
    balanced = _narrow(balance_classes(narrow, LABEL, seed),
                       ["age", "gender", "los", "prior_admissions", LABEL])
    shared = {"narrowed": True, "memo": {}}
    parts = [
        _hist_rows(histogram_by_class(balanced, "age", **shared), "age", LABEL),
        _density_rows(density_by_class_on_bins(balanced, "age", **shared), "age", LABEL,
                      "count_density"),
        _count_rows(stats.value_counts(balanced, ["gender", "prior_admissions"], by=LABEL), LABEL),
        _hist_rows(histogram_by_class(balanced, "los", **shared), "los", LABEL),
        _density_rows(density_by_class_on_bins(balanced, "los", **shared), "los", LABEL,
                      "count_density"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
