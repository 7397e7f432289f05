"""Per-entity feature blocks: summaries of measurements, score means, derived values.

Every block is keyed by one column and has one row per key, so blocks can be
joined to a cohort without multiplying rows. Aggregating blocks reduce their
input with partial (map-side) aggregation before the shuffle, which keeps a hot
key (one stay holding a large share of all measurements) from landing whole in
one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions import body_mass_index, midpoint, quoted
from cohortflow.sources.tables import nan_to_null


def summary_columns(cols: Sequence[str]) -> list[Column]:
    """avg_, max_ and min_ of each column, in that order of groups."""
    return ([F.avg(c).alias(f"avg_{c}") for c in cols]
            + [F.max(c).alias(f"max_{c}") for c in cols]
            + [F.min(c).alias(f"min_{c}") for c in cols])


def last_observed_columns(ts: str, cols: Sequence[str], prefix: str = "last_") -> list[Column]:
    """Aggregates giving each column's value at its latest non-NULL time.

    ``max`` over ``struct(ts, value)`` (NULL where the value is missing)
    picks the latest time and, among readings at that time, the largest
    value. Each column is resolved independently.
    """
    t = quoted(ts)
    return [F.expr(f"max(CASE WHEN {quoted(c)} IS NOT NULL "
                   f"THEN named_struct('t', {t}, 'v', {quoted(c)}) END).v").alias(f"{prefix}{c}")
            for c in cols]


def summarize(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Mean, maximum and minimum of ``cols`` per ``key``; NULL and NaN skipped."""
    clean = nan_to_null(df.select(key, *cols), cols)
    return clean.groupBy(key).agg(*summary_columns(cols))


def last_observed(df: DataFrame, key: str, ts: str, cols: Sequence[str]) -> DataFrame:
    """Per ``key``, the last non-missing value of each column (see
    :func:`last_observed_columns`)."""
    clean = nan_to_null(df.select(key, ts, *cols), cols)
    return clean.groupBy(key).agg(*last_observed_columns(ts, cols))


def measurement_block(df: DataFrame, key: str, ts: str, cols: Sequence[str]) -> DataFrame:
    """Summary and last observed value of ``cols`` in one pass over the table.

    One scan and one shuffle serve all four feature groups (mean, max, min,
    last), instead of an aggregate and a separate window over the same rows.
    """
    clean = nan_to_null(df.select(key, ts, *cols), cols)
    return clean.groupBy(key).agg(*summary_columns(cols), *last_observed_columns(ts, cols))


def score_means(anchor: DataFrame, events: DataFrame, key: str, anchor_col: str,
                event_scores: Mapping[str, str], name_col: str = "score_name",
                value_col: str = "score_value", anchored: bool = False) -> DataFrame:
    """Mean of each severity score per ``key``.

    ``anchor`` holds one score in a wide column (``anchor_col``); ``events``
    holds the others in long form (``name_col``, ``value_col``). Both are
    stacked into one long relation and reduced by a single aggregation, so the
    result needs one shuffle rather than one per score plus outer joins.

    With ``anchored`` only keys present in ``anchor`` are kept (absent scores
    NULL); otherwise every key of either input appears.
    """
    anchor_long = anchor.select(
        F.col(key), F.lit(anchor_col).alias("_score"),
        F.col(anchor_col).cast("double").alias("_value"), F.lit(1).alias("_anchor"))
    events_long = events.select(
        F.col(key), F.col(name_col).alias("_score"),
        F.col(value_col).cast("double").alias("_value"), F.lit(0).alias("_anchor"))
    stacked = nan_to_null(anchor_long.unionByName(events_long), ["_value"])
    aggs = [F.avg(F.when(F.col("_score") == F.lit(anchor_col), F.col("_value"))).alias(anchor_col)]
    aggs += [F.avg(F.when(F.col("_score") == F.lit(name), F.col("_value"))).alias(out)
             for out, name in event_scores.items()]
    aggs.append(F.max("_anchor").alias("_has_anchor"))
    means = stacked.groupBy(key).agg(*aggs)
    if anchored:
        means = means.where(F.col("_has_anchor") == 1)
    return means.drop("_has_anchor")


def stack_reduce(key: str, sources: Mapping[str, DataFrame], aggregates: Sequence[Column],
                 required: Sequence[str] = ()) -> DataFrame:
    """Reduce several keyed tables in one aggregation instead of joining them.

    Each source is tagged with its name in ``_src`` and all are stacked by
    column name (missing columns NULL), then grouped once by ``key``:
    ``aggregates`` pick each source's values with ``when(_src == name, ...)``.
    A key appears when it has a row in every source named in ``required`` (as
    an inner join would demand); other sources are optional (as a left join).
    For sources with one row per key (their first column unique), ``max`` of
    the tagged value is that row's value.

    One shuffle of the narrow stacked rows replaces one exchange and join per
    source.
    """
    stacked = None
    for name, df in sources.items():
        tagged = df.withColumn("_src", F.lit(name))
        stacked = tagged if stacked is None else stacked.unionByName(tagged, allowMissingColumns=True)
    flags = [F.max((F.col("_src") == F.lit(name)).cast("int")).alias(f"_has_{name}")
             for name in required]
    reduced = stacked.groupBy(key).agg(*aggregates, *flags)
    for name in required:
        reduced = reduced.where(F.col(f"_has_{name}") == 1)
    return reduced.drop(*[f"_has_{name}" for name in required])


def from_source(name: str, column: str) -> Column:
    """The value of ``column`` on rows of source ``name`` (for stack_reduce)."""
    return F.expr(f"CASE WHEN _src = '{name}' THEN {quoted(column)} END")


def lab_midpoints(df: DataFrame, key: str, names: Sequence[str]) -> DataFrame:
    """``(<name>_min + <name>_max) / 2`` per row for each analyte."""
    cols = [f"{n}_{side}" for n in names for side in ("min", "max")]
    clean = nan_to_null(df.select(key, *cols), cols)
    return clean.select(key, *[midpoint(f"{n}_min", f"{n}_max").alias(n) for n in names])


def body_measures(weight: DataFrame, height: DataFrame, key: str = "stay_id") -> DataFrame:
    """Weight paired with height per ``key`` (both rows must exist) and BMI."""
    w = nan_to_null(weight.select(key, "weight"))
    h = nan_to_null(height.select(key, "height"))
    return (w.join(h, on=key, how="inner")
             .select(key, "weight", "height",
                     body_mass_index("weight", "height").alias("bmi")))
