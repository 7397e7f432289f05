"""Profiles, rates, histograms and kernel densities of a feature table.

Everything is an aggregation with map-side partial aggregation; the only data
that reaches the driver are bounded summaries (a few numbers per column, per
class or per bin) used as parameters of the next pass.

Exact quantiles never gather a column into one task: :func:`exact_quantiles`
narrows each target rank with bucket counts over the value range, pass after
pass, until a rank's window holds a single value; each pass returns one row per
open rank.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.session import checkpoint_root
from cohortflow.functions import bin_index, bin_label, round_up, value_text
from cohortflow.operators.ranges import order_pieces
from cohortflow.sources.tables import nan_to_null

NUMERIC_TYPES = (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DoubleType,
                 T.FloatType)

# Buckets per refinement pass of the exact quantile search.
QUANTILE_BUCKETS = 4096

# Characters by which text values are first compared.
PREFIX_LENGTH = 64


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def to_long(df: DataFrame, cols: Sequence[str], value_type: str = "double",
            as_text: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``cols`` into (``column``, ``value``) rows, one per input cell.

    ``as_text`` prints values as text (whole floating-point numbers without
    decimals); otherwise values are cast to ``value_type`` and NaN becomes
    NULL.
    """
    if not as_text:
        # One cast per column in a single projection, then Spark's unpivot.
        casts = [f"CAST(`{c}` AS {value_type}) AS `{c}`" for c in cols]
        long = df.selectExpr(*[f"`{k}`" for k in keep], *casts).unpivot(
            list(keep), list(cols), "column", "value")
        return nan_to_null(long, ["value"]) if value_type == "double" else long
    types = {f.name: f.dataType for f in df.schema.fields}
    cells = [F.struct(F.lit(c).alias("column"), value_text(F.col(c), types[c]).alias("value"))
             for c in cols]
    return df.select(*keep, F.explode(F.array(*cells)).alias("_cell")).select(
        *keep, "_cell.column", "_cell.value")


# --------------------------------------------------------------------------
# Rates


def overall_rate(df: DataFrame, label: str = "readmitted_next") -> DataFrame:
    """Row count, label sum and their ratio in percent (NULL for no rows).
    A NULL label counts in the row count only."""
    return df.agg(F.count(F.lit(1)).alias("n"),
                  F.sum(F.col(label).cast("bigint")).alias("readmitted")).select(
        "n", "readmitted",
        F.try_divide(F.col("readmitted") * F.lit(100.0), F.col("n")).alias("rate_pct"))


def rate_by_value(df: DataFrame, column: str, label: str = "readmitted_next") -> DataFrame:
    """Rate in percent per distinct value of ``column`` (as text), in order of
    the values; rows with a NULL value or label are skipped."""
    dtype = df.schema[column].dataType
    clean = df.select(F.col(column), F.col(label))
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        clean = nan_to_null(clean, [column])
    clean = clean.where(F.col(column).isNotNull() & F.col(label).isNotNull())
    return (clean.groupBy(column)
                 .agg(F.count(F.lit(1)).alias("n"),
                      (F.avg(label) * F.lit(100.0)).alias("rate_pct"))
                 .orderBy(column)
                 .select(value_text(F.col(column), dtype).alias("value"), "n", "rate_pct"))


def rate_by_ceiling(df: DataFrame, column: str, out: str,
                    label: str = "readmitted_next") -> DataFrame:
    """Rate in percent per rounded-up value of ``column``, in order of the values."""
    clean = nan_to_null(df.select(column, label), [column]).where(
        F.col(column).isNotNull() & F.col(label).isNotNull())
    return (clean.groupBy(round_up(column).alias(out))
                 .agg(F.count(F.lit(1)).alias("n"),
                      (F.avg(label) * F.lit(100.0)).alias("rate_pct"))
                 .orderBy(out))


def rate_report(df: DataFrame, breakdowns: Sequence[tuple], label: str = "readmitted_next") -> DataFrame:
    """Several rate breakdowns in one pass.

    ``breakdowns`` holds (feature, column, grouping); grouping is ``"value"``,
    ``"ceiling"`` or a list of right-closed edges applied to rounded-up
    values. Each row contributes one (feature, bin_index, bin_label) entry
    per breakdown; a single grouping aggregates them all. Value and ceiling
    groups have a NULL bin_index. The groups of a breakdown come in order of their
    values.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    entries = []
    for feature, column, grouping in breakdowns:
        dtype = types[column]
        v = F.col(column)
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            v = F.nanvl(v, F.lit(None).cast("double"))
        if grouping == "value":
            idx, lab = F.lit(None).cast("int"), value_text(v, dtype)
            place = v.cast("double") if isinstance(dtype, NUMERIC_TYPES) else F.lit(None).cast("double")
        elif grouping == "ceiling":
            idx, lab = F.lit(None).cast("int"), round_up(v).cast("string")
            place = round_up(v).cast("double")
        else:
            idx = bin_index(round_up(v), grouping)
            lab, place = bin_label(idx, grouping), idx.cast("double")
        entries.append(F.when(v.isNotNull(), F.struct(
            F.lit(feature).alias("feature"), idx.alias("bin_index"), lab.alias("bin_label"),
            place.alias("_place"))))
    exploded = (df.where(F.col(label).isNotNull())
                  .select(F.col(label), F.explode(F.array(*entries)).alias("_g"))
                  .where(F.col("_g").isNotNull())
                  .select("_g.*", label))
    return (exploded.groupBy("feature", "bin_index", "bin_label")
                    .agg(F.min("_place").alias("_place"), F.count(F.lit(1)).alias("n"),
                         (F.avg(label) * F.lit(100.0)).alias("rate_pct"))
                    .orderBy("feature", "_place", "bin_label").drop("_place"))


def rate_by_bins(df: DataFrame, column: str, edges: Sequence,
                 label: str = "readmitted_next") -> DataFrame:
    """Rate in percent per right-closed range of rounded-up ``column``
    values; ranges without rows are absent."""
    return rate_report(df, [(column, column, list(edges))], label).drop("feature")


def labelled_bins(df: DataFrame, column: str, edges: Sequence, keep: Sequence[str]) -> DataFrame:
    """Each non-NULL value with its right-closed range over rounded-up values."""
    v = F.nanvl(F.col(column).cast("double"), F.lit(None).cast("double"))
    return (df.select(*keep, v.alias("value"))
              .where(F.col("value").isNotNull())
              .select(*keep, "value", bin_index(round_up("value"), edges).alias("bin_index"))
              .withColumn("bin_label", bin_label("bin_index", edges)))


# --------------------------------------------------------------------------
# Exact quantiles


def _interpolation_targets(counts: Mapping, probs: Sequence[float]):
    """(group, p) -> (lower rank, upper rank, fraction), ranks 0-based."""
    out = {}
    for g, n in counts.items():
        if not n:
            continue
        for p in probs:
            pos = p * (n - 1)
            lo = math.floor(pos)
            out[(g, p)] = (lo, min(lo + 1, n - 1), pos - lo)
    return out


def exact_quantiles(spark: SparkSession, long: DataFrame, key: str, value: str,
                    probs: Sequence[float], buckets: int = QUANTILE_BUCKETS,
                    summary: Mapping | None = None) -> dict:
    """Linearly interpolated quantiles of ``value`` per ``key``, exactly.

    For every needed rank the search keeps a value window [lo, hi] known to
    hold it and the count of values below the window. Ranks at infinite values
    follow from how many there are; the search runs among the finite ones. Each
    pass counts the
    values of every open window in ``buckets`` equal-width buckets (with their
    actual min and max) in one aggregation, and the window shrinks to the
    bucket holding the rank; the bucket is picked on the executors by a
    running count over that rank's bucket rows. A window whose values are all
    equal is resolved. Every pass returns one row per open rank to the driver.

    ``long`` is scanned once per pass; callers should pass materialised data.
    ``summary`` ({key: (count, min, max)} of the non-missing values) saves
    the first pass when the caller has it. Returns {(key, p): quantile}; keys
    without values are absent.
    """
    clean = long.select(F.col(key).alias("_k"), F.col(value).cast("double").alias("_v")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v"))
    if summary is None:
        summary = {r["_k"]: (r["n"], r["lo"], r["hi"]) for r in clean.groupBy("_k").agg(
            F.count(F.lit(1)).alias("n"), F.min("_v").alias("lo"),
            F.max("_v").alias("hi")).collect()}
    summary = {k: v for k, v in summary.items() if v[0]}
    counts = {k: v[0] for k, v in summary.items()}
    targets = _interpolation_targets(counts, probs)
    ranks = sorted({(g, r) for (g, _), (a, b, _) in targets.items() for r in (a, b)},
                   key=lambda x: (str(x[0]), x[1]))
    infinite = [k for k, (_, lo, hi) in summary.items() if math.isinf(lo) or math.isinf(hi)]
    inside = {k: (0, n, lo, hi) for k, (n, lo, hi) in summary.items()}
    if infinite:
        finite = F.when(F.abs("_v") < F.lit(math.inf), F.col("_v"))
        # One row per column with an infinite value.
        inside |= {r["_k"]: (r["below"], r["n"], r["lo"], r["hi"]) for r in clean.where(
            F.col("_k").isin(infinite)).groupBy("_k").agg(
                F.count_if(F.col("_v") == -math.inf).alias("below"), F.count(finite).alias("n"),
                F.min(finite).alias("lo"), F.max(finite).alias("hi")).collect()}
    windows, found = {}, {}
    for g, rank in ranks:
        below, n, lo, hi = inside[g]
        if below <= rank < below + n:
            windows[(g, rank)] = (lo, hi, below, n)
        else:
            found[(g, rank)] = -math.inf if rank < below else math.inf
    key_type = long.schema[key].dataType
    schema = T.StructType([T.StructField("_t", T.IntegerType()), T.StructField("_k", key_type),
                           T.StructField("_lo", T.DoubleType()), T.StructField("_hi", T.DoubleType()),
                           T.StructField("_off", T.LongType())])

    def in_windows(open_windows):
        # Bounded: one row per open rank, broadcast to the scan.
        ids = {t: i for i, t in enumerate(open_windows)}
        rows = [(ids[t], t[0], w[0], w[1], t[1] - w[2]) for t, w in open_windows.items()]
        tdf = spark.createDataFrame(rows, schema)
        inside = (clean.join(F.broadcast(tdf), "_k")
                       .where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))))
        return ids, inside

    while windows:
        for tgt, (lo, hi, below, n) in list(windows.items()):
            if lo == hi:
                found[tgt] = lo
                del windows[tgt]
        if not windows:
            break
        ids, inside = in_windows(windows)
        # Neither overflows for a wide window nor becomes zero for a narrow one.
        width = F.greatest(F.col("_hi") / buckets - F.col("_lo") / buckets, F.lit(5e-324))
        b = F.floor(F.least((F.col("_v") - F.col("_lo")) / width, F.lit(buckets - 1.0))).cast("int")
        counted = (inside.groupBy("_t", "_off", b.alias("_b"))
                         .agg(F.count(F.lit(1)).alias("c"), F.min("_v").alias("mn"),
                              F.max("_v").alias("mx")))
        # At most ``buckets`` rows per rank are ordered in one task.
        before = Window.partitionBy("_t").orderBy("_b").rowsBetween(
            Window.unboundedPreceding, -1)
        got = (counted.withColumn("_acc", F.coalesce(F.sum("c").over(before), F.lit(0)))
                      .where((F.col("_acc") <= F.col("_off"))
                             & (F.col("_off") < F.col("_acc") + F.col("c")))
                      .select("_t", "mn", "mx", "_acc", "c").collect())
        by_id = {r["_t"]: r for r in got}
        for t, (_, _, below, _) in windows.items():
            r = by_id[ids[t]]
            windows[t] = (r["mn"], r["mx"], below + r["_acc"], r["c"])
    out = {}
    for (g, p), (a, b, frac) in targets.items():
        va, vb = found[(g, a)], found[(g, b)]
        out[(g, p)] = va + frac * (vb - va) if frac and va != vb else va
    return out


# --------------------------------------------------------------------------
# Profiles


def numeric_profile(spark: SparkSession, df: DataFrame, cols: Sequence[str] | None = None,
                    exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """count, mean, sample std, min, quartiles and max per numeric column.

    NULL and NaN are skipped. Quartiles interpolate linearly between ranks;
    ``exact=False`` uses ``percentile_approx`` with ``accuracy`` (rank error
    about 1/accuracy of the count) in a single pass instead of the exact
    search.
    """
    cols = list(cols) if cols is not None else numeric_columns(df)
    long = to_long(df, cols)
    probs = (0.25, 0.5, 0.75)
    base_aggs = [F.count("value").alias("count"), F.avg("value").alias("mean"),
                 F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
                 F.max("value").alias("max")]
    if not exact:
        q = F.percentile_approx("value", list(probs), accuracy)
        prof = long.groupBy("column").agg(*base_aggs, q.alias("_q"))
        prof = prof.select("column", "count", "mean", "std", "min",
                           *[F.col("_q")[i].alias(n) for i, n in enumerate(("q25", "q50", "q75"))],
                           "max")
    else:
        # The columns are kept side by side and turned into cells in each pass.
        checkpoint_root(spark)
        long = to_long(df.select(*cols).checkpoint(), cols)
        # One row per column; its count, min and max start the quantile search.
        base = long.groupBy("column").agg(*base_aggs).collect()
        quant = exact_quantiles(spark, long, "column", "value", probs,
                                summary={r["column"]: (r["count"], r["min"], r["max"]) for r in base})
        rows = [(r["column"], r["count"], r["mean"], r["std"], r["min"],
                 quant.get((r["column"], 0.25)), quant.get((r["column"], 0.5)),
                 quant.get((r["column"], 0.75)), r["max"]) for r in base]
        prof = spark.createDataFrame(rows, "column string, count bigint, mean double, std double, "
                                           "min double, q25 double, q50 double, q75 double, "
                                           "max double")
    # Columns without any row still get theirs.
    names = spark.createDataFrame([(c,) for c in cols], "column string")
    return names.join(prof, "column", "left").select(
        "column", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        "mean", "std", "min", "q25", "q50", "q75", "max")


def class_separation(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """How well each column alone tells ``label`` 1 from 0: the share of all
    (class-1 row, class-0 row) pairs whose class-1 row has the larger value, equal
    values counting half (area under the ROC curve).

    Rows without a value are skipped for that column; ``auc`` is NULL where a class
    has none. Rows are counted per value; the values of a column are then cut into
    range pieces, so a column with very many values spreads over many tasks.
    """
    per_value = (to_long(df, cols, keep=[label]).where(F.col("value").isNotNull())
                 .groupBy("column", "value").agg(F.count_if(F.col(label) == 0).alias("n_0"),
                                                 F.count_if(F.col(label) == 1).alias("n_1")))
    smaller = Window.partitionBy("column", "_piece").orderBy("value").rowsBetween(
        Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("n_0").over(smaller), F.lit(0))
    per_piece = (order_pieces(per_value, "column", [F.col("value").asc()])
                 .withColumn("_won", F.col("n_1") * (below + F.col("n_0") / 2))
                 .groupBy("column", "_piece").agg(*[F.sum(c).alias(c) for c in ("n_0", "n_1", "_won")]))
    earlier = Window.partitionBy("column").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    won = F.col("_won") + F.col("n_1") * F.coalesce(F.sum("n_0").over(earlier), F.lit(0)).cast("double")
    totals = (per_piece.withColumn("_won", won)
              .groupBy("column").agg(*[F.sum(c).alias(c) for c in ("n_0", "n_1", "_won")]))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_0", "n_1")]
    return names.join(totals, "column", "left").select(
        F.col("column").alias("feature"), *counts,
        F.try_divide(F.col("_won"), F.col("n_0").cast("double") * F.col("n_1")).alias("auc"))


def category_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """count, distinct values, most frequent value (ties to the smallest) and
    its frequency per text column; NULL skipped.

    Values are told apart by a digest, so long texts are not shuffled. The smallest
    of the most frequent values is found by its first characters; only values that
    share them with it are then compared whole.
    """
    cols = list(cols) if cols is not None else string_columns(df)
    spark = df.sparkSession
    checkpoint_root(spark)
    prefix = F.left("value", F.lit(PREFIX_LENGTH)).alias("prefix")
    digest = F.when(F.length("value") > PREFIX_LENGTH, F.unhex(F.sha2("value", 256))).alias("digest")
    per_value = (to_long(df, cols, value_type="string").where(F.col("value").isNotNull())
                 .select("column", prefix, digest)
                 .groupBy("column", "prefix", "digest").agg(F.count(F.lit(1)).alias("n")).checkpoint())
    # A text that ends with its prefix comes before all that go on.
    top = F.min(F.struct((-F.col("n")).alias("neg"), "prefix", F.col("digest").isNotNull().alias("longer")))
    # One row per column.
    found = {r["column"]: r for r in per_value.groupBy("column").agg(
        F.sum("n").alias("count"), F.count(F.lit(1)).alias("unique"), top.alias("top")).collect()}
    rows = []
    for column in cols:
        if column not in found:
            rows.append((column, 0, 0, None, None))
            continue
        _, count, unique, (neg, value, longer) = found[column]
        if longer:
            tied = per_value.where((F.col("column") == column) & (F.col("n") == -neg) & (F.col("prefix") == value))
            value = (df.select(F.col(column).alias("value")).where(F.startswith("value", F.lit(value)))
                     .select("value", digest).join(tied, "digest", "left_semi").agg(F.min("value")).first()[0])
        rows.append((column, count, unique, value, -neg))
    return spark.createDataFrame(rows, "column string, count bigint, unique bigint, top string, freq bigint")


def value_counts(df: DataFrame, cols: Sequence[str], by: str | None = None) -> DataFrame:
    """Rows per non-NULL value (as text) of each column, optionally per ``by``."""
    keep = [by] if by else []
    long = to_long(df, cols, as_text=True, keep=keep).where(F.col("value").isNotNull())
    if by:
        long = long.where(F.col(by).isNotNull())
    return long.groupBy("column", "value", *keep).agg(F.count(F.lit(1)).alias("n"))


# --------------------------------------------------------------------------
# Histograms


def auto_bin_count(n: int, lo: float, hi: float, q25: float, q75: float) -> int:
    """Bin count of the automatic rule: the smaller of the Freedman-Diaconis
    and Sturges widths, floored by the Sturges-like range/(2 sqrt n)."""
    rng = hi - lo
    if n == 0 or rng == 0:
        return 1
    fd = 2.0 * (q75 - q25) * n ** (-1.0 / 3.0)
    width = min(max(fd, rng / (2.0 * math.sqrt(n))), rng / (math.log2(n) + 1.0))
    if width == 0:
        return 1
    return int(math.ceil(rng / width))


def histogram_edges(lo: float, hi: float) -> tuple[float, float]:
    """The binned range; a constant column spans its value plus and minus 0.5."""
    if lo == hi:
        return lo - 0.5, hi + 0.5
    return lo, hi


def bin_of(x, lo: float, hi: float, k: int):
    """Equal-width bin index over [lo, hi]: left-closed, the last bin also
    holding ``hi``. A first estimate from the scaled offset is corrected
    against the exact edges ``lo + i * ((hi - lo) / k)`` so values on an edge
    land where the edge comparison puts them."""
    step = (hi - lo) / k
    est = F.least(F.floor(((x - F.lit(lo)) / F.lit(hi - lo)) * F.lit(float(k))).cast("int"),
                  F.lit(k - 1))
    edge_lo = F.lit(lo) + est.cast("double") * F.lit(step)
    edge_hi = F.when(est + 1 == k, F.lit(hi)).otherwise(
        F.lit(lo) + (est + 1).cast("double") * F.lit(step))
    return (F.when(x < edge_lo, est - 1)
             .when((est < F.lit(k - 1)) & (x >= edge_hi), est + 1)
             .otherwise(est))


def histogram(df: DataFrame, column: str, lo: float, hi: float, k: int,
              by: str | None = None, classes: Sequence | None = None) -> DataFrame:
    """Counts in ``k`` equal-width bins over [lo, hi]; empty bins included.

    With ``by``, one histogram per class in ``classes`` on the same edges.
    The bin relation (``k`` rows, or ``k`` per class) comes from
    ``spark.range``, so it is distributed rather than built on the driver.
    """
    spark = df.sparkSession
    x = F.col("_x")
    keep = [F.col(by)] if by else []
    vals = nan_to_null(df.select(*keep, F.col(column).cast("double").alias("_x")), ["_x"]).where(
        x.isNotNull())
    if by:
        vals = vals.where(F.col(by).isNotNull())
    counted = vals.groupBy(*([by] if by else []), bin_of(x, lo, hi, k).alias("bin_index")).agg(
        F.count(F.lit(1)).alias("n"))
    step = (hi - lo) / k
    n_classes = len(classes) if by else 1
    # One row per (class, bin), numbered by spark.range: class i, bin j is
    # row i * k + j.
    bins = spark.range(n_classes * k).select(
        (F.col("id") % k).cast("int").alias("bin_index"),
        (F.col("id") / k).cast("int").alias("_c"))
    bins = bins.select(
        "bin_index", "_c",
        (F.lit(lo) + F.col("bin_index").cast("double") * F.lit(step)).alias("bin_lo"),
        F.when(F.col("bin_index") == k - 1, F.lit(hi)).otherwise(
            F.lit(lo) + (F.col("bin_index") + 1).cast("double") * F.lit(step)).alias("bin_hi"))
    if by:
        dtype = df.schema[by].dataType
        labels = F.array(*[F.lit(c).cast(dtype) for c in classes])
        bins = bins.withColumn(by, F.element_at(labels, F.col("_c") + 1))
        key = [by, "bin_index"]
    else:
        key = ["bin_index"]
    bins = bins.drop("_c")
    return (bins.join(counted, key, "left")
                .select(*key, "bin_lo", "bin_hi",
                        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


# --------------------------------------------------------------------------
# Kernel densities


def gaussian_kde(df: DataFrame, column: str, grids: Mapping, bandwidths: Mapping,
                 counts: Mapping, by: str | None = None, points: int = 200) -> DataFrame:
    """Gaussian kernel density on a grid per class.

    ``grids`` maps class -> (lo, hi) and ``bandwidths`` class -> h; ``counts``
    class -> number of values. Values are first reduced to (class, value,
    multiplicity); each distinct value then adds its kernel at every grid
    point inside the task (an array of ``points`` terms), and the per-point
    sums are combined by one aggregation. No join of values with the grid is
    formed. With ``by=None`` the single class key is ``None``.
    """
    keep = [F.col(by)] if by else [F.lit(None).alias("_cls")]
    cls_col = by if by else "_cls"
    vals = nan_to_null(df.select(*keep, F.col(column).cast("double").alias("_x")), ["_x"]).where(
        F.col("_x").isNotNull())
    wanted = [c for c in grids if c in bandwidths]
    if by:
        vals = vals.where(F.col(by).isin(wanted))
    distinct = vals.groupBy(cls_col, "_x").agg(F.count(F.lit(1)).alias("_m"))

    def param(values: Mapping):
        expr = None
        for c in wanted:
            cond = (F.col(cls_col) == F.lit(c)) if by else F.lit(True)
            expr = (F.when(cond, F.lit(float(values[c]))) if expr is None
                    else expr.when(cond, F.lit(float(values[c]))))
        return expr

    lo = param({c: grids[c][0] for c in wanted})
    hi = param({c: grids[c][1] for c in wanted})
    h = param(bandwidths)
    terms = F.transform(
        F.sequence(F.lit(0), F.lit(points - 1)),
        lambda j: F.col("_m").cast("double") * F.exp(
            F.lit(-0.5) * F.pow((F.col("_lo") + j.cast("double") * (F.col("_hi") - F.col("_lo"))
                                 / F.lit(float(points - 1)) - F.col("_x")) / F.col("_h"), 2)))
    contributions = (distinct.select(cls_col, "_x", "_m", lo.alias("_lo"), hi.alias("_hi"),
                                     h.alias("_h"))
                     .select(cls_col, F.posexplode(terms).alias("grid_index", "_k")))
    sums = contributions.groupBy(cls_col, "grid_index").agg(F.sum("_k").alias("_s"))
    n = param(counts)
    return sums.select(
        *([by] if by else []),
        F.col("grid_index").cast("int"),
        (lo + F.col("grid_index").cast("double") * (hi - lo) / F.lit(float(points - 1))).alias("x"),
        (F.col("_s") / (n * h * F.lit(math.sqrt(2 * math.pi)))).alias("density"))
