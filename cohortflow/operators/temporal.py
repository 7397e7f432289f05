"""Time-ordered joins between episodes and timestamped records.

The main operator is a backward as-of join (:func:`asof_join`): for every left
row, the right rows of the same key with the greatest time strictly before the
left time, ties kept. It never forms all (left, right) pairs: both sides are
stacked and a running maximum carries the latest right time forward.

A key can hold a large share of all rows, so the running maximum is computed
in two levels: within (key, range piece) partitions (see
:mod:`cohortflow.operators.ranges`), and across pieces from a small per-piece
summary. No single task has to sort all rows of a hot key, even when they
share one instant.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.operators.ranges import order_pieces


def _keys(by: str | Sequence[str]) -> list[str]:
    return [by] if isinstance(by, str) else list(by)


def prior_pairs(left: DataFrame, right: DataFrame, by: str | Sequence[str],
                left_ts: str, right_ts: str) -> DataFrame:
    """Every (left, right) pair with equal ``by`` and ``right_ts < left_ts``.

    An equi-join on ``by`` with a residual time condition; rows with NULL
    times or keys pair with nothing. Column names other than ``by`` must not
    clash between the sides.
    """
    keys = _keys(by)
    return left.join(right, on=keys, how="inner").where(F.col(right_ts) < F.col(left_ts))


def rank_latest(df: DataFrame, key: str | Sequence[str], ts: str,
                rank_col: str = "note_rank") -> DataFrame:
    """Rank rows of each ``key`` newest first; equal times share a rank and
    leave gaps (1, 1, 3).

    One window per key: each key is sorted in one task. For ranks over the
    (stay, earlier note) pairs, where one stay may have very many pairs, use
    :func:`rank_prior_pairs`, which gets the same ranks from counts.
    """
    w = Window.partitionBy(*_keys(key)).orderBy(F.col(ts).desc())
    return df.withColumn(rank_col, F.rank().over(w).cast("int"))


def count_at_or_before(events: DataFrame, by: str | Sequence[str], ts: str,
                       out: str = "_at_or_before", pieces: int | None = None) -> DataFrame:
    """For each key and each distinct event time, the number of the key's
    events at or before that time (repeated rows counted).

    Events are first counted per (key, time) with partial aggregation; the
    counts are cut into range pieces of (key, time), a running sum runs per
    (key, piece), and the events of earlier pieces come from per-piece totals
    windowed per key (one row per piece), so no task holds a whole key's
    timeline.
    """
    keys = _keys(by)
    per_time = (events.where(F.col(ts).isNotNull())
                      .groupBy(*keys, ts).agg(F.count(F.lit(1)).alias("_c")))
    per_time = order_pieces(per_time, keys, [F.col(ts).asc()], pieces, "_b")
    running = Window.partitionBy(*keys, "_b").orderBy(ts).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    within = per_time.withColumn("_run", F.sum("_c").over(running))
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    before = (per_time.groupBy(*keys, "_b").agg(F.sum("_c").alias("_bt"))
                      .withColumn("_prev", F.coalesce(F.sum("_bt").over(earlier), F.lit(0)))
                      .drop("_bt"))
    return (within.join(before, [*keys, "_b"])
                  .select(*keys, ts, (F.col("_run") + F.col("_prev")).alias(out)))


def rank_prior_pairs(left: DataFrame, right: DataFrame, by: str | Sequence[str],
                     left_ts: str, right_ts: str, left_id: str,
                     rank_col: str = "note_rank",
                     pieces: int | None = None) -> DataFrame:
    """:func:`prior_pairs` with each pair ranked newest first within its left
    row: 1 + the number of the left row's pairs with a strictly later right
    time (ties share a rank, gaps follow).

    Computed from counts instead of a window over each left row's pairs: the
    pairs of a left row are the key's right rows up to the latest time before
    ``left_ts``, so the rank is 1 + that count - (the key's right rows at or
    before the pair's time). Both counts are attached before the sides are
    paired, so pairs are formed once and a left row with very many of them is
    never sorted in one task.
    """
    keys = _keys(by)
    counts = count_at_or_before(right, keys, right_ts, "_le", pieces)
    totals = counts.select(*keys, F.col(right_ts).alias("_latest"), F.col("_le").alias("_pairs"))
    counted = latest_prior_time(left, right, keys, left_ts, right_ts, left_id, "_latest", pieces).join(
        totals, [*keys, "_latest"])
    return (prior_pairs(counted, right.join(counts, [*keys, right_ts]), keys, left_ts, right_ts)
            .withColumn(rank_col, (F.lit(1) + F.col("_pairs") - F.col("_le")).cast("int"))
            .drop("_latest", "_pairs", "_le"))


def latest_prior_time(left: DataFrame, right: DataFrame, by: str | Sequence[str],
                      left_ts: str, right_ts: str, left_id: str,
                      out: str = "_asof_ts", pieces: int | None = None) -> DataFrame:
    """Add ``out``: the greatest ``right_ts`` of the same ``by`` strictly
    before each left row's ``left_ts`` (NULL if none). ``left_id`` must
    identify left rows uniquely.

    Left and right times are stacked; at equal times left rows sort first, so
    a right row at exactly ``left_ts`` does not count. The stacked rows are
    cut into range pieces of (key, time, kind, left id); within each (key,
    piece) a running maximum gives the latest earlier right time, and the
    latest right time of all earlier pieces comes from a per-piece maximum,
    which has one row per (key, piece) and is cheap to window per key.
    """
    keys = _keys(by)
    # Right side reduced to distinct times: duplicates add nothing to a maximum.
    right_times = (right.where(F.col(right_ts).isNotNull())
                        .select(*keys, F.col(right_ts).alias("_t"))
                        .distinct())
    left_rows = left.withColumn("_row", F.col(left_id))
    stacked = (
        left_rows.where(F.col(left_ts).isNotNull())
                 .select(*keys, F.col(left_ts).alias("_t"), F.lit(0).alias("_kind"),
                         F.col("_row"))
        .unionByName(right_times.select(*keys, "_t", F.lit(1).alias("_kind"),
                                        F.lit(None).cast(left.schema[left_id].dataType).alias("_row")))
    )
    order = [F.col("_t").asc(), F.col("_kind").asc(), F.col("_row").asc()]
    stacked = order_pieces(stacked, keys, order, pieces, "_bucket")
    running = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    within = (stacked
              .withColumn("_within", F.max(F.when(F.col("_kind") == 1, F.col("_t"))).over(running))
              .where(F.col("_kind") == 0)
              .select(*keys, "_bucket", "_row", "_within"))
    per_bucket = (stacked.where(F.col("_kind") == 1)
                         .groupBy(*keys, "_bucket").agg(F.max("_t").alias("_bmax")))
    carry = _carry_in(within, per_bucket, keys)
    resolved = (within.join(carry, on=[*keys, "_bucket"], how="left")
                      .select("_row", F.greatest("_within", "_carry").alias(out)))
    return left_rows.join(resolved, on="_row", how="left").drop("_row")


def _carry_in(within: DataFrame, per_bucket: DataFrame, keys: list[str]) -> DataFrame:
    """Latest right time in pieces before each left piece.

    Left pieces (which may hold no right time) are stacked with the per-piece
    maxima; a running maximum over earlier pieces of the key gives the
    carry-in. The relation has at most one row per (key, piece).
    """
    left_b = (within.select(*keys, "_bucket").distinct()
                    .withColumn("_bmax", F.lit(None).cast(per_bucket.schema["_bmax"].dataType)))
    both = (per_bucket.unionByName(left_b)
                      .groupBy(*keys, "_bucket").agg(F.max("_bmax").alias("_bmax")))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    return both.withColumn("_carry", F.max("_bmax").over(earlier)).select(*keys, "_bucket", "_carry")


def asof_join(left: DataFrame, right: DataFrame, by: str | Sequence[str],
              left_ts: str, right_ts: str, left_id: str,
              pieces: int | None = None) -> DataFrame:
    """Backward as-of join keeping ties.

    Each left row is paired with every right row of the same ``by`` whose
    ``right_ts`` is the greatest one strictly before ``left_ts``. Left rows
    without an earlier right row are dropped. Look-back is unlimited.
    ``left_id`` must identify left rows uniquely.
    """
    keys = _keys(by)
    with_time = latest_prior_time(left, right, keys, left_ts, right_ts, left_id,
                                  "_asof_ts", pieces)
    matched = with_time.where(F.col("_asof_ts").isNotNull())
    return (matched.join(right.withColumnRenamed(right_ts, "_asof_ts"),
                         on=[*keys, "_asof_ts"], how="inner")
                   .withColumnRenamed("_asof_ts", right_ts))


def has_prior(left: DataFrame, right: DataFrame, by: str | Sequence[str],
              left_ts: str, right_ts: str) -> DataFrame:
    """Left rows with at least one right row of the same ``by`` strictly
    earlier; each left row once.

    The right side is first reduced to its earliest time per key (partial
    aggregation, one row per key), so the semi-join never sees all pairs.
    """
    keys = _keys(by)
    first = right.groupBy(*keys).agg(F.min(right_ts).alias("_first_ts"))
    cond = [left[k] == first[k] for k in keys] + [first["_first_ts"] < left[left_ts]]
    return left.join(first, on=cond, how="left_semi")
