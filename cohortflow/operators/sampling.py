"""Exact-size sampling with replacement and class balancing.

``DataFrame.sample`` draws a random fraction, so its size varies from run to
run. Here the source rows get a dense index 0..m-1 and draw i picks row
``hash(seed, i) mod m``: exactly n rows, reproducible for a seed, and every
draw independent and uniform (up to a bias below m / 2**63).

The dense index follows a total order of the rows' contents -- a hash of the
row, then its values -- so the same rows get the same indices whatever order
shuffles deliver them in. The order is a distributed sort (range partitioned,
the hash spreading any hot value); the sorted source is checkpointed, rows are
numbered within their partition by ``monotonically_increasing_id`` and shifted
by the row count of all earlier partitions. Only the per-partition counts
reach the driver; no single-partition window is used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions import quoted
from cohortflow.session import checkpoint_root

_ROW_BITS = 33


def dense_index(df: DataFrame, out: str = "_idx") -> tuple[DataFrame, int]:
    """Checkpoint ``df`` in content order and number its rows 0..m-1;
    returns (indexed, m). Equal rows are interchangeable, so the numbering
    depends only on the multiset of rows."""
    spark = df.sparkSession
    checkpoint_root(spark)
    values = [F.col(quoted(c)) for c in df.columns]
    fixed = df.orderBy(F.xxhash64(*values), *values).checkpoint()
    with_id = fixed.withColumn("_mid", F.monotonically_increasing_id())
    part = F.shiftright("_mid", _ROW_BITS)
    counts = sorted((r["_p"], r["c"]) for r in
                    with_id.groupBy(part.alias("_p")).agg(F.count(F.lit(1)).alias("c")).collect())
    offsets, total = [], 0
    for p, c in counts:
        offsets.append((p, total))
        total += c
    if not offsets:
        return fixed.withColumn(out, F.lit(None).cast("bigint")), 0
    off = spark.createDataFrame(offsets, "_p long, _off long")
    # Bounded: one row per partition of the checkpointed source.
    indexed = (with_id.withColumn("_p", part)
                      .join(F.broadcast(off), "_p")
                      .withColumn(out, F.col("_off") + F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
                      .drop("_p", "_off", "_mid"))
    return indexed, total


def resample(df: DataFrame, n: int, seed: int, draw_col: str = "draw_index",
             num_partitions: int | None = None) -> DataFrame:
    """Exactly ``n`` rows drawn uniformly with replacement from ``df``.

    Output: ``draw_col`` (0..n-1) followed by the columns of ``df``. Raises
    ``ValueError`` when ``df`` is empty and ``n > 0``; ``n = 0`` gives no rows.
    Pass a narrow projection: every drawn row carries all columns of ``df``.
    """
    spark: SparkSession = df.sparkSession
    cols = list(df.columns)
    indexed, m = dense_index(df)
    if n > 0 and m == 0:
        raise ValueError("cannot draw rows from an empty table")
    parts = num_partitions or max(1, spark.sparkContext.defaultParallelism)
    draws = spark.range(0, n, numPartitions=parts).select(
        F.col("id").alias(draw_col),
        F.pmod(F.xxhash64(F.lit(int(seed)), F.col("id")), F.lit(max(m, 1))).alias("_idx"))
    # No broadcast hint: the rows may be wide (note text), so adaptive
    # execution decides from the measured size of each side. Draws fall
    # uniformly on indices; when the source is tiny and one index draws very
    # many rows, adaptive execution splits that partition of the draws.
    return draws.join(indexed, "_idx").select(draw_col, *cols)


def balance_classes(df: DataFrame, label: str, seed: int, majority=0, minority=1) -> DataFrame:
    """All ``majority`` rows plus as many draws with replacement from the
    ``minority`` rows; the draws replace the original minority rows.

    Pass a narrow projection and join other columns by key afterwards: ``df`` is
    checkpointed once, so the count, the draw source and the kept
    rows all read the same materialised rows instead of recomputing ``df``.
    """
    checkpoint_root(df.sparkSession)
    fixed = df.checkpoint()
    base = fixed.where(F.col(label) == F.lit(majority))
    n = base.count()
    drawn = resample(fixed.where(F.col(label) == F.lit(minority)), n, seed).drop("draw_index")
    return base.unionByName(drawn)


def count_by(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
