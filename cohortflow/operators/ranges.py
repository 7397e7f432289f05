"""Cutting ordered rows into balanced pieces for per-key sequence work.

Lead and lag, running counts and running maxima need each key's rows in
order. A window partitioned by the key puts all rows of a key in one task, so
a key holding a large share of all rows (or one instant of one key holding
it) overloads that task. Range partitioning on the whole order -- key, then
the order columns, then a unique tie-breaker -- instead cuts the sorted rows
at sampled split points into pieces of similar size. A hot key spans many
pieces, and within a key a higher piece number means later in the order.
Windows then run per (key, piece); what crosses piece boundaries comes from a
per-(key, piece) summary, which has at most one row per piece for a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.session import checkpoint_root


def piece_count(df: DataFrame, pieces: int | None = None) -> int:
    """``pieces`` if given, else the session's shuffle partition count."""
    if pieces:
        return int(pieces)
    value = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    return int(value) if str(value).isdigit() else 200


def order_pieces(df: DataFrame, keys: str | Sequence[str], order: Sequence[Column],
                 pieces: int | None = None, out: str = "_piece") -> DataFrame:
    """``df`` with ``out``: the number of its range piece in the order
    (``keys``, then ``order``).

    The result is checkpointed to the shared checkpoint folder: piece numbers
    come from sampled split points, so every later use must read the same
    materialised assignment (and a lost executor must not re-sample it).
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    checkpoint_root(df.sparkSession)
    return (df.repartitionByRange(piece_count(df, pieces), *[F.col(k) for k in keys], *order)
              .withColumn(out, F.spark_partition_id().cast("bigint"))
              .checkpoint())
