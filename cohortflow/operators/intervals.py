"""Joining times to the intervals they fall into.

A join on the key alone would compare each time with all intervals of its key.
Intervals are therefore cut into days, and times meet only those of their own day. An
interval is cut no further than its key has times, so open and very long ones stay
cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _day(at: str | Column) -> Column:
    return F.unix_date(F.to_date(at))


def interval_join(points: DataFrame, intervals: DataFrame, by: str, at: str, start: str, end: str) -> DataFrame:
    """Every pair of a point and an interval with equal ``by`` and ``start`` <= ``at`` < ``end``.

    A NULL ``end`` leaves the interval open; a NULL key, ``at`` or ``start`` matches
    nothing. Overlapping intervals each match; repeated rows stay apart. Column names
    other than ``by`` must not clash between the sides.
    """
    points = points.where(F.col(at).isNotNull()).withColumn("_day", _day(at))
    # One row per key, combined before it is shuffled.
    reach = points.groupBy(by).agg(F.min("_day").alias("_first"), F.max("_day").alias("_last"))
    first = F.greatest(_day(start), F.col("_first"))
    last = F.least(_day(end), F.col("_last"))
    pieces = (intervals.join(reach, by).where(first <= last)
              .withColumn("_day", F.explode(F.sequence(first, last))).drop("_first", "_last"))
    inside = (F.col(start) <= F.col(at)) & (F.col(end).isNull() | (F.col(at) < F.col(end)))
    return points.join(pieces, [by, "_day"]).where(inside).drop("_day")
