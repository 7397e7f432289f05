"""Vital signs weighted by how long each value held, as charting is irregular: an
unstable hour may have as many readings as a quiet day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.operators.ranges import order_pieces
from cohortflow.plans.clinical import VITALS

# A value says nothing about the time beyond this many hours after its reading.
MAX_HOURS = 4.0


def _hours(start: Column, end: Column) -> Column:
    return F.when(end.isNotNull(), F.least(F.timestamp_diff("MICROSECOND", start, end) / 3.6e9, F.lit(MAX_HOURS)))


def time_weighted_vitals(vitalsign: DataFrame, vitals: Sequence[str] = VITALS, pieces: int | None = None) -> DataFrame:
    """Mean of each vital sign of a stay over time: stay_id, vital, n_times, hours,
    time_mean and plain_mean.

    A value holds until the next time with a value of that vital, for at most
    ``MAX_HOURS``; values of one time are averaged first. The last one has no known
    duration. ``hours`` is the time covered; without any, time_mean is NULL.
    NULL and NaN are no values. Times are cut into range pieces, each of which is
    summed up before pieces of a stay meet, so a long stay spreads over many tasks.
    """
    keys = ["stay_id", "vital"]
    cells = F.array(*(F.struct(F.lit(v).alias("vital"), F.col(v).alias("value")) for v in vitals))
    moments = (vitalsign.select("stay_id", "charttime", F.explode(cells).alias("cell"))
               .select("stay_id", "cell.vital", "charttime", "cell.value")
               .where(F.col("value").isNotNull() & ~F.isnan("value"))
               .groupBy(*keys, "charttime").agg(F.avg("value").alias("value")))
    rows = order_pieces(moments, keys, [F.col("charttime").asc()], pieces)
    following = F.lead("charttime").over(Window.partitionBy(*keys, "_piece").orderBy("charttime"))
    held = rows.withColumn("hours", _hours(F.col("charttime"), following))
    parts = held.groupBy(*keys, "_piece").agg(
        F.count("*").alias("n"), F.sum("value").alias("total"), F.coalesce(F.sum("hours"), F.lit(0.0)).alias("hours"),
        F.coalesce(F.sum(F.col("value") * F.col("hours")), F.lit(0.0)).alias("area"),
        F.min("charttime").alias("first"), F.max("charttime").alias("last"), F.max_by("value", "charttime").alias("end_value"))
    # The last value of a piece holds until the stay's next piece begins.
    gap = _hours(F.col("last"), F.lead("first").over(Window.partitionBy(*keys).orderBy("_piece")))
    joined = parts.withColumn("gap", gap).groupBy(*keys).agg(
        F.sum("n").alias("n_times"), (F.sum("hours") + F.coalesce(F.sum("gap"), F.lit(0.0))).alias("hours"),
        (F.sum("area") + F.coalesce(F.sum(F.col("gap") * F.col("end_value")), F.lit(0.0))).alias("area"),
        F.sum("total").alias("total"))
    return joined.select(*keys, "n_times", "hours", F.when(F.col("hours") > 0, F.col("area") / F.col("hours")).alias("time_mean"),
                         (F.col("total") / F.col("n_times")).alias("plain_mean"))
