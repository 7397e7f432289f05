"""Alerts on vital signs that stay out of range."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.operators.ranges import order_pieces

# Vital sign -> least and greatest normal value.
WATCHED = {"heart_rate": (60.0, 100.0), "sbp": (80.0, 140.0)}
# How long a vital must stay out of range, from the first to the last reading.
MINUTES = 30

READING = ["stay_id", "vital", "charttime"]


def watched_readings(vitalsign: DataFrame) -> DataFrame:
    """One row per value of a watched vital: stay_id, vital, charttime, value. NULL
    and NaN are left out. Works on tables and streams."""
    cells = F.array(*(F.struct(F.lit(v).alias("vital"), F.col(v).alias("value")) for v in WATCHED))
    return (vitalsign.select("stay_id", "charttime", F.explode(cells).alias("cell"))
            .select("stay_id", "cell.vital", "charttime", "cell.value")
            .where(F.col("value").isNotNull() & ~F.isnan("value")))


def extremes() -> list[Column]:
    """The least and greatest value of readings at one time."""
    return [F.min("value").alias("lowest"), F.max("value").alias("highest")]


def sustained_episodes(moments: DataFrame, minutes: int = MINUTES, pieces: int | None = None) -> DataFrame:
    """Times during which a vital of a stay was out of range without a break.

    ``moments`` has stay_id, vital, charttime and the lowest and highest value of that
    time, once per time. A time is high if all its values are above the range, low if
    all are below. Returns stay_id, vital, start_time, direction and end_time of every
    unbroken sequence of high or of low times whose last is at least ``minutes`` after
    its first.

    The times are cut into range pieces, so a stay with a large share of all readings
    spreads over many tasks; only the first and last time of each sequence are then
    brought together.
    """
    above = reduce(lambda c, v: c.when(F.col("vital") == v, F.col("lowest") > WATCHED[v][1]), WATCHED, F)
    below = reduce(lambda c, v: c.when(F.col("vital") == v, F.col("highest") < WATCHED[v][0]), WATCHED, F)
    levels = moments.select(*READING, F.when(above, "high").when(below, "low").otherwise("normal").alias("level"))
    rows = order_pieces(levels, ["stay_id", "vital"], [F.col("charttime").asc()], pieces)

    keys = ["stay_id", "vital"]
    at = Window.partitionBy(*keys, "_piece").orderBy("charttime")
    across = Window.partitionBy(*keys).orderBy("_piece")
    # One row per piece: what the neighbouring pieces end and begin with.
    edges = rows.groupBy(*keys, "_piece").agg(
        F.min_by("level", "charttime").alias("first"), F.max_by("level", "charttime").alias("last")).select(
        *keys, "_piece", F.lag("last").over(across).alias("_before"), F.lead("first").over(across).alias("_after"))
    placed = (rows.withColumn("_previous", F.lag("level").over(at)).withColumn("_next", F.lead("level").over(at))
              .join(edges, [*keys, "_piece"]).where("level != 'normal'"))
    begins = ~F.col("level").eqNullSafe(F.coalesce("_previous", "_before"))
    ends = ~F.col("level").eqNullSafe(F.coalesce("_next", "_after"))
    marks = placed.select(*READING, "level", begins.alias("begins"), ends.alias("ends")).where("begins or ends")
    # The first time of a sequence is followed by its last, unless it is both.
    end = F.when(~F.col("ends"), F.lead("charttime").over(Window.partitionBy(*keys).orderBy("charttime")))
    return (marks.withColumn("end_time", end).where("begins")
            .where(F.col("end_time") >= F.col("charttime") + F.make_dt_interval(mins=F.lit(minutes)))
            .select(*keys, F.col("charttime").alias("start_time"), F.col("level").alias("direction"), "end_time"))


def vital_alerts(vitalsign: DataFrame) -> DataFrame:
    """Every sustained episode in a table of charted vital signs."""
    return sustained_episodes(watched_readings(vitalsign).groupBy(*READING).agg(*extremes()))
