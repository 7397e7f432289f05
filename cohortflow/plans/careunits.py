"""What happens within a care unit: readings taken there, and how full it is."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.operators.intervals import interval_join
from cohortflow.plans.clinical import VITALS
from cohortflow.sources.tables import nan_to_null


def vitals_by_careunit(transfers: DataFrame, vitalsign: DataFrame, vitals: Sequence[str] = VITALS) -> DataFrame:
    """Number, mean, minimum and maximum of each vital sign during each transfer.

    A reading belongs to every transfer of its patient that it falls into, from
    ``intime`` up to but not including ``outtime`` (open if NULL). Transfers without a
    care unit are left out. One row per transfer and vital with a value.
    """
    where = transfers.where(F.col("careunit").isNotNull()).select(
        "subject_id", "transfer_id", "careunit", "intime", "outtime")
    readings = nan_to_null(vitalsign.select("subject_id", "charttime", *vitals), vitals)
    found = interval_join(readings, where, "subject_id", "charttime", "intime", "outtime")
    measures = [F.struct(F.lit(v).alias("vital"), F.count(v).alias("n"), F.avg(v).alias("avg_value"),
                         F.min(v).alias("min_value"), F.max(v).alias("max_value")).alias(v) for v in vitals]
    per_transfer = found.groupBy("transfer_id", "careunit").agg(*measures)
    return (per_transfer.select("transfer_id", "careunit", F.explode(F.array(*vitals)).alias("m"))
            .where(F.col("m.n") > 0)
            .select("transfer_id", "m.vital", "careunit", "m.n", "m.avg_value", "m.min_value", "m.max_value"))


def occupancy_at_discharge(stays: DataFrame, transfers: DataFrame) -> DataFrame:
    """How many other patients were in the care unit when each stay ended.

    ``stays`` has stay_id, subject_id, careunit, outtime and readmitted_next. A patient
    who arrives at that moment counts, one who leaves then does not, and nobody counts
    twice. Stays that have not ended have no row.
    """
    ended = stays.where(F.col("outtime").isNotNull()).select(
        "stay_id", "subject_id", "careunit", F.col("outtime").alias("left_at"), "readmitted_next")
    present = transfers.select("careunit", F.col("subject_id").alias("other"), "intime", "outtime")
    others = (interval_join(ended.select("stay_id", "subject_id", "careunit", "left_at"), present,
                            "careunit", "left_at", "intime", "outtime")
              .where(F.col("other") != F.col("subject_id"))
              .groupBy("stay_id").agg(F.count_distinct("other").alias("occupancy")))
    return ended.join(others, "stay_id", "left").select(
        "stay_id", "careunit", F.coalesce("occupancy", F.lit(0)).cast("bigint").alias("occupancy"), "readmitted_next")
