"""What goes with readmission, and when it comes: incidence over time, hazard
ratios, words of the notes, and a model of each stay's risk."""

from __future__ import annotations

import sys
from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions import as_timestamp, gap_days, recode
from cohortflow.operators.hazards import proportional_hazards
from cohortflow.operators.stats import numeric_columns
from cohortflow.plans.clinical import EMERGENCY_ADMISSION_TYPES, RACE_TO_ETHNICITY
from cohortflow.session import checkpoint_root
from cohortflow.sources.tables import nan_to_null

LABEL = "readmitted_next"

# Numeric columns that say who a stay belongs to or what came after it.
NOT_PREDICTORS = ("hadm_id", "subject_id", "stay_id", LABEL, "days_between_admissions")

# Folds that patients are divided into; each is scored by a model of the others.
FOLDS = 5

# Stands for a missing value: below every measurement, so a tree can set it apart.
MISSING = -1e9


def predictors(features: DataFrame) -> list[str]:
    """Numeric columns of the feature table that are known when a stay ends."""
    return [c for c in numeric_columns(features) if c not in NOT_PREDICTORS]


def first_events(stays: DataFrame, follow_up_end: Column, *keep: str) -> DataFrame:
    """(day, event, columns ``keep``) of each stay that has ended: it leaves on the day
    of its first event, which is readmitted, died or censored (the end of follow-up),
    in this order on the same day. ``stays`` holds labelled stays with the patient's
    ``dod``. Deaths and readmissions have no upper limit on days.
    """
    gap = F.col("days_between_admissions")
    events = {
        "readmitted": F.when(gap < 0, F.lit(0)).otherwise(gap),
        "died": gap_days("outtime", as_timestamp("dod")),
        "censored": gap_days(F.col("outtime"), follow_up_end),
    }
    times = stays.where(F.col("outtime").isNotNull()).select(
        *keep, *[days.alias(event) for event, days in events.items()])
    day = F.least(*events)
    return times.select(day.alias("day"), F.coalesce(
        *[F.when(F.col(event) == day, F.lit(event)) for event in events]).alias("event"), *keep)


def readmission_incidence(stays: DataFrame, follow_up_end: Column) -> DataFrame:
    """Cumulative incidence of readmission by day after a stay, with death as a
    competing event (Aalen-Johansen estimate).

    Stays leave as ``first_events`` says. One row per day on which stays leave.
    """
    events = ["readmitted", "died", "censored"]
    first = first_events(stays, follow_up_end)
    per_day = first.groupBy("day").agg(*[F.count_if(F.col("event") == event).alias(event) for event in events])
    # These windows see one row per calendar day of follow-up, however many stays there are.
    later = Window.orderBy(F.col("day").desc())
    until = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    leaving = F.col("readmitted") + F.col("died")
    return (per_day
            .withColumn("at_risk", F.sum(leaving + F.col("censored")).over(later))
            .withColumn("_free", F.coalesce(F.product(1 - leaving / F.col("at_risk")).over(before), F.lit(1.0)))
            .select("day", "at_risk", *events,
                    F.sum(F.col("_free") * F.col("readmitted") / F.col("at_risk")).over(until)
                     .alias("readmission_incidence"),
                    F.sum(F.col("_free") * F.col("died") / F.col("at_risk")).over(until)
                     .alias("death_incidence")))


HAZARD_TRAITS = ("age", "male", "los", "prior_admissions", "charlson", "oasis")


def readmission_hazards(stays: DataFrame, follow_up_end: Column) -> DataFrame:
    """Hazard ratio of readmission for each of ``HAZARD_TRAITS``, adjusted for the others.

    ``stays`` holds labelled stays with ``dod`` and these traits. Death and the end of
    follow-up end the observation of a stay without the event.
    """
    first = first_events(stays, follow_up_end, *HAZARD_TRAITS)
    return proportional_hazards(first.withColumn("readmitted", F.col("event") == "readmitted"),
                                HAZARD_TRAITS, "day", "readmitted")


def note_terms_by_class(features: DataFrame) -> DataFrame:
    """Rows per word of the note text and class, with the word's odds ratio.

    A word is a longest run of letters, lower-cased. A row counts once for each
    of its words. The odds ratio adds half a row to each count, so that words of
    one class alone have one too.
    """
    checkpoint_root(features.sparkSession)
    words = F.transform(F.regexp_extract_all("text", F.lit(r"(\p{L}+)")), F.lower)
    # Every row also holds the empty word, whose counts are the class totals.
    held = F.array_distinct(F.array_append(F.coalesce(words, F.array().cast("array<string>")), F.lit("")))
    counts = (features.select(LABEL, F.explode(held).alias("word"))
                      .groupBy("word").agg(F.count_if(F.col(LABEL) == 0).alias("n_0"),
                                           F.count_if(F.col(LABEL) == 1).alias("n_1"))
                      .checkpoint())
    totals = counts.where(F.col("word") == "")

    def odds(n: str) -> Column:
        return (F.col(n) + 0.5) / (totals.select(n).scalar() - F.col(n) + 0.5)

    return counts.where(F.col("word") != "").select(
        "word", "n_0", "n_1", (odds("n_1") / odds("n_0")).alias("odds_ratio"))


def patient_folds(stays: DataFrame, folds: int = FOLDS) -> DataFrame:
    """``stays`` with ``fold``: patients are spread by a hash of their id. The
    lowest and the highest id get folds of their own choice, 0 and 1, so that two
    patients always make two folds."""
    ends = stays.agg(F.min("subject_id").alias("low"), F.max("subject_id").alias("high")).first()
    subject = F.col("subject_id")
    return stays.withColumn("fold", F.when(subject == F.lit(ends["low"]), 0)
                                     .when(subject == F.lit(ends["high"]), 1)
                                     .otherwise(F.pmod(F.xxhash64(subject), F.lit(folds))).cast("int"))


def readmission_risk(features: DataFrame, folds: int = FOLDS, trees: int = 20, depth: int = 5,
                     seed: int = 1) -> DataFrame:
    """Chance of readmission of every stay, from random forests that never saw its patient.

    Predictors are the numeric columns known when the stay ends, gender, admission
    type and ethnicity group. A leaf holds at least a twentieth of the training
    stays, so its mean label is a steady estimate of the chance. The mean squared
    error over all stays, each scored by the model of the other folds, is printed
    to standard error next to that of the constant overall share. With a single
    patient there is nothing to learn from, and the chance is 0.5.
    """
    numeric = predictors(features)
    ethnicity = recode("race", RACE_TO_ETHNICITY)
    groups = ([F.col("gender") == "F"]
              + [F.col("admission_type") == kind for kind in EMERGENCY_ADMISSION_TYPES]
              + [ethnicity == group for group in sorted(set(RACE_TO_ETHNICITY.values()))])
    inputs = ([F.coalesce(F.col(c).cast("double"), F.lit(MISSING)).alias(f"x{i}") for i, c in enumerate(numeric)]
              + [F.coalesce(g.cast("double"), F.lit(0.0)).alias(f"g{i}") for i, g in enumerate(groups)])
    names = [f"x{i}" for i in range(len(numeric))] + [f"g{i}" for i in range(len(groups))]
    checkpoint_root(features.sparkSession)
    stays = nan_to_null(features.select("stay_id", "subject_id", LABEL, "gender", "admission_type", "race",
                                        *numeric)).dropDuplicates(["stay_id"])
    vectors = VectorAssembler(inputCols=names, outputCol="inputs").transform(
        stays.select("stay_id", "subject_id", LABEL, *inputs)).drop(*names)
    rows = patient_folds(vectors.checkpoint(), folds)
    forest = RandomForestRegressor(
        featuresCol="inputs", labelCol=LABEL, predictionCol="probability", numTrees=trees, maxDepth=depth,
        maxBins=256, minWeightFractionPerNode=0.05, featureSubsetStrategy="all", seed=seed)
    present = sorted(r["fold"] for r in rows.select("fold").distinct().collect())
    if len(present) < 2:
        scored = rows.withColumn("probability", F.lit(0.5))
    else:
        scored = reduce(DataFrame.unionByName, [
            forest.fit(rows.where(F.col("fold") != fold)).transform(rows.where(F.col("fold") == fold))
            for fold in present])
    result = scored.select("stay_id", "subject_id", "fold", LABEL, "probability").checkpoint()
    error = result.agg(F.avg(F.pow(F.col("probability") - F.col(LABEL), 2)).alias("model"),
                       F.var_pop(LABEL).alias("constant")).first()
    if error["model"] is not None:
        print(f"Readmission risk: mean squared error on held-out stays {error['model']:.4f}, "
              f"of the constant share {error['constant']:.4f}", file=sys.stderr)
    return result
