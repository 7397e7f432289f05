"""Runnable jobs: each takes a session and the folder holding the source
tables and returns a DataFrame.

These are the entry points a scheduler or notebook calls. Parameters default
to the cohort definition (30-day horizon, elapsed days, both readmission
classes, notes of the same admission).
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions import prefix, recode
from cohortflow.operators import features as feat
from cohortflow.operators import stats
from cohortflow.operators.episodes import exclude_censored, exclude_terminal, visited_unit
from cohortflow.operators.matching import balance, match_nearest
from cohortflow.operators.sampling import balance_classes, count_by, resample
from cohortflow.operators.temporal import asof_join, has_prior, prior_pairs, rank_prior_pairs
from cohortflow.plans import alerts, careunits, cohort, exposure, outcomes, reports
from cohortflow.plans.clinical import (
    DEFAULT_CARE_UNIT, EVENT_SCORES, HORIZON_DAYS, LABS, RACE_TO_ETHNICITY, VITALS)
from cohortflow.session import checkpoint_root, scratch_path
from cohortflow.sources.tables import Tables
from cohortflow.streaming import queries as streams

log = logging.getLogger(__name__)

LABEL = "readmitted_next"
DEFAULT_SEED = 20240101


def _stays(spark: SparkSession, root: str, day_mode: str = "elapsed") -> DataFrame:
    t = Tables(spark, root)
    return cohort.labelled_stays(t("admissions", ["hadm_id", "admission_type"]),
                                 t("icustays", ["stay_id", "hadm_id", "subject_id", "intime",
                                                "outtime", "los"]),
                                 HORIZON_DAYS, day_mode)


def feature_table(spark: SparkSession, root: str, label=None,
                  notes: str = "same_admission") -> DataFrame:
    """The feature table (both classes unless ``label`` is given)."""
    return cohort.cohort_features(Tables(spark, root), label=label, notes=notes)


def cohort_features_prior_note(spark: SparkSession, root: str) -> DataFrame:
    """The feature table with each stay's latest earlier note of the patient
    (as-of join, ties kept) as the note source."""
    return feature_table(spark, root, notes="prior")


def cohort_features_without_readmission(spark: SparkSession, root: str) -> DataFrame:
    """The feature table restricted to stays not followed by a readmission."""
    return feature_table(spark, root, label=0)


# --------------------------------------------------------------------------
# Cohort


def emergency_admissions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cohort.emergency_admissions(t("admissions"), t("icustays", ["hadm_id"]))


def labelled_stays(spark: SparkSession, root: str) -> DataFrame:
    return _stays(spark, root, "elapsed")


def labelled_stays_calendar_days(spark: SparkSession, root: str) -> DataFrame:
    return _stays(spark, root, "calendar")


def readmission_rate_by_insurance(spark: SparkSession, root: str) -> DataFrame:
    """Readmission rate per insurance over the labelled cohort, before any
    feature join or exclusion."""
    t = Tables(spark, root)
    stays = _stays(spark, root).select("hadm_id", LABEL)
    joined = stays.join(t("admissions", ["hadm_id", "insurance"]), "hadm_id").where(
        F.col("insurance").isNotNull())
    return (joined.groupBy("insurance")
                  .agg(F.count(F.lit(1)).alias("n"),
                       F.sum(LABEL).cast("bigint").alias("readmitted"))
                  .select("insurance", "n", "readmitted",
                          (F.col("readmitted") * F.lit(100.0) / F.col("n")).alias("rate_pct")))


def exclude_death_in_stay(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    joined = _stays(spark, root).join(t("patients", ["subject_id", "dod"]), "subject_id")
    return exclude_terminal(joined, "dod", "outtime").select("stay_id", "subject_id", "outtime",
                                                             "dod")


def exclude_censored_stay(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    joined = _stays(spark, root).join(t("patients", ["subject_id", "dod"]), "subject_id")
    return exclude_censored(joined, "dod", "outtime", "rn", HORIZON_DAYS).select(
        "stay_id", "rn", LABEL)


def _followed_stays(spark: SparkSession, root: str) -> tuple[DataFrame, Column]:
    """(labelled stays that the patient survived, with the patient's columns; the end
    of follow-up, which is the latest end of any ICU stay)."""
    t = Tables(spark, root)
    joined = _stays(spark, root).join(
        t("patients", ["subject_id", "dod", "anchor_age", "gender"]), "subject_id")
    return exclude_terminal(joined, "dod", "outtime"), t("icustays", ["outtime"]).agg(F.max("outtime")).scalar()


def readmission_incidence(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative incidence of readmission by day after a stay, death competing."""
    return outcomes.readmission_incidence(*_followed_stays(spark, root))


def readmission_hazards(spark: SparkSession, root: str) -> DataFrame:
    """How age, sex, stay length, earlier stays and severity change the rate of
    readmission, each adjusted for the others."""
    t = Tables(spark, root)
    stays, latest = _followed_stays(spark, root)
    traits = (stays.withColumn("age", F.col("anchor_age"))
              .withColumn("male", F.coalesce(F.col("gender") == "M", F.lit(False)).cast("int"))
              .join(t("charlson", ["hadm_id", "charlson_comorbidity_index"])
                    .withColumnRenamed("charlson_comorbidity_index", "charlson"), "hadm_id")
              .join(t("oasis", ["stay_id", "oasis"]), "stay_id"))
    return outcomes.readmission_hazards(traits, latest)


def careunit_cohort(spark: SparkSession, root: str, unit: str = DEFAULT_CARE_UNIT) -> DataFrame:
    t = Tables(spark, root)
    return visited_unit(_stays(spark, root), t("transfers", ["hadm_id", "careunit"]), unit).select(
        "stay_id", "hadm_id", LABEL)


def time_weighted_vitals(spark: SparkSession, root: str) -> DataFrame:
    """Mean of each vital sign of a stay over time, however densely it was charted."""
    return exposure.time_weighted_vitals(Tables(spark, root)("vitalsign"))


def vitals_by_careunit(spark: SparkSession, root: str) -> DataFrame:
    """Vital signs during each stretch that a patient spent in a care unit."""
    t = Tables(spark, root)
    return careunits.vitals_by_careunit(t("transfers"), t("vitalsign"))


def occupancy_at_discharge(spark: SparkSession, root: str) -> DataFrame:
    """How full the care unit was when each stay ended."""
    t = Tables(spark, root)
    units = t("icustays").select("stay_id", F.col("last_careunit").alias("careunit"))
    return careunits.occupancy_at_discharge(_stays(spark, root).join(units, "stay_id"), t("transfers"))


def has_prior_note(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return has_prior(_stays(spark, root), t("discharge", ["subject_id", "charttime"]),
                     "subject_id", "intime", "charttime").select("stay_id", "subject_id", "intime")


def cohort_attrition(spark: SparkSession, root: str) -> DataFrame:
    return cohort.cohort_attrition(Tables(spark, root))


def excluded_stays(spark: SparkSession, root: str) -> DataFrame:
    """Why each emergency stay without a feature row has none."""
    return cohort.excluded_stays(Tables(spark, root))


def distinct_subjects(spark: SparkSession, root: str) -> DataFrame:
    f = feature_table(spark, root)
    return f.agg(F.count_distinct("subject_id").alias("n_subjects"),
                 F.count(F.lit(1)).alias("n_rows"))


def distinct_subjects_approx(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog++ estimate (about 1% relative standard error)."""
    f = feature_table(spark, root)
    return f.agg(F.approx_count_distinct("subject_id", 0.01).cast("bigint").alias(
        "n_subjects_approx"))


# --------------------------------------------------------------------------
# Notes


def attach_notes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    notes = t("discharge", ["hadm_id", "subject_id", "note_id", "charttime", "text"])
    return (_stays(spark, root).select("stay_id", "hadm_id", "subject_id")
            .join(notes, ["hadm_id", "subject_id"])
            .select("stay_id", "note_id", "charttime", "text"))


def distinct_discharge_notes(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root)("discharge").distinct()


def _prior_pairs(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    stays = _stays(spark, root).select("stay_id", "hadm_id", "subject_id", "intime")
    notes = t("discharge", ["subject_id", "note_id", "charttime"])
    return prior_pairs(stays, notes, "subject_id", "intime", "charttime")


def prior_note_pairs(spark: SparkSession, root: str) -> DataFrame:
    return _prior_pairs(spark, root).select("stay_id", "hadm_id", "subject_id", "note_id",
                                            "charttime")


def note_rank(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    stays = _stays(spark, root).select("stay_id", "hadm_id", "subject_id", "intime")
    notes = t("discharge", ["subject_id", "note_id", "charttime"])
    return rank_prior_pairs(stays, notes, "subject_id", "intime", "charttime", "stay_id").select(
        "stay_id", "note_id", "charttime", "note_rank")


def asof_prior_note(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    stays = _stays(spark, root).select("stay_id", "hadm_id", "subject_id", "intime")
    notes = t("discharge", ["subject_id", "note_id", "charttime", "text"])
    return asof_join(stays, notes, "subject_id", "intime", "charttime", "stay_id").select(
        "stay_id", "hadm_id", "subject_id", "note_id", "charttime", "text")


# --------------------------------------------------------------------------
# Per-stay blocks


def vital_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return feat.summarize(t("vitalsign", ["stay_id", *VITALS]), "stay_id", VITALS)


def last_observed_vitals(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return feat.last_observed(t("vitalsign", ["stay_id", "charttime", *VITALS]), "stay_id",
                              "charttime", VITALS)


def score_means(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return feat.score_means(t("oasis", ["stay_id", "oasis"]),
                            t("score_events", ["stay_id", "score_name", "score_value"]),
                            "stay_id", "oasis", EVENT_SCORES, anchored=False)


def score_panel(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return feat.score_means(t("oasis", ["stay_id", "oasis"]),
                            t("score_events", ["stay_id", "score_name", "score_value"]),
                            "stay_id", "oasis", EVENT_SCORES, anchored=True)


def lab_midpoints(spark: SparkSession, root: str) -> DataFrame:
    return feat.lab_midpoints(Tables(spark, root)("first_day_lab"), "stay_id", LABS)


def body_mass_index(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return feat.body_measures(t("first_day_weight"), t("first_day_height"))


# --------------------------------------------------------------------------
# Category columns


def category_recode(spark: SparkSession, root: str) -> DataFrame:
    adm = Tables(spark, root)("admissions", ["hadm_id", "race"])
    return adm.select("hadm_id", "race", recode("race", RACE_TO_ETHNICITY).alias("ethnicity"))


def category_prefix(spark: SparkSession, root: str) -> DataFrame:
    adm = Tables(spark, root)("admissions", ["hadm_id", "race"])
    return adm.select("hadm_id", "race", prefix("race").alias("race_prefix"))


# --------------------------------------------------------------------------
# Analysis of the feature table


def column_slice(spark: SparkSession, root: str, start: int = 63, stop: int = 88) -> DataFrame:
    """Columns by zero-based, half-open position range."""
    f = feature_table(spark, root)
    return f.select(f.columns[start:stop])


def overall_rate(spark: SparkSession, root: str) -> DataFrame:
    return stats.overall_rate(feature_table(spark, root), LABEL)


def rate_by_value(spark: SparkSession, root: str, column: str = "insurance") -> DataFrame:
    return stats.rate_by_value(reports.with_ethnicity(feature_table(spark, root)), column, LABEL)


def rate_by_sofa_ceiling(spark: SparkSession, root: str) -> DataFrame:
    return stats.rate_by_ceiling(feature_table(spark, root), "sofa", "sofa_ceiling", LABEL)


def rate_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.rate_report(feature_table(spark, root))


def labelled_bins(spark: SparkSession, root: str, column: str = "bmi",
                  edges=(18.5, 25, 30, 35, 40)) -> DataFrame:
    return stats.labelled_bins(feature_table(spark, root), column, list(edges),
                               ["stay_id", "note_id"])


def numeric_profile(spark: SparkSession, root: str) -> DataFrame:
    return stats.numeric_profile(spark, feature_table(spark, root), exact=True)


def numeric_profile_approx(spark: SparkSession, root: str) -> DataFrame:
    return stats.numeric_profile(spark, feature_table(spark, root), exact=False)


def category_profile(spark: SparkSession, root: str) -> DataFrame:
    return stats.category_profile(reports.with_ethnicity(feature_table(spark, root)))


def category_counts(spark: SparkSession, root: str) -> DataFrame:
    f = reports.with_ethnicity(feature_table(spark, root))
    return stats.value_counts(f, ["gender", "ethnicity", "prior_admissions"])


def class_counts(spark: SparkSession, root: str) -> DataFrame:
    f = feature_table(spark, root)
    return stats.value_counts(f, ["gender", "prior_admissions"], by=LABEL).select(
        "column", "value", LABEL, "n")


def histogram_fixed_age(spark: SparkSession, root: str) -> DataFrame:
    return reports.histogram_fixed(feature_table(spark, root), "age")


def histogram_auto(spark: SparkSession, root: str) -> DataFrame:
    return reports.histogram_auto(feature_table(spark, root), "los")


def histogram_by_class(spark: SparkSession, root: str) -> DataFrame:
    return reports.histogram_by_class(feature_table(spark, root), "los")


def density_overlay(spark: SparkSession, root: str) -> DataFrame:
    return reports.density_overlay(feature_table(spark, root), "age")


def los_density_overlay(spark: SparkSession, root: str) -> DataFrame:
    return reports.density_overlay(feature_table(spark, root), "los", bins=None)


def density_by_class(spark: SparkSession, root: str) -> DataFrame:
    return reports.density_by_class(feature_table(spark, root), "age")


def los_density_by_class(spark: SparkSession, root: str) -> DataFrame:
    return reports.density_by_class_on_bins(feature_table(spark, root), "los")


def distribution_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.distribution_report(feature_table(spark, root))


def balanced_distribution_report(spark: SparkSession, root: str,
                                 seed: int = DEFAULT_SEED) -> DataFrame:
    return reports.balanced_distribution_report(feature_table(spark, root), seed)


def feature_separation(spark: SparkSession, root: str) -> DataFrame:
    """How well each numeric feature alone tells readmitted stays from others."""
    f = feature_table(spark, root)
    return stats.class_separation(f, outcomes.predictors(f), LABEL)


def note_terms_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Which words of the notes go with readmission."""
    return outcomes.note_terms_by_class(feature_table(spark, root))


def readmission_risk(spark: SparkSession, root: str) -> DataFrame:
    """Chance of readmission of every stay in the feature table, from models
    trained on other patients."""
    return outcomes.readmission_risk(feature_table(spark, root))


# --------------------------------------------------------------------------
# Matching

MATCHED_TRAITS = ("age", "charlson", "los")


def _matched(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(stays of the feature table, pairs of readmitted and other stays)."""
    checkpoint_root(spark)
    stays = (feature_table(spark, root).select("stay_id", "subject_id", "gender", *MATCHED_TRAITS, LABEL)
             .where(F.abs("los") < float("inf")).dropDuplicates(["stay_id"]).checkpoint())
    return stays, match_nearest(stays, "stay_id", "subject_id", "gender", MATCHED_TRAITS, LABEL)


def matched_controls(spark: SparkSession, root: str) -> DataFrame:
    """Each readmitted stay with a similar stay of another patient of the same
    gender that was not followed by a readmission. Logs the means of both classes
    before and after."""
    stays, pairs = _matched(spark, root)
    for row in balance(stays, pairs, "stay_id", MATCHED_TRAITS, LABEL).collect():
        log.info("%s matching: %s", row["stage"], row.asDict())
    return pairs.select(F.col("case_id").alias("case_stay_id"), F.col("control_id").alias("control_stay_id"),
                        "distance")


def matched_controls_balance(spark: SparkSession, root: str) -> DataFrame:
    """Mean age, Charlson index and stay length of both classes before and after
    matching, to judge whether the matched groups are alike."""
    return balance(*_matched(spark, root), "stay_id", MATCHED_TRAITS, LABEL)


# --------------------------------------------------------------------------
# Resampling


def resample_exact(spark: SparkSession, root: str, n: int | None = None,
                   seed: int = DEFAULT_SEED) -> DataFrame:
    """Draw ``n`` class-1 rows with replacement (default: as many as there are
    class-0 rows)."""
    checkpoint_root(spark)
    f = feature_table(spark, root).select("stay_id", "note_id", LABEL).checkpoint()
    if n is None:
        n = f.where(F.col(LABEL) == 0).count()
    return resample(f.where(F.col(LABEL) == 1), n, seed)


def balanced_classes(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """All class-0 rows of the feature table and as many class-1 draws. Rows are
    drawn by their key; their other columns, note text included, are joined once."""
    f = feature_table(spark, root)
    chosen = balance_classes(f.select("stay_id", "note_id", LABEL), LABEL, seed).drop(LABEL)
    return f.join(chosen, ["stay_id", "note_id"]).select(f.columns)


def balanced_class_counts(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    narrow = feature_table(spark, root).select("stay_id", "note_id", LABEL)
    return count_by(balance_classes(narrow, LABEL, seed), [LABEL])


# --------------------------------------------------------------------------
# Streams: each run gets its own folder under the shared checkpoint folder,
# processes every row available now, and returns the result it maintained.


def _stream_paths(spark: SparkSession, name: str) -> tuple[str, str]:
    base = scratch_path(spark, "streams", f"{name}-{uuid.uuid4().hex}")
    return f"{base}/output", f"{base}/checkpoint"


def notes_stream_dedup(spark: SparkSession, root: str) -> DataFrame:
    out, ck = _stream_paths(spark, "notes_dedup")
    streams.start_notes_dedup(spark, root, out, ck).awaitTermination()
    return streams.read_notes_dedup(spark, out)


def vitals_stream_summary(spark: SparkSession, root: str) -> DataFrame:
    out, ck = _stream_paths(spark, "vitals_summary")
    streams.start_vitals_summary(spark, root, out, ck).awaitTermination()
    return streams.read_vitals_summary(spark, out)


def vitals_stream_last_observed(spark: SparkSession, root: str) -> DataFrame:
    out, ck = _stream_paths(spark, "vitals_last_observed")
    streams.start_vitals_last_observed(spark, root, out, ck).awaitTermination()
    return streams.read_vitals_last_observed(spark, out)


def vital_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Heart rates and blood pressures that stayed out of range for half an hour."""
    return alerts.vital_alerts(Tables(spark, root)("vitalsign"))


def vital_alerts_stream(spark: SparkSession, root: str) -> DataFrame:
    out, ck = _stream_paths(spark, "vital_alerts")
    streams.start_vital_alerts(spark, root, out, ck).awaitTermination()
    return streams.read_vital_alerts(spark, out)


def labelled_stays_stream(spark: SparkSession, root: str) -> DataFrame:
    out, ck = _stream_paths(spark, "labelled_stays")
    streams.start_labelled_stays(spark, root, out, ck).awaitTermination()
    return streams.read_labelled_stays(spark, out)


def cohort_features_stream(spark: SparkSession, root: str) -> DataFrame:
    out, ck = _stream_paths(spark, "cohort_features")
    streams.start_cohort_features(spark, root, out, ck).awaitTermination()
    return streams.read_cohort_features(spark, root, out)
