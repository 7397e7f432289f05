"""The readmission cohort and its feature table.

Build order matters:

1. emergency admissions -> their ICU stays (the cohort);
2. per patient, sequence the cohort stays and label 30-day readmissions, before
   any feature join or exclusion, so a stay dropped later still labels its
   neighbours;
3. attach the patient, per-stay feature blocks and admission-level values;
4. drop stays that ended after the patient's death and last stays whose
   readmission label is censored by a death within the horizon;
5. pair each stay with the discharge notes of its admission.

Plan shape: the stay-level frame is small next to the measurement tables.
Measurement tables are reduced per stay with map-side partial aggregation
before they are joined, so no raw measurement row is shuffled. The exclusions
only use stay and patient columns and run before the wide joins. Note text is
the widest column: notes are deduplicated with map-side partial aggregation
(copies collapse before the shuffle) and joined last, on a planner-inserted
exchange that adaptive execution may split when one admission is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions import body_mass_index, midpoint
from cohortflow.operators.episodes import (
    alive_at_end, keep_values, label_uncensored, restrict_to,
    sequence_episodes, with_label)
from cohortflow.operators.features import from_source, measurement_block, stack_reduce
from cohortflow.operators.temporal import asof_join
from cohortflow.plans.clinical import (
    EMERGENCY_ADMISSION_TYPES, EVENT_SCORES, FEATURE_SCORES, HORIZON_DAYS, LABS, VITALS)
from cohortflow.sources.tables import Tables, nan_to_null

LABELLED_STAY_COLUMNS = (
    "stay_id", "subject_id", "intime", "outtime", "next_intime", "prev_outtime",
    "days_between_admissions", "days_since_last_admission", "readmitted_next",
    "is_readmission", "prior_admissions", "rn", "hadm_id", "los",
)

# The feature table, in column order.
FEATURE_COLUMNS = (
    ("hadm_id", "admission_type", "subject_id", "charttime", "outtime", "note_id",
     "stay_id", "age", "gender", "text", "los", "readmitted_next", "is_readmission",
     "days_between_admissions", "days_since_last_admission", "prior_admissions",
     "weight", "height", "bmi", "race", "insurance")
    + tuple(f"avg_{v}" for v in VITALS)
    + tuple(f"max_{v}" for v in VITALS)
    + tuple(f"min_{v}" for v in VITALS)
    + tuple(f"last_{v}" for v in VITALS)
    + LABS
    + FEATURE_SCORES
    + ("charlson",)
)

NOTE_SOURCES = ("same_admission", "prior")

_NOTE_COLUMNS = ("hadm_id", "subject_id", "note_id", "charttime", "text")


def emergency_admissions(admissions: DataFrame, icustays: DataFrame,
                         types=EMERGENCY_ADMISSION_TYPES) -> DataFrame:
    """Admissions of an emergency type that have at least one ICU stay."""
    adm = keep_values(admissions.select("hadm_id", "admission_type", "race", "insurance"),
                      "admission_type", types)
    return restrict_to(adm, icustays, "hadm_id")


def cohort_stays(admissions: DataFrame, icustays: DataFrame,
                 types=EMERGENCY_ADMISSION_TYPES) -> DataFrame:
    """ICU stays of emergency admissions."""
    emergency = keep_values(admissions.select("hadm_id", "admission_type"),
                            "admission_type", types)
    stays = icustays.select("stay_id", "hadm_id", "subject_id", "intime", "outtime", "los")
    return restrict_to(stays, emergency, "hadm_id")


def labelled_stays(admissions: DataFrame, icustays: DataFrame,
                   horizon_days: int = HORIZON_DAYS, day_mode: str = "elapsed",
                   types=EMERGENCY_ADMISSION_TYPES) -> DataFrame:
    """Cohort stays with gaps to the neighbouring stays, both readmission
    labels, the count of earlier stays and the recency rank ``rn``.

    Only cohort stays are sequenced: other stays of the patient are invisible.
    ``day_mode`` chooses elapsed 24-hour periods or calendar-date differences.
    """
    stays = cohort_stays(admissions, icustays, types)
    labelled = sequence_episodes(stays, "subject_id", "intime", "outtime", "stay_id",
                                 horizon_days, day_mode)
    return labelled.select(*LABELLED_STAY_COLUMNS)


def stay_blocks(t: Tables) -> DataFrame:
    """All per-stay features keyed by ``stay_id``: vitals (mean, max, min,
    last), lab midpoints, OASIS and the timed score means, weight, height and
    BMI. A stay needs vital-sign, lab, OASIS, weight and height rows to
    appear (their values may be NULL); timed scores are optional.

    Vitals are reduced in their own pass (the large table). The narrow
    per-stay sources are stacked and reduced by one aggregation; the two
    results are both partitioned by ``stay_id`` and join without a further
    exchange.
    """
    vitals = measurement_block(t("vitalsign", ["stay_id", "charttime", *VITALS]),
                               "stay_id", "charttime", VITALS)
    lab_cols = [f"{n}_{side}" for n in LABS for side in ("min", "max")]
    sources = {
        "lab": nan_to_null(t("first_day_lab", ["stay_id", *lab_cols])),
        "weight": nan_to_null(t("first_day_weight", ["stay_id", "weight"])),
        "height": nan_to_null(t("first_day_height", ["stay_id", "height"])),
        "oasis": t("oasis", ["stay_id", "oasis"]).select(
            "stay_id", F.col("oasis").cast("double").alias("oasis")),
        "score": nan_to_null(t("score_events", ["stay_id", "score_name", "score_value"])
                             .where(F.col("score_name").isin(list(EVENT_SCORES.values())))),
    }
    aggregates = ([F.max(from_source("lab", c)).alias(c) for c in lab_cols]
                  + [F.max(from_source("weight", "weight")).alias("weight"),
                     F.max(from_source("height", "height")).alias("height"),
                     F.avg(from_source("oasis", "oasis")).alias("oasis")]
                  + [F.avg(F.when((F.col("_src") == "score") & (F.col("score_name") == name),
                                  F.col("score_value"))).alias(out)
                     for out, name in EVENT_SCORES.items()])
    narrow = stack_reduce("stay_id", sources, aggregates,
                          required=("lab", "weight", "height", "oasis"))
    narrow = narrow.select(
        "stay_id", *[midpoint(f"{n}_min", f"{n}_max").alias(n) for n in LABS],
        *FEATURE_SCORES, "weight", "height",
        body_mass_index("weight", "height").alias("bmi"))
    return vitals.join(narrow, "stay_id")


def admission_values(t: Tables) -> DataFrame:
    """Admission type, race, insurance and Charlson index per admission with
    rows in both tables, from one stacked aggregation."""
    sources = {
        "admission": t("admissions", ["hadm_id", "admission_type", "race", "insurance"]),
        "charlson": t("charlson", ["hadm_id", "charlson_comorbidity_index"]),
    }
    aggregates = [F.max(from_source("admission", c)).alias(c)
                  for c in ("admission_type", "race", "insurance")]
    aggregates.append(F.max(from_source("charlson", "charlson_comorbidity_index")).alias("charlson"))
    return stack_reduce("hadm_id", sources, aggregates, required=("admission", "charlson"))


def note_rows(t: Tables, source: str, horizon_days: int, day_mode: str) -> DataFrame:
    """One row per discharge note with ``copies`` = how many source rows it has.

    Rows with the same ``note_id`` are copies, so notes are told apart by it
    alone and the other columns are aggregates: a result that does not use the
    note text never reads or shuffles it. Copies collapse within each input
    task. Prior notes come once per stay that they precede, with its ``stay_id``.
    """
    discharge = t("discharge", list(_NOTE_COLUMNS))
    keys = ["note_id"]
    if source == "same_admission":
        notes = discharge
    elif source == "prior":
        # Latest note of the patient before each ICU stay; ties all kept.
        stays = t("icustays", ["stay_id", "hadm_id", "subject_id", "intime"])
        prior = asof_join(stays, discharge.drop("hadm_id"), "subject_id",
                          "intime", "charttime", "stay_id")
        notes = prior.select("stay_id", *_NOTE_COLUMNS)
        keys = ["stay_id", "note_id"]
    else:
        raise ValueError(f"notes must be one of {NOTE_SOURCES}, got {source!r}")
    return notes.groupBy(*keys).agg(
        *[F.max(c).alias(c) for c in _NOTE_COLUMNS if c not in keys],
        F.count(F.lit(1)).alias("copies"))


def stay_frame(t: Tables, horizon_days: int, day_mode: str) -> DataFrame:
    """Labelled stays with patient, per-stay blocks and admission values, plus
    the two exclusion flags. One row per stay that has every block."""
    stays = labelled_stays(t("admissions", ["hadm_id", "admission_type"]),
                           t("icustays", ["stay_id", "hadm_id", "subject_id", "intime",
                                          "outtime", "los"]),
                           horizon_days, day_mode)
    patients = t("patients", ["subject_id", "anchor_age", "gender", "dod"]).select(
        "subject_id", F.col("anchor_age").alias("age"), "gender", "dod")
    with_patient = (stays.join(patients, "subject_id")
                         .withColumn("_alive", alive_at_end("dod", "outtime"))
                         .withColumn("_uncensored", label_uncensored("dod", "outtime", "rn",
                                                                     horizon_days, day_mode)))
    return (with_patient.join(stay_blocks(t), "stay_id")
                        .join(admission_values(t), "hadm_id"))


def pair_with_notes(stay_frame: DataFrame, notes: DataFrame) -> DataFrame:
    """Pair stays with the note rows of their admission and patient, and of
    the very stay where notes name one.

    Both sides are shuffled on (admission, patient) by the planner, so
    adaptive execution can split an admission holding a large share of all
    notes into several tasks (each paired with that admission's stays).
    """
    own = ["stay_id"] if "stay_id" in notes.columns else []
    return stay_frame.join(notes, ["hadm_id", "subject_id", *own])


def cohort_features(t: Tables, label=None, notes: str = "same_admission",
                    horizon_days: int = HORIZON_DAYS, day_mode: str = "elapsed") -> DataFrame:
    """The feature table: one row per (cohort stay, distinct note row of its
    admission), after the death exclusions.

    ``label`` keeps one readmission class (``None`` keeps both). ``notes``
    is ``"same_admission"`` (every note of the stay's admission, whatever its
    time, so note text may postdate the outcome) or ``"prior"`` (the patient's
    latest note before the stay itself, from the as-of join).

    Rows are distinct: stays are unique, every block has one row per stay and
    notes are deduplicated on the output columns before the join, so no
    wide ``DISTINCT`` over the note text is needed afterwards.
    """
    stays = stay_frame(t, horizon_days, day_mode)
    kept = with_label(stays.where(F.col("_alive") & F.col("_uncensored")),
                      "readmitted_next", label)
    return pair_with_notes(kept, note_rows(t, notes, horizon_days, day_mode)).select(
        *FEATURE_COLUMNS)


def excluded_stays(t: Tables, horizon_days: int = HORIZON_DAYS, day_mode: str = "elapsed") -> DataFrame:
    """Labelled stays that the feature table lacks, one row for each reason.

    A stay is missing because a source has no row for it (``no_...``), because
    it ended after the patient's death, or because a death soon after censors
    its label. Sources are reduced to their keys before they are joined.
    """
    stays = labelled_stays(t("admissions", ["hadm_id", "admission_type"]),
                           t("icustays", ["stay_id", "hadm_id", "subject_id", "intime",
                                          "outtime", "los"]),
                           horizon_days, day_mode)
    stays = stays.join(t("patients", ["subject_id", "dod"]).withColumn("_patient", F.lit(True)),
                       "subject_id", "left")
    sources = {
        "no_note": ("discharge", ["hadm_id", "subject_id"]), "no_charlson": ("charlson", ["hadm_id"]),
        "no_vitals": ("vitalsign", ["stay_id"]), "no_labs": ("first_day_lab", ["stay_id"]),
        "no_oasis": ("oasis", ["stay_id"]), "no_weight": ("first_day_weight", ["stay_id"]),
        "no_height": ("first_day_height", ["stay_id"]),
    }
    for reason, (table, keys) in sources.items():
        stays = stays.join(t(table, keys).distinct().withColumn(reason, F.lit(True)), keys, "left")
    known = F.col("_patient").isNotNull()
    applies = {**{reason: F.col(reason).isNull() for reason in sources},
               "no_patient": ~known, "death_in_stay": known & ~alive_at_end("dod", "outtime"),
               "censored_stay": known & ~label_uncensored("dod", "outtime", "rn", horizon_days, day_mode)}
    reasons = F.array_compact(F.array(*[F.when(holds, F.lit(reason)) for reason, holds in applies.items()]))
    return stays.select("stay_id", "hadm_id", "subject_id", F.explode(reasons).alias("reason"))


def cohort_attrition(t: Tables, horizon_days: int = HORIZON_DAYS,
                     day_mode: str = "elapsed") -> DataFrame:
    """Rows, stays and patients after each stage of building the feature table.

    Stages: 1 emergency_stays (labelled stays), 2 joined (note, patient and
    block joins, repeated note rows counted), 3 alive_at_discharge,
    4 uncensored, 5 distinct (the feature table). Stages 2-5 come from the
    joined rows reduced per stay and then per patient, using each distinct
    note row's copy count.
    """
    stays = labelled_stays(t("admissions", ["hadm_id", "admission_type"]),
                           t("icustays", ["stay_id", "hadm_id", "subject_id", "intime",
                                          "outtime", "los"]),
                           horizon_days, day_mode)
    # Rows and distinct stays per patient, then totals (no distinct-count expansion).
    first = (stays.groupBy("subject_id", "stay_id").agg(F.count(F.lit(1)).alias("_rows"))
                  .groupBy("subject_id").agg(F.sum("_rows").alias("_rows"),
                                             F.count(F.lit(1)).alias("_stays"))
                  .agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("n_rows"),
                       F.coalesce(F.sum("_stays"), F.lit(0)).alias("n_stays"),
                       F.count(F.lit(1)).alias("n_subjects"))
                  .select(F.lit(1).alias("stage_order"), F.lit("emergency_stays").alias("stage"),
                          "*"))
    joined = pair_with_notes(stay_frame(t, horizon_days, day_mode),
                           note_rows(t, "same_admission", horizon_days, day_mode))
    # The stage conditions are per-stay values, so the joined rows reduce to
    # one row per stay (partial aggregation), then to one row per patient;
    # the stage counts are sums over those, with no distinct-count expansion
    # of the joined rows.
    alive = F.col("_alive")
    kept = F.col("_alive") & F.col("_uncensored")
    per_stay = joined.groupBy("stay_id", "subject_id").agg(
        F.sum("copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct"),
        F.max(alive.cast("int")).alias("_a"), F.max(kept.cast("int")).alias("_k"))
    per_subject = per_stay.groupBy("subject_id").agg(
        F.sum("_rows").alias("_rows"), F.sum(F.col("_rows") * F.col("_a")).alias("_rows_a"),
        F.sum(F.col("_rows") * F.col("_k")).alias("_rows_k"),
        F.sum(F.col("_distinct") * F.col("_k")).alias("_distinct_k"),
        F.count(F.lit(1)).alias("_stays"), F.sum("_a").alias("_stays_a"),
        F.sum("_k").alias("_stays_k"), F.max("_a").alias("_a"), F.max("_k").alias("_k"))

    def total(c):
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    counts = per_subject.agg(
        total("_rows").alias("r2"), total("_stays").alias("s2"),
        F.count(F.lit(1)).alias("p2"),
        total("_rows_a").alias("r3"), total("_stays_a").alias("s3"), total("_a").alias("p3"),
        total("_rows_k").alias("r4"), total("_stays_k").alias("s4"), total("_k").alias("p4"),
        total("_distinct_k").alias("r5"))
    names = {2: "joined", 3: "alive_at_discharge", 4: "uncensored", 5: "distinct"}
    later = counts.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("stage_order"), F.lit(names[i]).alias("stage"),
                 F.col(f"r{i}").alias("n_rows"),
                 F.col(f"s{min(i, 4)}").alias("n_stays"),
                 F.col(f"p{min(i, 4)}").alias("n_subjects"))
        for i in (2, 3, 4, 5)])).alias("s")).select("s.*")
    return (first.unionByName(later)
                 .select(F.col("stage_order").cast("int"), "stage",
                         F.col("n_rows").cast("bigint"), F.col("n_stays").cast("bigint"),
                         F.col("n_subjects").cast("bigint")))
