"""Physical-plan checks: batch jobs stay in JVM operators and never pair all rows."""

import pytest

from cohortflow import jobs
from folders import data_dir

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
             "BroadcastNestedLoopJoin")

JOBS = [jobs.feature_table, jobs.cohort_features_prior_note, jobs.labelled_stays,
        jobs.asof_prior_note, jobs.note_rank, jobs.has_prior_note, jobs.rate_report,
        jobs.cohort_attrition, jobs.category_profile, jobs.vital_summary,
        jobs.last_observed_vitals, jobs.score_panel]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_or_cartesian_operators(spark, job):
    plan = physical_plan(job(spark, data_dir("sf0.01")))
    for name in FORBIDDEN:
        assert name not in plan, name


def test_scans_read_only_needed_columns(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = physical_plan(jobs.vital_summary(spark, data_dir("sf0.01")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "ReadSchema: struct<stay_id:bigint,heart_rate:double" in plan
    assert "subject_id" not in plan


def test_note_copies_collapse_before_the_shuffle(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = jobs.feature_table(spark, data_dir("sf0.01"))
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # No user-fixed partitioning: every exchange may be split by adaptive execution.
    assert "REPARTITION_BY_COL" not in plan
    lines = plan.splitlines()
    note_exchanges = [i for i, n in enumerate(lines) if "Exchange hashpartitioning(note_id#" in n]
    assert note_exchanges
    for i in note_exchanges:
        assert "partial_max(text#" in lines[i + 1], "note rows reach the shuffle undeduplicated"


def test_hot_patient_sequencing_uses_range_pieces(spark):
    from cohortflow.operators.episodes import sequence_episodes
    stays = spark.read.parquet(data_dir("sf0.01") + "/icustays.parquet").select(
        "stay_id", "subject_id", "intime", "outtime")
    df = sequence_episodes(stays, "subject_id", "intime", "outtime", "stay_id", 30)
    plan = physical_plan(df)
    # Windows over single stays run per (order, patient, piece).
    windows = [n for n in plan.splitlines() if "Window [" in n]
    assert windows and any("_piece#" in n.split("windowspecdefinition")[-1] for n in windows)


def test_balancing_never_hints_a_broadcast_of_wide_rows(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = physical_plan(jobs.balanced_classes(spark, data_dir("sf0.01")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # With size-based broadcasting off, only explicit hints could broadcast;
    # the rows carrying note text must reach the draws by a shuffle join.
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if " Sort [" in line and "xxhash64" in line:
            assert "text#" not in line, "draws are ordered without the text"
        if "BroadcastExchange" in line:
            below = "\n".join(lines[i:i + 12])
            assert "text#" not in below, below


@pytest.mark.parametrize("job", [jobs.overall_rate, jobs.rate_report, jobs.distinct_subjects, jobs.category_counts])
def test_reports_never_read_note_text(spark, job):
    plan = physical_plan(job(spark, data_dir("sf0.01")))
    assert "text#" not in plan
