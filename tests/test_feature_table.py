"""The feature table and its reports on a few rows worked out by hand."""

import datetime as dt
import os

import pytest

from cohortflow import jobs
from cohortflow.plans.clinical import LABS, VITALS
from cohortflow.session import scratch_path


def at(day, hour=0):
    return dt.datetime(2130, 1, 1) + dt.timedelta(days=day, hours=hour)


def write_tables(spark, stays, notes, heights=None, skip_oasis=(), dod=None):
    """Tables with one patient and admission 10 unless a stay names another."""
    root = scratch_path(spark, f"tables-{os.urandom(6).hex()}")
    ids = [s[0] for s in stays]
    admissions = sorted({s[1] for s in stays})
    value = lambda names: ", ".join(f"{n} double" for n in names)
    tables = {
        "admissions": ([(a, 1, "URGENT", "WHITE", "Other") for a in admissions],
                       "hadm_id bigint, subject_id bigint, admission_type string, race string, insurance string"),
        "icustays": ([(s, a, 1, start, end, 1.0) for s, a, start, end in stays],
                     "stay_id bigint, hadm_id bigint, subject_id bigint, intime timestamp_ntz, outtime timestamp_ntz, los double"),
        "patients": ([(1, 60, "F", dod)], "subject_id bigint, anchor_age bigint, gender string, dod date"),
        "discharge": (notes, "note_id string, hadm_id bigint, subject_id bigint, charttime timestamp_ntz, text string"),
        "vitalsign": ([(i, at(0), *[80.0] * len(VITALS)) for i in ids], f"stay_id bigint, charttime timestamp_ntz, {value(VITALS)}"),
        "first_day_lab": ([(i, *[1.0, 3.0] * len(LABS)) for i in ids],
                          f"stay_id bigint, {value(f'{n}_{side}' for n in LABS for side in ('min', 'max'))}"),
        "first_day_weight": ([(i, 80.0) for i in ids], "stay_id bigint, weight double"),
        "first_day_height": ([(i, (heights or {}).get(i, 200.0)) for i in ids], "stay_id bigint, height double"),
        "oasis": ([(i, 30) for i in ids if i not in skip_oasis], "stay_id bigint, oasis bigint"),
        "score_events": ([(i, at(0), "gcs", 15.0) for i in ids], "stay_id bigint, charttime timestamp_ntz, score_name string, score_value double"),
        "charlson": ([(a, 2) for a in admissions], "hadm_id bigint, charlson_comorbidity_index bigint"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


STAYS = [(100, 10, at(0), at(2)), (101, 10, at(5), at(7))]
NOTES = [("a", 10, 1, at(8), "first"), ("a", 10, 1, at(8), "first"), ("b", 10, 1, at(9), "second")]


def test_every_stay_meets_every_note_of_its_admission(spark):
    root = write_tables(spark, STAYS, NOTES, heights={100: None})
    rows = jobs.feature_table(spark, root).collect()
    assert sorted((r["stay_id"], r["note_id"], r["readmitted_next"], r["text"]) for r in rows) == [
        (100, "a", 1, "first"), (100, "b", 1, "second"), (101, "a", 0, "first"), (101, "b", 0, "second")]
    assert {r["stay_id"]: r["bmi"] for r in rows} == {100: None, 101: 20.0}
    assert {(r["wbc"], r["gcs"], r["sofa"], r["charlson"]) for r in rows} == {(2.0, 15.0, None, 2)}
    stages = {r["stage"]: (r["n_rows"], r["n_stays"], r["n_subjects"]) for r in jobs.cohort_attrition(spark, root).collect()}
    assert stages["joined"] == (6, 2, 1) and stages["distinct"] == (4, 2, 1)


def test_a_dropped_stay_still_labels_its_neighbour(spark):
    root = write_tables(spark, STAYS, NOTES[1:], skip_oasis=[101])
    assert {(r["stay_id"], r["readmitted_next"]) for r in jobs.feature_table(spark, root).collect()} == {(100, 1)}


def test_prior_notes_belong_to_their_own_stay(spark):
    notes = [("old", 9, 1, at(-3), "x"), ("between", 10, 1, at(3), "y"), ("late", 10, 1, at(9), "z")]
    root = write_tables(spark, STAYS, notes)
    got = jobs.cohort_features_prior_note(spark, root).select("stay_id", "note_id").collect()
    assert sorted(map(tuple, got)) == [(100, "old"), (101, "between")]


@pytest.mark.parametrize("name", ["density_overlay", "los_density_overlay", "los_density_by_class", "density_by_class",
                                  "histogram_by_class", "histogram_auto", "histogram_fixed_age"])
def test_distributions_of_an_empty_feature_table(spark, name):
    root = write_tables(spark, STAYS, [])
    rows = getattr(jobs, name)(spark, root).collect()
    assert all(r["n"] == 0 for r in rows) if name.startswith("histogram") else rows == []


@pytest.mark.parametrize("name", ["numeric_profile", "numeric_profile_approx"])
def test_profiles_of_an_empty_feature_table(spark, name):
    rows = getattr(jobs, name)(spark, write_tables(spark, STAYS, [])).collect()
    assert len(rows) > 80 and {(r["count"], r["mean"], r["q50"]) for r in rows} == {(0, None, None)}


def test_a_stay_has_features_or_reasons(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    ids = lambda df: {r[0] for r in df.select("stay_id").distinct().collect()}
    kept, excluded = ids(jobs.feature_table(spark, root)), ids(jobs.excluded_stays(spark, root))
    assert kept.isdisjoint(excluded) and kept | excluded == ids(jobs.labelled_stays(spark, root))
