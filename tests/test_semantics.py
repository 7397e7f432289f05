"""Hand-worked cases for the operators, on small tables built here."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from cohortflow.functions import body_mass_index, midpoint, prefix, recode
from cohortflow.operators import stats
from cohortflow.operators.episodes import exclude_censored, exclude_terminal, sequence_episodes
from cohortflow.operators.features import last_observed, summarize
from cohortflow.operators.sampling import balance_classes, resample
from cohortflow.operators.temporal import asof_join
from cohortflow.plans.clinical import RACE_TO_ETHNICITY
from cohortflow.plans.cohort import FEATURE_COLUMNS, labelled_stays


def ts(s):
    return dt.datetime.fromisoformat(s)


STAY_SCHEMA = "stay_id bigint, subject_id bigint, intime timestamp_ntz, outtime timestamp_ntz"


def sequenced(spark, rows, day_mode="elapsed"):
    df = spark.createDataFrame(rows, STAY_SCHEMA)
    whole = sequence_episodes(df, "subject_id", "intime", "outtime", "stay_id", 30, day_mode,
                              pieces=1)
    split = sequence_episodes(df, "subject_id", "intime", "outtime", "stay_id", 30, day_mode,
                              pieces=4)
    assert sorted(tuple(r) for r in whole.collect()) == sorted(tuple(r) for r in split.collect())
    return {r["stay_id"]: r for r in whole.collect()}


def test_gap_elapsed_versus_calendar(spark):
    rows = [(1, 7, ts("2130-01-01 10:00"), ts("2130-01-01 23:00")),
            (2, 7, ts("2130-01-31 01:00"), ts("2130-02-02 00:00"))]
    elapsed = sequenced(spark, rows)
    assert elapsed[1]["days_between_admissions"] == 29 and elapsed[1]["readmitted_next"] == 1
    calendar = sequenced(spark, rows, "calendar")
    assert calendar[1]["days_between_admissions"] == 30 and calendar[1]["readmitted_next"] == 0
    assert elapsed[2]["is_readmission"] == 1 and calendar[2]["is_readmission"] == 0


def test_overlapping_stays_truncate_toward_zero(spark):
    rows = [(1, 7, ts("2130-01-01 00:00"), ts("2130-01-02 01:00")),
            (2, 7, ts("2130-01-01 23:00"), ts("2130-01-03 00:00"))]
    elapsed = sequenced(spark, rows)
    assert elapsed[1]["days_between_admissions"] == 0 and elapsed[1]["readmitted_next"] == 1
    calendar = sequenced(spark, rows, "calendar")
    assert calendar[1]["days_between_admissions"] == -1 and calendar[1]["readmitted_next"] == 1


def test_single_stay_and_recency(spark):
    one = sequenced(spark, [(5, 9, ts("2130-03-01 00:00"), ts("2130-03-02 00:00"))])[5]
    assert one["days_between_admissions"] is None and one["days_since_last_admission"] is None
    assert (one["readmitted_next"], one["is_readmission"], one["prior_admissions"], one["rn"]) == (0, 0, 0, 1)
    # NULL end sorts last for the recency rank; equal ends go to the larger id.
    three = sequenced(spark, [(1, 9, ts("2130-03-01 00:00"), None),
                              (2, 9, ts("2130-03-05 00:00"), ts("2130-03-06 00:00")),
                              (3, 9, ts("2130-03-04 00:00"), ts("2130-03-06 00:00"))])
    assert [three[i]["rn"] for i in (3, 2, 1)] == [1, 2, 3]
    assert [three[i]["prior_admissions"] for i in (1, 3, 2)] == [0, 1, 2]


def test_non_emergency_stays_are_invisible(spark):
    adm = spark.createDataFrame([(10, "EW EMER."), (11, "ELECTIVE"), (12, "ew emer.")],
                                "hadm_id bigint, admission_type string")
    stays = spark.createDataFrame(
        [(1, 10, 7, ts("2130-01-01 00:00"), ts("2130-01-02 00:00"), 1.0),
         (2, 11, 7, ts("2130-01-07 00:00"), ts("2130-01-08 00:00"), 1.0),
         (3, 12, 7, ts("2130-01-09 00:00"), ts("2130-01-10 00:00"), 1.0)],
        "stay_id bigint, hadm_id bigint, subject_id bigint, intime timestamp_ntz, "
        "outtime timestamp_ntz, los double")
    out = labelled_stays(adm, stays).collect()
    assert [(r["stay_id"], r["readmitted_next"]) for r in out] == [(1, 0)]


def test_death_exclusions(spark):
    df = spark.createDataFrame(
        [(1, ts("2130-03-01 10:00"), dt.date(2130, 3, 1), 1),
         (2, ts("2130-03-01 00:00"), dt.date(2130, 3, 1), 1),
         (3, ts("2130-01-01 12:00"), dt.date(2130, 2, 1), 1),
         (4, ts("2130-01-01 12:00"), dt.date(2130, 2, 2), 1),
         (5, ts("2130-01-01 12:00"), dt.date(2130, 1, 5), 2),
         (6, None, dt.date(2130, 1, 5), 1),
         (7, None, None, 1)],
        "stay_id bigint, outtime timestamp_ntz, dod date, rn bigint")
    alive = {r["stay_id"] for r in exclude_terminal(df, "dod", "outtime").collect()}
    assert alive == {2, 3, 4, 5, 7}
    kept = {r["stay_id"] for r in exclude_censored(df, "dod", "outtime", "rn", 30).collect()}
    assert kept == {4, 5, 7}


def test_last_observed_and_means(spark):
    rows = [(1, ts("2130-01-01 01:00"), 80.0, 120.0),
            (1, ts("2130-01-01 02:00"), 90.0, None),
            (1, ts("2130-01-01 03:00"), None, None),
            (2, ts("2130-01-01 05:00"), 70.0, float("nan")),
            (2, ts("2130-01-01 05:00"), 75.0, 1.0)]
    df = spark.createDataFrame(rows, "stay_id bigint, charttime timestamp_ntz, hr double, sbp double")
    last = {r["stay_id"]: r for r in last_observed(df, "stay_id", "charttime", ["hr", "sbp"]).collect()}
    assert (last[1]["last_hr"], last[1]["last_sbp"]) == (90.0, 120.0)
    assert (last[2]["last_hr"], last[2]["last_sbp"]) == (75.0, 1.0)
    means = {r["stay_id"]: r for r in summarize(df, "stay_id", ["hr", "sbp"]).collect()}
    assert (means[1]["avg_hr"], means[1]["avg_sbp"]) == (85.0, 120.0)
    assert means[2]["avg_sbp"] == 1.0 and means[2]["max_sbp"] == 1.0


def test_asof_keeps_ties_and_is_strict(spark):
    stays = spark.createDataFrame([(1, 7, ts("2130-01-01 10:00")), (2, 8, ts("2130-01-01 10:00"))],
                                  "stay_id bigint, subject_id bigint, intime timestamp_ntz")
    notes = spark.createDataFrame(
        [(7, "a", ts("2130-01-01 08:00")), (7, "b", ts("2130-01-01 09:00")),
         (7, "c", ts("2130-01-01 09:00")), (7, "d", ts("2130-01-01 10:00")),
         (8, "e", ts("2130-01-01 10:00"))],
        "subject_id bigint, note_id string, charttime timestamp_ntz")
    got = sorted((r["stay_id"], r["note_id"]) for r in
                 asof_join(stays, notes, "subject_id", "intime", "charttime", "stay_id").collect())
    assert got == [(1, "b"), (1, "c")]


def test_asof_looks_back_across_time_buckets(spark):
    stays = spark.createDataFrame([(1, 7, ts("2133-06-01 00:00"))],
                                  "stay_id bigint, subject_id bigint, intime timestamp_ntz")
    notes = spark.createDataFrame([(7, "old", ts("2121-01-01 00:00")),
                                   (7, "older", ts("2120-01-01 00:00"))],
                                  "subject_id bigint, note_id string, charttime timestamp_ntz")
    got = [r["note_id"] for r in
           asof_join(stays, notes, "subject_id", "intime", "charttime", "stay_id").collect()]
    assert got == ["old"]


def test_right_closed_labelled_bins(spark):
    df = spark.createDataFrame([(1, 4.0), (2, 4.1), (3, 15.0)], "id bigint, gcs double")
    got = {r["id"]: r["bin_label"] for r in stats.labelled_bins(df, "gcs", [4, 8, 12, 15], ["id"]).collect()}
    assert got == {1: "<4", 2: "4-8", 3: "12-15"}
    df = spark.createDataFrame([(1, 18.0), (2, 18.2), (3, 25.0), (4, 40.1), (5, None)],
                               "id bigint, bmi double")
    got = {r["id"]: r["bin_label"] for r in
           stats.labelled_bins(df, "bmi", [18.5, 25, 30, 35, 40], ["id"]).collect()}
    assert got == {1: "<18.5", 2: "18.5-25", 3: "18.5-25", 4: ">40"}


def test_numeric_and_category_profiles(spark):
    df = spark.createDataFrame([(1.0, "b"), (2.0, "a"), (3.0, "b"), (10.0, "a"), (None, None),
                                (float("nan"), None)], "x double, c string")
    p = stats.numeric_profile(spark, df, ["x"]).collect()[0]
    assert p["count"] == 4 and p["mean"] == 4.0
    assert math.isclose(p["std"], 4.082483, rel_tol=1e-6)
    assert (p["q25"], p["q50"], p["q75"]) == (1.75, 2.5, 4.75)
    c = stats.category_profile(df, ["c"]).collect()[0]
    assert (c["count"], c["unique"], c["top"], c["freq"]) == (4, 2, "a", 2)


def test_exact_quantiles_refine_over_several_passes(spark):
    df = spark.range(0, 5001).select(F.lit("v").alias("k"), (F.col("id") * 1.5).alias("x"))
    q = stats.exact_quantiles(spark, df, "k", "x", (0.25, 0.5, 0.9), buckets=8)
    assert q[("v", 0.25)] == 1250 * 1.5 and q[("v", 0.5)] == 2500 * 1.5
    assert math.isclose(q[("v", 0.9)], 4500 * 1.5)


def test_histogram_counts_edges_like_numpy(spark):
    np = pytest.importorskip("numpy")
    df = spark.createDataFrame([(0.0,), (2.0,), (10.0,)], "x double")
    got = [r["n"] for r in stats.histogram(df, "x", 0.0, 10.0, 5).orderBy("bin_index").collect()]
    assert got == [1, 1, 0, 0, 1]
    values = [0.1 * i for i in range(0, 97)] + [3.3, 6.6, 9.6]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    lo, hi = min(values), max(values)
    got = [r["n"] for r in stats.histogram(df, "x", lo, hi, 29).orderBy("bin_index").collect()]
    assert got == list(np.histogram(values, bins=29, range=(lo, hi))[0])


def test_auto_bin_count_matches_numpy(spark):
    np = pytest.importorskip("numpy")
    values = [0.3, 1.1, 2.5, 2.6, 3.0, 7.9, 12.4, 0.9, 1.7, 4.4, 5.5, 25.0]
    q25, q75 = np.percentile(values, [25, 75])
    k = stats.auto_bin_count(len(values), min(values), max(values), q25, q75)
    assert k == len(np.histogram_bin_edges(values, bins="auto")) - 1


def test_gaussian_density(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    h = 4.082482904638630 * 4 ** (-1 / 5)
    assert math.isclose(h, 3.093943, rel_tol=1e-6)
    dens = stats.gaussian_kde(df, "x", {None: (1.0, 10.0)}, {None: h}, {None: 4}, points=10)
    got = {r["x"]: r["density"] for r in dens.collect()}
    assert math.isclose(got[1.0], 0.089457, rel_tol=1e-4)
    assert math.isclose(got[4.0], 0.081815, rel_tol=1e-4)
    assert math.isclose(got[10.0], 0.036337, rel_tol=1e-4)


def test_scalar_functions(spark):
    df = spark.createDataFrame([(80.0, 200.0, 3.0, 4.0), (80.0, 0.0, 3.0, None), (80.0, None, None, 1.0)],
                               "w double, h double, lo double, hi double")
    got = [(r[0], r[1]) for r in df.select(body_mass_index("w", "h"), midpoint("lo", "hi")).collect()]
    assert got == [(20.0, 3.5), (None, None), (None, None)]
    races = spark.createDataFrame([("HISPANIC/LATINO - CUBAN",), ("PORTUGUESE",), ("UNLISTED",), (None,),
                                   ("WHITE ",)], "race string")
    got = [(r[0], r[1]) for r in races.select(prefix("race"), recode("race", RACE_TO_ETHNICITY)).collect()]
    assert got == [("HISPANIC/LATINO", "HISPANIC"), ("PORTUGUESE", "WHITE"), ("UNLISTED", None),
                   (None, None), ("WHITE ", None)]


def test_rates_count_null_labels_only_overall(spark):
    df = spark.createDataFrame([("x", 1), ("x", 0), ("x", None), ("x", None)], "g string, readmitted_next bigint")
    assert stats.overall_rate(df).collect()[0]["rate_pct"] == 25.0
    assert stats.rate_by_value(df, "g").collect()[0]["rate_pct"] == 50.0
    labels = spark.createDataFrame([(0,), (0,), (0,), (1,)], "readmitted_next bigint")
    assert stats.overall_rate(labels).collect()[0]["rate_pct"] == 25.0
    assert stats.overall_rate(labels.where("readmitted_next = 0")).collect()[0]["rate_pct"] == 0.0


def test_resample_is_exact_and_reproducible(spark):
    df = spark.createDataFrame([(i, 0) for i in range(7)] + [(100, 1), (101, 1)],
                               "id bigint, readmitted_next bigint")
    balanced = balance_classes(df, "readmitted_next", seed=3)
    counts = {r[0]: r[1] for r in balanced.groupBy("readmitted_next").count().collect()}
    assert counts == {0: 7, 1: 7}
    a = sorted(tuple(r) for r in resample(df.where("readmitted_next = 1"), 50, seed=5).collect())
    b = sorted(tuple(r) for r in resample(df.where("readmitted_next = 1"), 50, seed=5).collect())
    assert a == b and len(a) == 50 and {r[0] for r in a} == set(range(50))
    assert {r[1] for r in a} <= {100, 101}
    assert resample(df.where("readmitted_next = 1"), 0, seed=5).count() == 0
    with pytest.raises(ValueError):
        balance_classes(df.where("readmitted_next = 0"), "readmitted_next", seed=3)


def test_feature_slice_positions():
    assert FEATURE_COLUMNS[63:88][0] == "last_spo2" and FEATURE_COLUMNS[63:88][-1] == "ck_cpk"
    assert len(FEATURE_COLUMNS) == 97 and len(FEATURE_COLUMNS[63:88]) == 25


def test_pieced_sequencing_equals_whole_entity_windows(spark):
    from folders import data_dir
    root = data_dir("odd")
    stays = spark.read.parquet(f"{root}/icustays.parquet").select(
        "stay_id", "subject_id", "intime", "outtime")
    whole = sequence_episodes(stays, "subject_id", "intime", "outtime", "stay_id", 30,
                              pieces=1)
    for pieces in (2, 5, 16):
        split = sequence_episodes(stays, "subject_id", "intime", "outtime", "stay_id", 30,
                                  pieces=pieces)
        assert sorted(tuple(r) for r in split.collect()) == sorted(tuple(r) for r in whole.collect())


def test_pair_ranks_from_counts_equal_window_ranks(spark):
    from cohortflow.operators.temporal import prior_pairs, rank_latest, rank_prior_pairs
    stays = spark.createDataFrame(
        [(1, 7, ts("2130-03-01 10:00")), (2, 7, ts("2130-01-10 00:00")), (3, 8, ts("2130-01-01 00:00"))],
        "stay_id bigint, subject_id bigint, intime timestamp_ntz")
    # Repeated rows and equal times on purpose.
    notes = spark.createDataFrame(
        [(7, "a", ts("2130-01-01 08:00")), (7, "b", ts("2130-02-01 09:00")),
         (7, "b", ts("2130-02-01 09:00")), (7, "c", ts("2130-02-01 09:00")),
         (7, "d", ts("2130-03-01 10:00")), (7, "e", ts("2129-06-01 00:00")),
         (8, "f", ts("2130-01-02 00:00"))],
        "subject_id bigint, note_id string, charttime timestamp_ntz")
    by_window = rank_latest(prior_pairs(stays, notes, "subject_id", "intime", "charttime"),
                            "stay_id", "charttime")
    by_counts = rank_prior_pairs(stays, notes, "subject_id", "intime", "charttime", "stay_id",
                                 pieces=3)
    cols = ["stay_id", "note_id", "charttime", "note_rank"]
    assert sorted(tuple(r) for r in by_counts.select(cols).collect()) == \
        sorted(tuple(r) for r in by_window.select(cols).collect())
    ranks = sorted((r["note_id"], r["note_rank"]) for r in by_counts.where("stay_id = 1").collect())
    assert ranks == [("a", 4), ("b", 1), ("b", 1), ("c", 1), ("e", 5)]


def test_hot_instant_of_one_patient_spans_pieces(spark):
    from cohortflow.operators.ranges import order_pieces
    # One patient with 60 stays starting at the same instant, a few others.
    rows = [(i, 1, ts("2130-01-01 00:00"), ts("2130-01-02 00:00") if i % 7 else None)
            for i in range(60)]
    rows += [(100 + i, 2 + i % 2, ts("2130-01-0%d 00:00" % (i + 1)), ts("2130-01-0%d 12:00" % (i + 1)))
             for i in range(5)]
    df = spark.createDataFrame(rows, STAY_SCHEMA)
    cut = order_pieces(df, "subject_id", [F.col("intime").asc_nulls_first(), F.col("stay_id").asc()],
                       8, "_p")
    assert cut.where("subject_id = 1").select("_p").distinct().count() > 1
    got = sequenced(spark, rows)
    assert sorted(got[i]["prior_admissions"] for i in range(60)) == list(range(60))
    assert sorted(got[i]["rn"] for i in range(60)) == list(range(1, 61))


@pytest.mark.parametrize("values", [
    [1.0, 2.0, math.inf], [-math.inf, math.inf], [math.inf] * 3 + [4.0], [-1.7e308, 0.0, 1.7e308, 5.0],
    [5e-324, 1e-323, 0.0, 1.5e-323], [1.0, 1.0000000000000002, 1.0]])
def test_exact_quantiles_end_on_extreme_values(spark, values):
    df = spark.createDataFrame([("a", v) for v in values] + [("b", 3.0)], "k string, x double")
    got = stats.exact_quantiles(spark, df, "k", "x", (0.0, 0.5, 1.0))
    ranked = sorted(values)
    assert got["a", 0.0] == ranked[0] and got["a", 1.0] == ranked[-1] and got["b", 0.5] == 3.0
    if len(values) % 2:
        assert got["a", 0.5] == ranked[len(ranked) // 2]
    profile = stats.numeric_profile(spark, df.select("x"), ["x"]).first()
    assert (profile["count"], profile["min"], profile["max"]) == (len(values) + 1, min(*values, 3.0), max(*values, 3.0))


def test_category_profile_compares_long_texts_whole(spark):
    start = "History of present illness: " * 10
    texts = [start + "b", start + "b", start + "a", start + "a", start, "Z", None, start[:64]]
    df = spark.createDataFrame([(t, None, "x") for t in texts], "note string, empty string, one string")
    got = {r["column"]: tuple(r)[1:] for r in stats.category_profile(df).collect()}
    assert got == {"note": (7, 5, start + "a", 2), "empty": (0, 0, None, None), "one": (8, 1, "x", 8)}


def test_rate_groups_come_in_order(spark):
    df = spark.createDataFrame([(v, v % 2) for v in (9, 100, 1, 12, 30, 2)], "age int, readmitted_next int")
    bins = stats.rate_by_bins(df, "age", [5, 10, 50]).collect()
    assert [r["bin_index"] for r in bins] == sorted(r["bin_index"] for r in bins)
    report = stats.rate_report(df, [("b", "age", "value"), ("a", "age", "ceiling")]).collect()
    assert [(r["feature"], r["bin_label"]) for r in report] == [
        (f, str(v)) for f in "ab" for v in (1, 2, 9, 12, 30, 100)]
