"""Readmission risk, incidence, word counts and feature separation on small rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cohortflow.operators.stats import class_separation
from cohortflow.plans import outcomes

STAY = "stay_id bigint, subject_id bigint, readmitted_next bigint, days_between_admissions bigint, " \
       "gender string, admission_type string, race string, age bigint, los double, sofa double"


def stays(spark, n, label):
    """``n`` made-up stays, two of each patient, labelled by ``label(age, draw)``."""
    draw = random.Random(3)
    rows = []
    for i in range(n):
        age = draw.randint(18, 95)
        rows.append((i, i // 2, label(age, draw), None, draw.choice("FM"), "URGENT", None, age,
                     draw.random() * 9, draw.choice([None, float("nan"), 2.0, 7.0])))
    return spark.createDataFrame(rows, STAY)


def test_risk_follows_a_deciding_predictor(spark):
    features = stays(spark, 1200, lambda age, _: int(age > 80))
    scored = outcomes.readmission_risk(features.union(features))
    assert scored.count() == 1200
    assert scored.groupBy("subject_id").agg(F.count_distinct("fold").alias("n")).where("n > 1").isEmpty()
    auc = class_separation(scored, ["probability"], "readmitted_next").first()["auc"]
    assert auc > 0.9


def test_risk_is_near_the_overall_share_without_any_signal(spark):
    scored = outcomes.readmission_risk(stays(spark, 1000, lambda _, draw: int(draw.random() < 0.2)))
    error = scored.agg(F.avg(F.pow(F.col("probability") - F.col("readmitted_next"), 2)).alias("model"),
                       F.var_pop("readmitted_next").alias("constant")).first()
    assert error["model"] <= 1.1 * error["constant"]


@pytest.mark.parametrize("n,folds", [(4, 2), (2, 1), (0, 0)])
def test_risk_with_hardly_any_patients(spark, n, folds):
    scored = outcomes.readmission_risk(stays(spark, n, lambda age, _: age % 2)).collect()
    assert len(scored) == n and len({r["fold"] for r in scored}) == folds
    assert all(0 <= r["probability"] <= 1 for r in scored)


def test_incidence_by_hand(spark):
    end = dt.datetime(2020, 1, 1)
    rows = [(end, -2, None), (end, 3, dt.date(2020, 1, 4)), (end, None, dt.date(2020, 1, 4)),
            (end, None, None), (None, 1, None)]
    df = spark.createDataFrame(rows, "outtime timestamp_ntz, days_between_admissions bigint, dod date")
    got = outcomes.readmission_incidence(df, F.lit(dt.datetime(2020, 1, 11)).cast("timestamp_ntz"))
    assert [tuple(r) for r in got.orderBy("day").collect()] == [
        (0, 4, 1, 0, 0, 0.25, 0.0), (3, 3, 1, 1, 0, 0.5, 0.25), (10, 1, 0, 0, 1, 0.5, 0.25)]


def test_words_count_once_a_row_in_any_case(spark):
    df = spark.createDataFrame([(1, "Été été, x2y"), (0, "x"), (0, ""), (0, None)],
                               "readmitted_next bigint, text string")
    got = {r["word"]: (r["n_0"], r["n_1"], r["odds_ratio"]) for r in outcomes.note_terms_by_class(df).collect()}
    assert {w: v[:2] for w, v in got.items()} == {"été": (0, 1), "x": (1, 1), "y": (0, 1)}
    assert got["x"][2] == pytest.approx((1.5 / 0.5) / (1.5 / 2.5))


def test_separation_counts_ties_half_and_skips_missing_values(spark):
    nan = float("nan")
    df = spark.createDataFrame([(0, 1.0, None), (0, 2.0, 5.0), (1, 2.0, None), (1, 3.0, nan), (1, nan, None)],
                               "label bigint, a double, b double")
    got = {r["feature"]: tuple(r)[1:] for r in class_separation(df, ["a", "b"], "label").collect()}
    assert got == {"a": (2, 2, 0.875), "b": (1, 0, None)}
