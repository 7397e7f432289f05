"""Interval joins and one-to-one matching against a comparison of all pairs."""

import datetime as dt
import random

import pytest

from cohortflow.operators import matching
from cohortflow.operators.intervals import interval_join


def test_interval_join(spark):
    dice = random.Random(1)
    start = dt.datetime(2130, 1, 1)

    def moment(most: int) -> dt.datetime:
        return start + dt.timedelta(hours=6 * dice.randrange(most))

    points = [(i, dice.choice([1, 2, None]), dice.choice([moment(60), None])) for i in range(150)]
    spans = [(i, dice.choice([1, 2, 3]), moment(40), dice.choice([None, moment(80)])) for i in range(60)]
    spans.append((99, 1, None, moment(9)))
    expected = sorted((p, s) for p, key, at in points for s, by, a, b in spans
                      if key == by and at and a and a <= at and (b is None or at < b))
    got = interval_join(
        spark.createDataFrame(points, "point int, who int, at timestamp_ntz"),
        spark.createDataFrame(spans, "span int, who int, a timestamp_ntz, b timestamp_ntz"), "who", "at", "a", "b")
    assert sorted((r["point"], r["span"]) for r in got.collect()) == expected and len(expected) > 100


def all_pairs_in_order(rows: list[tuple]) -> dict[int, tuple[int, float]]:
    pairs = sorted((round(abs(a[3] - b[3]) + abs(a[4] - b[4]), 7), a[0], b[0])
                   for a in rows if a[5] for b in rows if not b[5] and a[1] != b[1] and a[2] == b[2])
    used, found = set(), {}
    for distance, case, control in pairs:
        if case not in used and control not in used:
            used |= {case, control}
            found[case] = control, distance
    return found


@pytest.mark.parametrize("slab_rows, partners, cases", [(20_000, 200, 0.3), (25, 200, 0.5), (40, 5, 0.8), (15, 3, 0.1)])
def test_nearest_controls(spark, monkeypatch, slab_rows, partners, cases):
    monkeypatch.setattr(matching, "PARTNERS", partners)
    dice = random.Random(slab_rows)
    # Whole ages and few lengths, so that many distances tie.
    rows = [(i, dice.randrange(60), dice.choice("FM"), dice.randrange(18, 60), dice.choice([0.1, 0.5, dice.random() * 9]),
             int(dice.random() < cases)) for i in range(220)]
    df = spark.createDataFrame(rows + [(900, 1, "F", None, 1.0, 1), (901, 1, None, 30, 1.0, 0)],
                               "stay int, who int, gender string, age int, los double, label int")
    pairs = matching.match_nearest(df, "stay", "who", "gender", ["age", "los"], "label", slab_rows)
    assert {r["case_id"]: (r["control_id"], round(r["distance"], 7)) for r in pairs.collect()} == all_pairs_in_order(rows)
    means = matching.balance(df, pairs, "stay", ["age"], "label").collect()
    assert [(r["stage"], r["label"]) for r in means] == [("before", 0), ("before", 1), ("after", 0), ("after", 1)]
    assert means[2]["n"] == means[3]["n"] == pairs.count()


def test_nobody_to_match(spark):
    df = spark.createDataFrame([(1, 1, "F", 1), (2, 1, "F", 0), (3, 2, "M", 1)], "stay int, who int, gender string, label int")
    assert matching.match_nearest(df, "stay", "who", "gender", ["stay"], "label").count() == 0


def test_matched_controls_of_the_feature_table(spark):
    from cohortflow import jobs
    from folders import data_dir
    root = data_dir("sf0.01")
    stays = {r["stay_id"]: r for r in jobs.feature_table(spark, root).select(
        "stay_id", "subject_id", "gender", "age", "charlson", "los", "readmitted_next").collect()}
    pairs = sorted((round(abs(a["age"] - b["age"]) + abs(a["charlson"] - b["charlson"]) + abs(a["los"] - b["los"]), 7),
                    a["stay_id"], b["stay_id"])
                   for a in stays.values() if a["readmitted_next"] for b in stays.values()
                   if not b["readmitted_next"] and a["subject_id"] != b["subject_id"] and a["gender"] == b["gender"]
                   and a["los"] is not None and b["los"] is not None)
    used, expected = set(), set()
    for distance, case, control in pairs:
        if not {case, control} & used:
            used |= {case, control}
            expected.add((case, control, distance))
    assert {tuple(r) for r in jobs.matched_controls(spark, root).collect()} == expected
