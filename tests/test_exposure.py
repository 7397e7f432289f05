"""Time-weighted vitals on hand-worked readings."""

import datetime as dt

import pytest

from cohortflow.plans.exposure import time_weighted_vitals


def test_gaps_ties_and_single_readings(spark):
    at = lambda hours: dt.datetime(2130, 1, 1) + dt.timedelta(hours=hours)
    # 80 holds 1 h; 100 and 140 tie and hold 2 h as 120; 60 holds 4 of its 10 h.
    rows = [(1, at(0), 80.0), (1, at(1), 100.0), (1, at(1), 140.0), (1, at(2), None), (1, at(2), float("nan")),
            (1, at(3), 60.0), (1, at(13), 90.0), (2, at(0), 70.0), (3, at(0), None)]
    df = spark.createDataFrame(rows, "stay_id bigint, charttime timestamp_ntz, heart_rate double")
    for pieces in (1, 3, 20):
        got = [tuple(r) for r in time_weighted_vitals(df, ["heart_rate"], pieces).orderBy("stay_id").collect()]
        assert got == [(1, "heart_rate", 4, 7.0, pytest.approx((80 + 240 + 240) / 7), 87.5),
                       (2, "heart_rate", 1, 0.0, None, 70.0)]
    assert time_weighted_vitals(df.limit(0), ["heart_rate"]).isEmpty()
