"""Properties of per-patient sequencing and the as-of join on generated histories."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cohortflow.operators.episodes import sequence_episodes
from cohortflow.operators.temporal import asof_join

BASE = dt.datetime(2130, 1, 1)

stay = st.tuples(
    st.integers(min_value=1, max_value=4),                 # patient
    st.integers(min_value=0, max_value=400 * 24),          # start, hours after BASE
    st.one_of(st.none(), st.integers(min_value=-48, max_value=60 * 24)),  # length in hours
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(stay, min_size=1, max_size=25))
def test_sequencing_properties(spark, stays):
    rows = []
    for i, (patient, start_h, length_h) in enumerate(stays):
        start = BASE + dt.timedelta(hours=start_h)
        end = None if length_h is None else start + dt.timedelta(hours=length_h)
        rows.append((i, patient, start, end))
    df = spark.createDataFrame(rows, "stay_id bigint, subject_id bigint, intime timestamp_ntz, "
                                     "outtime timestamp_ntz")
    whole = sequence_episodes(df, "subject_id", "intime", "outtime", "stay_id", 30, pieces=1)
    split = sequence_episodes(df, "subject_id", "intime", "outtime", "stay_id", 30,
                              pieces=3)
    got = sorted(tuple(r) for r in whole.collect())
    assert got == sorted(tuple(r) for r in split.collect())
    by_patient = {}
    for r in whole.collect():
        by_patient.setdefault(r["subject_id"], []).append(r)
    for seq in by_patient.values():
        seq.sort(key=lambda r: r["prior_admissions"])
        assert [r["prior_admissions"] for r in seq] == list(range(len(seq)))
        assert sorted(r["rn"] for r in seq) == list(range(1, len(seq) + 1))
        for a, b in zip(seq, seq[1:]):
            # A stay's forward gap is the next stay's backward gap.
            assert a["days_between_admissions"] == b["days_since_last_admission"]
            assert a["readmitted_next"] == b["is_readmission"]
            assert (a["intime"], a["stay_id"]) < (b["intime"], b["stay_id"])
        assert seq[-1]["next_intime"] is None and seq[0]["prev_outtime"] is None


# Times on a coarse grid (whole days), so equal times and ties are common.
event = st.tuples(st.integers(min_value=1, max_value=3), st.integers(min_value=0, max_value=6))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, min_size=1, max_size=20), st.lists(event, min_size=0, max_size=20),
       st.integers(min_value=1, max_value=6))
def test_asof_join_equals_brute_force(spark, lefts, rights, pieces):
    left = spark.createDataFrame(
        [(i, k, BASE + dt.timedelta(days=d)) for i, (k, d) in enumerate(lefts)],
        "stay_id bigint, subject_id bigint, intime timestamp_ntz")
    right_rows = [(k, f"n{j}", BASE + dt.timedelta(days=d)) for j, (k, d) in enumerate(rights)]
    right = spark.createDataFrame(right_rows,
                                  "subject_id bigint, note_id string, charttime timestamp_ntz")
    got = sorted((r["stay_id"], r["note_id"]) for r in asof_join(
        left, right, "subject_id", "intime", "charttime", "stay_id", pieces=pieces).collect())
    want = []
    for i, (k, d) in enumerate(lefts):
        earlier = [(t, n) for (kk, n, t) in right_rows if kk == k and t < BASE + dt.timedelta(days=d)]
        if earlier:
            latest = max(t for t, _ in earlier)
            want += [(i, n) for t, n in earlier if t == latest]
    assert got == sorted(want)
