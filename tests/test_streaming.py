"""Streaming jobs against their batch counterparts, including restarts."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortflow import jobs
from cohortflow.streaming import queries as sq
from folders import data_dir
from oracle import normalise, spark_rows


def same_rows(a, b):
    assert list(a.columns) == list(b.columns)
    got, want = normalise(spark_rows(a)), normalise(spark_rows(b))
    assert got == want, (sum(got.values()), sum(want.values()))


@pytest.mark.parametrize("stream_job,batch_job", [
    (jobs.notes_stream_dedup, jobs.distinct_discharge_notes),
    (jobs.vitals_stream_summary, jobs.vital_summary),
    (jobs.vitals_stream_last_observed, jobs.last_observed_vitals),
    (jobs.vital_alerts_stream, jobs.vital_alerts),
    (jobs.labelled_stays_stream, jobs.labelled_stays),
    (jobs.cohort_features_stream, jobs.feature_table),
])
def test_stream_equals_batch(spark, stream_job, batch_job):
    root = data_dir("odd")
    same_rows(stream_job(spark, root), batch_job(spark, root))


def split_table(src_root, dst_root, name, parts, order_by=None, reverse=False):
    """Write table ``name`` as a folder of ``parts`` files; returns the file
    paths in the order they should arrive."""
    table = pq.read_table(os.path.join(src_root, f"{name}.parquet"))
    if order_by:
        table = table.sort_by([(order_by, "descending" if reverse else "ascending")])
    folder = os.path.join(dst_root, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    staged = []
    for i in range(parts):
        chunk = table.slice(i * size, size)
        path = os.path.join(dst_root, f"_staged_{name}_{i}.parquet")
        pq.write_table(chunk, path)
        staged.append((path, os.path.join(folder, f"part-{i:03d}.parquet")))
    return staged


def arrive(staged):
    for tmp, final in staged:
        os.rename(tmp, final)


def copy_table(src_root, dst_root, name):
    pq.write_table(pq.read_table(os.path.join(src_root, f"{name}.parquet")),
                   os.path.join(dst_root, f"{name}.parquet"))


def test_vitals_summary_restart_counts_each_row_once(spark):
    src = data_dir("odd")
    root = tempfile.mkdtemp(prefix="stream-src-")
    work = tempfile.mkdtemp(prefix="stream-run-")
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    staged = split_table(src, root, "vitalsign", 4)
    arrive(staged[:2])
    sq.start_vitals_summary(spark, root, out, ck, max_files_per_trigger=1).awaitTermination()
    arrive(staged[2:])
    sq.start_vitals_summary(spark, root, out, ck, max_files_per_trigger=1).awaitTermination()
    # A restart with nothing new must not count anything twice.
    sq.start_vitals_summary(spark, root, out, ck).awaitTermination()
    same_rows(sq.read_vitals_summary(spark, out), jobs.vital_summary(spark, src))


def test_last_observed_with_rows_out_of_time_order(spark):
    src = data_dir("odd")
    root = tempfile.mkdtemp(prefix="stream-src-")
    work = tempfile.mkdtemp(prefix="stream-run-")
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    staged = split_table(src, root, "vitalsign", 3, order_by="charttime", reverse=True)
    arrive(staged[:1])
    sq.start_vitals_last_observed(spark, root, out, ck).awaitTermination()
    arrive(staged[1:])
    sq.start_vitals_last_observed(spark, root, out, ck, max_files_per_trigger=1).awaitTermination()
    same_rows(sq.read_vitals_last_observed(spark, out), jobs.last_observed_vitals(spark, src))


def test_labelled_stays_relabels_earlier_stays_after_restart(spark):
    src = data_dir("sf0.01")
    root = tempfile.mkdtemp(prefix="stream-src-")
    work = tempfile.mkdtemp(prefix="stream-run-")
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    copy_table(src, root, "admissions")
    staged = split_table(src, root, "icustays", 3, order_by="intime")
    arrive(staged[:1])
    sq.start_labelled_stays(spark, root, out, ck).awaitTermination()
    first = {r["stay_id"]: r["readmitted_next"] for r in sq.read_labelled_stays(spark, out).collect()}
    arrive(staged[1:])
    sq.start_labelled_stays(spark, root, out, ck, max_files_per_trigger=1).awaitTermination()
    final = sq.read_labelled_stays(spark, out)
    same_rows(final, jobs.labelled_stays(spark, src))
    changed = [s for s, v in first.items()
               if v != {r["stay_id"]: r["readmitted_next"] for r in final.collect()}[s]]
    assert changed, "later stays should relabel some earlier stays"


def test_feature_table_follows_late_stays_notes_and_scores(spark):
    src = data_dir("sf0.01")
    root = tempfile.mkdtemp(prefix="stream-src-")
    work = tempfile.mkdtemp(prefix="stream-run-")
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    moving = {"icustays": "intime", "discharge": "note_id", "oasis": "stay_id"}
    for name in sq.SOURCE_KEYS.keys() - moving.keys():
        copy_table(src, root, name)
    staged = {name: split_table(src, root, name, 4, order_by=order) for name, order in moving.items()}
    for parts in staged.values():
        arrive(parts[:3])
    sq.start_cohort_features(spark, root, out, ck).awaitTermination()
    gap = {r["stay_id"]: r["days_between_admissions"] for r in sq.read_cohort_features(spark, root, out).collect()}
    for late in (["oasis", "discharge"], ["icustays"]):
        for name in late:
            arrive(staged[name][3:])
        sq.start_cohort_features(spark, root, out, ck).awaitTermination()
    final = sq.read_cohort_features(spark, root, out)
    same_rows(final, jobs.feature_table(spark, src))
    now = {r["stay_id"]: r["days_between_admissions"] for r in final.collect()}
    assert any(gap[stay] != now[stay] for stay in gap), "later stays should change earlier rows"


def test_notes_dedup_across_batches_and_restart(spark):
    src = data_dir("odd")
    root = tempfile.mkdtemp(prefix="stream-src-")
    work = tempfile.mkdtemp(prefix="stream-run-")
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    staged = split_table(src, root, "discharge", 3)
    # The first file's notes come again in the last file.
    pq.write_table(pa.concat_tables([pq.read_table(staged[i][0]) for i in (2, 0)]), staged[2][0])
    arrive(staged[:2])
    sq.start_notes_dedup(spark, root, out, ck, max_files_per_trigger=1).awaitTermination()
    arrive(staged[2:])
    sq.start_notes_dedup(spark, root, out, ck).awaitTermination()
    same_rows(sq.read_notes_dedup(spark, out), jobs.distinct_discharge_notes(spark, src))


def test_changelog_replayed_epoch_keeps_latest_rows_once(spark):
    from pyspark.sql import types as T
    from cohortflow.streaming.sinks import KeyedChangelog
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.DoubleType())])
    sink = KeyedChangelog(os.path.join(tempfile.mkdtemp(prefix="changelog-"), "out"), ["k"], schema)
    sink.write_batch(spark.createDataFrame([(1, 1.0), (2, 2.0)], schema), 0)
    second = spark.createDataFrame([(2, 5.0), (3, 3.0)], schema)
    sink.write_batch(second, 1)
    sink.write_batch(second, 1)  # the same batch again, as after a restart
    got = sorted(tuple(r) for r in sink.read(spark).collect())
    assert got == [(1, 1.0), (2, 5.0), (3, 3.0)]


def test_changelog_reads_newest_snapshot_and_later_epochs(spark):
    from cohortflow.streaming.sinks import KeyedChangelog
    schema = spark.createDataFrame([], "k bigint, v string").schema
    path = os.path.join(tempfile.mkdtemp(prefix="changelog-"), "out")
    sink = KeyedChangelog(path, ["k"], schema, snapshot_every=2)
    for epoch, rows in enumerate([[(1, "a")], [(2, "b")], [(1, "c")], [(3, "d")], [(3, "e"), (4, "f")]]):
        sink.write_batch(spark.createDataFrame(rows, schema), epoch)
    sink.write_batch(spark.createDataFrame([(3, "e"), (4, "f")], schema), 4)  # replayed
    current = sink.read(spark)
    assert sorted(tuple(r) for r in current.collect()) == [(1, "c"), (2, "b"), (3, "e"), (4, "f")]
    read = {f for f in current.inputFiles()}
    assert any("/snapshots/3/" in f for f in read) and not any("/snapshots/1/" in f for f in read)


def test_changelog_read_within_keeps_latest_rows_of_matching_groups(spark):
    from cohortflow.streaming.sinks import KeyedChangelog
    schema = "stay_id bigint, subject_id bigint, v string"
    log = KeyedChangelog(os.path.join(tempfile.mkdtemp(prefix="stay-log-"), "log"), ["stay_id"],
                         spark.createDataFrame([], schema).schema)
    log.write_batch(spark.createDataFrame([(1, 10, "a"), (2, 10, "b"), (3, 20, "c")], schema), 0)
    log.write_batch(spark.createDataFrame([(2, 10, "b2"), (4, 30, "d")], schema), 1)
    touched = spark.createDataFrame([(10,), (10,)], "subject_id bigint")
    got = sorted(tuple(r) for r in log.read(spark, within=touched).collect())
    assert got == [(1, 10, "a"), (2, 10, "b2")]
    assert sorted(r[0] for r in log.read(spark).collect()) == [1, 2, 3, 4]


def test_alerts_are_corrected_by_late_readings_and_restarts(spark):
    """Newest readings arrive first; the stream stops twice on the way."""
    from cohortflow.plans.alerts import vital_alerts
    src, root = data_dir("odd"), tempfile.mkdtemp(prefix="alerts-")
    staged = split_table(src, root, "vitalsign", 6, order_by="charttime", reverse=True)
    out, ck = os.path.join(root, "out"), os.path.join(root, "ck")
    for part in (staged[:1], staged[1:3], staged[3:]):
        arrive(part)
        sq.start_vital_alerts(spark, root, out, ck, max_files_per_trigger=2).awaitTermination()
        so_far = spark.read.parquet(os.path.join(root, "vitalsign.parquet"))
        same_rows(sq.read_vital_alerts(spark, out), vital_alerts(so_far))
    assert sq.read_vital_alerts(spark, out).count() > 0


def test_alerts_of_a_hot_stay_span_pieces(spark):
    from cohortflow.plans.alerts import sustained_episodes, watched_readings, extremes, READING
    import datetime as dt
    start = dt.datetime(2130, 1, 1)
    beats = [120.0] * 9 + [90.0] + [110.0] * 3 + [50.0] * 5 + [None] + [50.0] * 2 + [130.0]
    rows = [(1, start + dt.timedelta(minutes=10 * i), b, None) for i, b in enumerate(beats)]
    df = spark.createDataFrame(rows, "stay_id bigint, charttime timestamp_ntz, heart_rate double, sbp double")
    moments = watched_readings(df).groupBy(*READING).agg(*extremes())
    expected = [("high", 0, 80), ("low", 130, 200)]
    for pieces in (1, 4, 20):
        got = sustained_episodes(moments, pieces=pieces).orderBy("start_time").collect()
        assert [(r["direction"], (r["start_time"] - start).seconds // 60, (r["end_time"] - start).seconds // 60)
                for r in got] == expected
