"""The feature table survives CSV and Parquet round trips, free text included."""

import os
import tempfile

from cohortflow import jobs
from cohortflow.operators.episodes import for_subject
from cohortflow.operators.stats import rate_by_bins
from cohortflow.sources.features_io import read_features, write_features
from folders import data_dir
from oracle import normalise, spark_rows


def test_csv_round_trip_keeps_text(spark):
    # Made-up note text with a comma, quotes, a line break, a trailing space
    # and an empty string.
    odd_text = spark.createDataFrame(
        [(1, 'says "no", then\nleaves '), (2, ""), (3, None), (4, "  lead and trail  ")],
        "id bigint, text string")
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "t")
    write_features(odd_text, out, fmt="csv")
    back = read_features(spark, out, fmt="csv", schema=odd_text.schema)
    assert sorted(spark_rows(back), key=lambda r: r[0]) == sorted(spark_rows(odd_text), key=lambda r: r[0])


def test_feature_table_round_trips(spark):
    f = jobs.feature_table(spark, data_dir("sf0.01"))
    folder = tempfile.mkdtemp(prefix="features-")
    for fmt in ("csv", "parquet"):
        out = os.path.join(folder, fmt)
        write_features(f, out, fmt=fmt)
        back = read_features(spark, out, fmt=fmt, schema=f.schema)
        assert normalise(spark_rows(back)) == normalise(spark_rows(f))


def test_subject_filter_and_binned_rate(spark):
    f = jobs.feature_table(spark, data_dir("sf0.01"))
    subject = f.select("subject_id").first()[0]
    assert {r[0] for r in for_subject(f, subject).select("subject_id").collect()} == {subject}
    rates = rate_by_bins(f, "los", [1, 3, 5, 7, 10, 15]).collect()
    assert sum(r["n"] for r in rates) == f.where("los IS NOT NULL").count()
    assert all(r["bin_label"] for r in rates)
