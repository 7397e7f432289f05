"""Jobs without a SQL statement, checked against brute force on the tables."""

import math

import numpy as np
import pytest

from cohortflow import jobs
from cohortflow.plans.cohort import FEATURE_COLUMNS
from folders import data_dir

ROOT = "sf0.01"


@pytest.fixture(scope="module")
def features(spark):
    return jobs.feature_table(spark, data_dir(ROOT)).toPandas()


def test_distinct_subjects_approx_within_five_percent(spark, features):
    est = jobs.distinct_subjects_approx(spark, data_dir(ROOT)).collect()[0][0]
    exact = features["subject_id"].nunique()
    assert abs(est - exact) <= 0.05 * exact


def test_numeric_profile_approx_ranks_within_one_percent(spark, features):
    prof = {r["column"]: r for r in jobs.numeric_profile_approx(spark, data_dir(ROOT)).collect()}
    exact = {r["column"]: r for r in jobs.numeric_profile(spark, data_dir(ROOT)).collect()}
    assert set(prof) == set(exact)
    for col, row in prof.items():
        values = np.sort(features[col].dropna().astype(float).to_numpy())
        n = len(values)
        assert row["count"] == exact[col]["count"] == n
        for name in ("mean", "std", "min", "max"):
            a, b = row[name], exact[col][name]
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            if n == 0:
                assert row[name] is None
                continue
            target = p * (n - 1)
            ranks = np.nonzero(values == row[name])[0]
            assert len(ranks), (col, name)
            assert min(abs(ranks - target)) <= 0.01 * n + 1, (col, name)
            assert math.isclose(exact[col][name], float(np.quantile(values, p)), rel_tol=1e-9,
                                abs_tol=1e-9)


def test_resample_exact_draws(spark, features):
    t = features[features["readmitted_next"] == 1][["stay_id", "note_id"]]
    n0 = int((features["readmitted_next"] == 0).sum())
    draws = jobs.resample_exact(spark, data_dir(ROOT)).toPandas()
    assert len(draws) == n0
    assert sorted(draws["draw_index"]) == list(range(n0))
    assert set(map(tuple, draws[["stay_id", "note_id"]].to_numpy())) <= set(map(tuple, t.to_numpy()))
    assert (draws["readmitted_next"] == 1).all()
    again = jobs.resample_exact(spark, data_dir(ROOT)).toPandas()
    assert draws.sort_values("draw_index").reset_index(drop=True).equals(
        again.sort_values("draw_index").reset_index(drop=True))
    # Draws spread over many of the available rows.
    assert draws[["stay_id", "note_id"]].drop_duplicates().shape[0] > 0.3 * min(len(t), n0)


def test_balanced_classes_keep_columns_and_sizes(spark, features):
    balanced = jobs.balanced_classes(spark, data_dir(ROOT))
    assert tuple(balanced.columns) == FEATURE_COLUMNS
    counts = {r[0]: r[1] for r in balanced.groupBy("readmitted_next").count().collect()}
    n0 = int((features["readmitted_next"] == 0).sum())
    assert counts == {0: n0, 1: n0}


def test_distribution_report_matches_brute_force(spark, features):
    rep = jobs.distribution_report(spark, data_dir(ROOT)).toPandas()
    age = features["age"].dropna().astype(float).to_numpy()
    hist = rep[(rep.kind == "histogram") & (rep.feature == "age")].sort_values("position")
    want, edges = np.histogram(age, bins=73)
    assert hist["n"].tolist() == want.tolist()
    assert np.allclose(hist["lo"].to_numpy(), edges[:-1])
    los = features["los"].dropna().astype(float).to_numpy()
    hist = rep[(rep.kind == "histogram") & (rep.feature == "los") & rep.readmitted_next.isna()]
    assert hist.sort_values("position")["n"].tolist() == np.histogram(los, bins="auto")[0].tolist()
    counts = rep[(rep.kind == "count") & (rep.feature == "gender") & rep.readmitted_next.isna()]
    assert dict(zip(counts.value, counts.n)) == features["gender"].value_counts().to_dict()
    dens = rep[(rep.kind == "density") & (rep.feature == "age") & rep.readmitted_next.isna()]
    h = age.std(ddof=1) * len(age) ** (-1 / 5)
    grid = dens.sort_values("position")["lo"].to_numpy()
    kde = np.exp(-0.5 * ((grid[:, None] - age[None, :]) / h) ** 2).sum(1) / (len(age) * h * math.sqrt(2 * math.pi))
    scaled = kde * len(age) * (age.max() - age.min()) / 73
    assert np.allclose(dens.sort_values("position")["density"].to_numpy(), scaled, rtol=1e-9)


def test_balanced_distribution_report_has_equal_classes(spark, features):
    rep = jobs.balanced_distribution_report(spark, data_dir(ROOT)).toPandas()
    n0 = int((features["readmitted_next"] == 0).sum())
    for feature in ("age", "los"):
        hist = rep[(rep.kind == "histogram") & (rep.feature == feature)]
        per_class = hist.groupby("readmitted_next")["n"].sum().to_dict()
        assert per_class == {0: n0, 1: n0}
    counts = rep[(rep.kind == "count") & (rep.feature == "gender")]
    assert counts.groupby("readmitted_next")["n"].sum().to_dict() == {0: n0, 1: n0}
