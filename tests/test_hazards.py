"""Hazard ratios against a direct solution that looks at every row at risk."""

import numpy as np
import pytest

from cohortflow.operators.hazards import proportional_hazards


def direct(x, day, event):
    """Coefficients and standard errors by Newton's method over all pairs of rows."""
    factors = np.zeros(x.shape[1])
    for _ in range(30):
        weight = np.exp(x @ factors)
        gradient, information = np.zeros(len(factors)), np.zeros((len(factors),) * 2)
        for i in np.flatnonzero(event):
            share = np.where(day >= day[i], weight, 0)
            share /= share.sum()
            mean = share @ x
            gradient += x[i] - mean
            information += (x - mean).T @ ((x - mean) * share[:, None])
        factors = factors + np.linalg.solve(information, gradient)
    return factors, np.sqrt(np.diag(np.linalg.inv(information)))


def table(spark, x, day, event):
    names = [f"f{i}" for i in range(x.shape[1])]
    rows = [(int(d), bool(e), *map(float, values)) for d, e, values in zip(day, event, x)]
    return names, spark.createDataFrame(rows, "day int, event boolean, " + ", ".join(f"{n} double" for n in names))


def example(n=150):
    rng = np.random.default_rng(5)
    x = np.column_stack([rng.normal(60, 15, n), rng.integers(0, 2, n), rng.exponential(3, n)])
    # Few distinct days, so that many rows tie.
    day = np.floor(rng.exponential(np.exp(2.5 - 0.02 * (x[:, 0] - 60) - 0.7 * x[:, 1])))
    return x, day, rng.random(n) < 0.6


def test_ratios_equal_the_direct_solution(spark):
    x, day, event = example()
    names, rows = table(spark, x, day, event)
    odd = spark.createDataFrame([(3, True, None, 1.0, 2.0), (3, True, float("nan"), 1.0, 2.0), (None, False, 1.0, 1.0, 1.0)], rows.schema)
    got = {r["feature"]: r for r in proportional_hazards(rows.union(odd), names, "day", "event").collect()}
    factors, errors = direct(x, day, event)
    for name, factor, error in zip(names, factors, errors):
        assert tuple(got[name])[1:] == pytest.approx((len(x), event.sum(), factor, error, np.exp(factor)), rel=1e-7)


def test_no_unique_finite_maximum(spark):
    x, day, event = example(60)
    follows = np.column_stack([x, x[:, 0] - 2 * x[:, 2]])
    constant = np.column_stack([x, np.full(len(x), 0.1)])
    # Everyone with the feature leaves by the event before anyone else does.
    first = np.arange(60) < 20
    cases = [(follows, day, event), (constant, day, event), (x, day, np.zeros(60)),
             (first[:, None], np.where(first, 1 + np.arange(60), 100), first), (x[:0], day[:0], event[:0])]
    for values, days, events in cases:
        names, rows = table(spark, values, days, events)
        got = proportional_hazards(rows, names, "day", "event").collect()
        assert [tuple(r) for r in got] == [(n, len(values), int(events.sum()), None, None, None) for n in names]
