"""Proportional hazards (Cox regression) over a distributed table.

A stay's hazard depends on its features by a common factor, whatever the day. The
factor of each feature maximises the partial likelihood: on every day with events,
the chance that they fell on those who had them, among all who were still at risk.
Sums over everyone at risk follow from sums per day, so each Newton step is one
aggregation by day, however many rows share a day.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.session import checkpoint_root

MAX_STEPS = 60
# A step this small, in standard deviations of the features, ends the search.
PRECISION = 1e-9
# Least information along every direction, as a share of the most that any had so far.
LEAST_INFORMATION = 1e-10

RESULT = "feature string, n_stays bigint, n_events bigint, coefficient double, std_error double, hazard_ratio double"


class _Likelihood:
    """Partial log-likelihood of standardised features, with Breslow's rule for ties.

    ``rows`` has day, event (boolean) and the columns z0, z1, ... Each evaluation
    brings one row per distinct day to the driver: calendar days of follow-up, which
    do not grow with the number of rows.
    """

    def __init__(self, rows: DataFrame, size: int):
        self.rows, self.size = rows, size
        self.pairs = [(i, j) for i in range(size) for j in range(i, size)]
        events = rows.where("event").groupBy("day").agg(
            F.count("*").alias("n"), *(F.sum(f"z{i}").alias(f"z{i}") for i in range(size))).toPandas()
        self.event_days = events["day"].to_numpy(np.int64)
        self.n_events = events["n"].to_numpy(float)
        self.event_sum = events.drop(columns=["day", "n"]).to_numpy(float).sum(axis=0)

    def at(self, factors: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """(value, gradient, information) at ``factors``."""
        z = [F.col(f"z{i}") for i in range(self.size)]
        weight = F.exp(sum((F.lit(float(b)) * c for b, c in zip(factors, z)), F.lit(0.0)))
        sums = (self.rows.select("day", *z, weight.alias("w")).groupBy("day").agg(
            F.sum("w").alias("w"), *(F.sum(F.col("w") * c).alias(f"w{i}") for i, c in enumerate(z)),
            *(F.sum(F.col("w") * z[i] * z[j]).alias(f"w{i}_{j}") for i, j in self.pairs)).toPandas()
            .sort_values("day", ascending=False))
        # At risk on a day: all who leave on it or later.
        at_risk = np.cumsum(sums.drop(columns="day").to_numpy(float), axis=0)
        place = np.searchsorted(-sums["day"].to_numpy(np.int64), -self.event_days)
        at_risk = at_risk[place]
        total, mean = at_risk[:, 0], at_risk[:, 1:self.size + 1] / at_risk[:, :1]
        square = np.empty((len(place), self.size, self.size))
        for k, (i, j) in enumerate(self.pairs):
            square[:, i, j] = square[:, j, i] = at_risk[:, self.size + 1 + k] / total
        spread = square - mean[:, :, None] * mean[:, None, :]
        return (float(factors @ self.event_sum - self.n_events @ np.log(total)),
                self.event_sum - self.n_events @ mean, np.tensordot(self.n_events, spread, 1))


def _maximum(likelihood: _Likelihood) -> tuple[np.ndarray, np.ndarray] | None:
    """(factors, their covariance) at the only finite maximum, if there is one."""
    factors = np.zeros(likelihood.size)
    value, gradient, information = likelihood.at(factors)
    most = 0.0
    for _ in range(MAX_STEPS):
        if not np.isfinite(information).all():
            return None
        known = np.linalg.eigvalsh(information)
        most = max(most, known[-1])
        if known[0] <= LEAST_INFORMATION * most:
            # Some direction is unknown, or the likelihood keeps rising along it.
            return None
        step = np.linalg.solve(information, gradient)
        if np.abs(step).max() < PRECISION:
            return factors + step, np.linalg.inv(information)
        while True:
            found = likelihood.at(factors + step)
            # Rounding may lower the value next to the maximum.
            if found[0] >= value - 1e-10 * abs(value):
                break
            step = step / 2
            if np.abs(step).max() < PRECISION:
                return None
        factors = factors + step
        value, gradient, information = found
    return None


def proportional_hazards(rows: DataFrame, features: Sequence[str], day: str, event: str) -> DataFrame:
    """Adjusted hazard ratio of each of ``features``.

    ``day`` is when a row leaves, ``event`` (boolean) whether by the event or
    unobserved. Rows in which any of these is NULL or NaN are left out. Returns one
    row per feature: feature, n_stays and n_events used, coefficient, std_error and
    hazard_ratio, all three NULL if the likelihood has no unique finite maximum, as
    with a constant feature, one that follows from others, or no event.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    size = len(features)
    used = rows.select(F.col(day).cast("bigint").alias("day"), F.col(event).alias("event"), *(
        F.nanvl(F.col(c).cast("double"), F.lit(None)).alias(f"x{i}") for i, c in enumerate(features))).dropna().checkpoint()
    facts = used.agg(F.count("*").alias("n"), F.count_if("event").alias("events"), *(
        f(f"x{i}").alias(f"{name}{i}") for i in range(size)
        for name, f in (("mean", F.avg), ("sd", F.stddev_pop), ("low", F.min), ("high", F.max)))).first()
    varied = facts["n"] > 0 and all(
        facts[f"low{i}"] < facts[f"high{i}"] and 0 < facts[f"sd{i}"] < float("inf") for i in range(size))
    found = None
    if facts["events"] and varied:
        scaled = used.select("day", "event", *(
            ((F.col(f"x{i}") - facts[f"mean{i}"]) / facts[f"sd{i}"]).alias(f"z{i}") for i in range(size)))
        found = _maximum(_Likelihood(scaled, size))
    result = []
    for i, feature in enumerate(features):
        values = (None, None, None)
        if found:
            coefficient = float(found[0][i] / facts[f"sd{i}"])
            values = (coefficient, float(np.sqrt(found[1][i, i]) / facts[f"sd{i}"]), float(np.exp(coefficient)))
        result.append((feature, facts["n"], facts["events"], *values))
    return spark.createDataFrame(result, RESULT)
