"""Run a SQL statement in DuckDB over the Parquet tables and compare results
with a Spark DataFrame, ignoring row order."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = (
    "patients", "admissions", "icustays", "transfers", "discharge", "vitalsign",
    "first_day_lab", "first_day_weight", "first_day_height", "charlson", "oasis",
    "score_events",
)


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) if abs(v) < 1e12 else v
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), 6)
    return v


def normalise(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same(df, root: str, sql: str):
    cols, expected = duckdb_rows(root, sql)
    assert list(df.columns) == cols, (list(df.columns), cols)
    got = normalise(spark_rows(df))
    want = normalise(expected)
    if got != want:
        missing = list((want - got).elements())[:3]
        extra = list((got - want).elements())[:3]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(want.values())} expected; "
            f"missing {missing}; extra {extra}")
