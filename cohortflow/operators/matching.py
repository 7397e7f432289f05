"""One-to-one matching of cases with their nearest controls.

Pairs are made in order of distance, each row at most once. Two rows are certain to
be a pair once each is the nearest free partner of the other, which needs no view of
all pairs. Rows are therefore cut into slabs along one trait. A task pairs the rows of
its slab in order of distance, as long as neither could have a nearer partner beyond
the slab's edges; the traits' distance is at least that along one of them. Rows that
stay open meet again in the next round, in larger slabs along another trait.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.session import scratch_path

# Rows of a slab in the first round; partners that a row is compared with at a time.
SLAB_ROWS = 20_000
PARTNERS = 200
# Distances are equal if they agree to so many decimals.
DECIMALS = 7


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _candidates(few: dict, many: dict) -> Iterator[tuple]:
    """(place in ``few``, places in ``many``, distances, reach) for each row of the
    smaller class: its nearest partners, complete up to the distance ``reach``."""
    for i in range(len(few["id"])):
        distance = np.round(np.abs(many["traits"] - few["traits"][i]).sum(axis=1), DECIMALS)
        distance[many["owner"] == few["owner"][i]] = np.inf
        reach = np.inf
        if len(distance) > PARTNERS:
            reach = np.partition(distance, PARTNERS)[PARTNERS]
        near = np.flatnonzero((distance <= reach) & np.isfinite(distance))
        yield i, near, distance[near], reach


def pair_rows(cases: dict, controls: dict) -> list[tuple[int, int, float]]:
    """(case, control, distance) of all pairs of two classes that are certain.

    Each class holds arrays: id, owner, traits (a row each) and edge, how far each row
    is from the nearest one outside.
    """
    swap = len(controls["id"]) < len(cases["id"])
    few, many = (controls, cases) if swap else (cases, controls)
    a, b, distances, reach = [], [], [], np.full(len(few["id"]), np.inf)
    for i, near, distance, reached in _candidates(few, many):
        a.append(np.full(len(near), i))
        b.append(near)
        distances.append(distance)
        reach[i] = reached
    if not a:
        return []
    a, b, distances = map(np.concatenate, (a, b, distances))
    case, control = (b, a) if swap else (a, b)
    order = np.lexsort((controls["id"][control], cases["id"][case], distances))
    safe = distances < np.minimum(few["edge"][a], many["edge"][b]) - 10.0 ** -DECIMALS
    left = np.bincount(a, minlength=len(few["id"])).tolist()
    free_a, free_b = [True] * len(few["id"]), [True] * len(many["id"])
    open_a, open_b = free_a.copy(), free_b.copy()
    # Beyond this distance a row without certain partner could take any other.
    limit, pairs = np.inf, []
    for i, j, distance, certain in zip(*(x[order].tolist() for x in (a, b, distances, safe))):
        if distance > limit:
            break
        left[i] -= 1
        if free_a[i] and free_b[j]:
            if certain and open_a[i] and open_b[j]:
                free_a[i] = free_b[j] = False
                one, other = few["id"][i], many["id"][j]
                pairs.append((int(other if swap else one), int(one if swap else other), distance))
            else:
                open_a[i] = open_b[j] = False
                limit = min(limit, reach[i])
        if free_a[i] and not left[i]:
            limit = min(limit, reach[i])
    return pairs


def match_nearest(rows: DataFrame, id_col: str, owner: str, group: str, traits: Sequence[str],
                  is_case: str, slab_rows: int | None = None) -> DataFrame:
    """(case, control, distance): pairs made in order of distance, then of the case's
    and the control's id, each row in one pair at most.

    A case and a control can pair if ``group`` is equal and ``owner`` differs; the
    distance is the sum of the absolute differences in ``traits``. No two that could
    pair are both left over. ``id_col`` is a unique whole number; ``is_case`` is 1 or 0.
    Rows with a missing value in any of these columns take no part.
    """
    trait = [F.col(t).cast("double") for t in traits]
    open_rows = _stored(rows.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(owner).cast("bigint").alias("owner"),
        F.col(group).alias("group"), F.array(*trait).alias("traits"), (F.col(is_case) == 1).alias("case")
    ).dropna().where(F.forall("traits", lambda t: F.abs(t) < float("inf"))), "open")
    spark = rows.sparkSession
    size, done, round_number = slab_rows or SLAB_ROWS, [], 0

    def settle(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        sides = []
        for case in (True, False):
            part = table.filter(table["case"] if case else pc.invert(table["case"]))
            sides.append({
                "id": part["id"].to_numpy(), "owner": part["owner"].to_numpy(), "edge": part["edge"].to_numpy(),
                "traits": np.array(part["traits"].to_pylist(), float).reshape(-1, len(traits))})
        pairs = pair_rows(*sides)
        case, control, distance = zip(*pairs) if pairs else ((), (), ())
        return pa.table({"case_id": pa.array(case, pa.int64()), "control_id": pa.array(control, pa.int64()),
                         "distance": pa.array(distance, pa.float64())})

    while True:
        # Only groups with both classes can still pair.
        both = open_rows.groupBy("group").agg(F.min("case").alias("low"), F.max("case").alias("high"),
                                              F.count("*").alias("n"), F.count_distinct("owner").alias("owners"))
        open_rows = open_rows.join(both.where("low != high and owners > 1").select("group"), "group", "left_semi")
        n = open_rows.count()
        if not n:
            break
        along = F.col("traits")[round_number % len(traits)]
        slabs = _stored(open_rows.withColumn("at", along).repartitionByRange(-(-n // size), "group", "at", "id")
                        .withColumn("slab", F.spark_partition_id()), "slabs")
        # One row per slab and group.
        in_turn = Window.partitionBy("group").orderBy("slab")
        edges = slabs.groupBy("group", "slab").agg(F.min("at").alias("low"), F.max("at").alias("high")).select(
            "group", "slab", F.lag("high").over(in_turn).alias("before"), F.lead("low").over(in_turn).alias("after"))
        infinite = F.lit(float("inf"))
        edge = F.least(F.coalesce(F.col("at") - F.col("before"), infinite),
                       F.coalesce(F.col("after") - F.col("at"), infinite))
        pairs = _stored(slabs.join(edges, ["group", "slab"]).withColumn("edge", edge)
                        .groupBy("group", "slab").applyInArrow(settle, "case_id bigint, control_id bigint, distance double"),
                        "pairs")
        used = pairs.select(F.explode(F.array("case_id", "control_id")).alias("id"))
        rest = _stored(open_rows.join(used, "id", "left_anti"), "open")
        # What pairs no more, although all of its group was together, never will.
        whole = n <= size
        if whole and pairs.isEmpty():
            break
        done.append(pairs)
        open_rows, size, round_number = rest, 2 * size, round_number + 1
    result = spark.createDataFrame([], "case_id bigint, control_id bigint, distance double")
    for pairs in done:
        result = result.union(pairs)
    return result


def balance(rows: DataFrame, pairs: DataFrame, id_col: str, traits: Sequence[str], is_case: str) -> DataFrame:
    """Rows and mean of each trait per class, among all rows and among matched ones."""
    used = pairs.select(F.explode(F.array("case_id", "control_id")).alias(id_col))
    stages = rows.withColumn("stage", F.lit("before")).unionByName(
        rows.join(used, id_col, "left_semi").withColumn("stage", F.lit("after")))
    return stages.groupBy("stage", is_case).agg(
        F.count("*").alias("n"), *(F.avg(t).alias(f"mean_{t}") for t in traits)).orderBy(F.desc("stage"), is_case)
