"""Connected components of a graph whose edges are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.shared import written


def _lowest_neighbour(edges: DataFrame) -> DataFrame:
    """Each edge (node, other) with the lowest node among ``node`` and all its others."""
    low = edges.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("low"))
    return edges.join(low, "node")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b), where component is
    the lowest node that can be reached.

    Alternates two rewirings that keep components whole: every node's larger
    neighbours are tied to its lowest neighbour, then its smaller ones are.
    Stops when the edges form stars. Each round writes its edges, so lineage
    stays short, and minima are combined before rows are shuffled. The number
    of rounds grows with the logarithm of the longest path.
    """
    links = (edges.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("node"))
             .where("low < node").distinct())
    links = written(links, "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("low", "node").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select("node", F.col("low").alias("component")).union(
                links.select("low", "low").distinct())
        before = state
        both = links.select("node", F.col("low").alias("other")).union(
            links.select(F.col("low").alias("node"), F.col("node").alias("other")))
        large = (_lowest_neighbour(both).where("other > node")
                 .select("low", F.col("other").alias("node")).where("low < node").distinct())
        down = large.select("node", F.col("low").alias("other"))
        low = _lowest_neighbour(down)
        small = (low.select("low", F.col("other").alias("node"))
                 .union(low.select("low", "node")).where("low < node").distinct())
        links = written(small, "links")
