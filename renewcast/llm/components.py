"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewcast.llm.storage import stored


def connected_components(edges: DataFrame, store: Callable[[DataFrame, str], DataFrame] = stored) -> DataFrame:
    """Label every node of ``edges`` (a, b) with the smallest node it can reach: (node, component).

    Alternates two steps until nothing changes: every node hangs its larger neighbours
    under its smallest neighbour, then its smaller ones. Each step keeps at most one
    edge per edge it read, so work does not grow with the square of a component, and the
    number of rounds grows with the logarithm of its diameter. ``store`` keeps the table of each round.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lower = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lower, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(lower).filter("a > b").distinct())
        edges = store(small, "components")
        state = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component")))
