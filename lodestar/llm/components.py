"""Connected components of a graph whose nodes may have very many neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.session import stored


def _with_least(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Each edge (a, b) with ``least``, the smallest node among a and a's neighbours."""
    if both_ways:
        edges = edges.union(edges.select("b", "a"))
    # Stored, so that the join is free to split a node with very many edges.
    least = stored(edges.groupBy("a").agg(F.least(F.min("a"), F.min("b")).alias("least")), "least-neighbours")
    return edges.join(least, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b) but a component's smallest, its name.

    Rounds hang each node's larger neighbours, then its smaller ones, on the
    smallest node it knows, until only stars are left.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "edges")
    state = None
    while True:
        larger = _with_least(edges, both_ways=True).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = stored(larger.where("a <> b").distinct(), "edges")
        smaller = _with_least(larger, both_ways=False)
        smaller = smaller.select(F.col("b").alias("a"), F.col("least").alias("b")).union(smaller.select("a", "least"))
        edges = stored(smaller.where("a <> b").distinct(), "edges")
        before, state = state, edges.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
