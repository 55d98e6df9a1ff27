"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.sources.storage import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); a component is its smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to its smallest neighbour. The number of
    rounds grows with the logarithm of the longest chain. Minima are combined
    before the shuffle and the joins can be split, so a hub with many links
    does not land in one task. Each round is written to shared storage.
    """
    stars = staged(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while (now := _checksum(stars)) != state:
        state = now
        stars = staged(_to_smallest(_to_smallest(stars, larger=True), larger=False))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(stars.select("b", "b").distinct())


def _checksum(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or its smaller) neighbours to the smallest of them and itself; edges have a > b."""
    around = edges.union(edges.select("b", "a")) if larger else edges
    smallest = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    linked = around.join(smallest, "a")
    if larger:
        moved = linked.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = linked.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(smallest)
    return moved.where("a != b").distinct()
