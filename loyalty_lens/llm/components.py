"""Connected components of a large link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _lowest_neighbour(links: DataFrame) -> DataFrame:
    """Each node's lowest neighbour or itself; combined before the shuffle, so a hub is one row a task."""
    return links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (u, v) to the lowest node it can reach: columns node, component.

    Each turn hangs all larger neighbours of a node under its lowest one,
    then all lower ones; trees flatten in about log(n) turns. The link table
    is checkpointed after each turn, so a lost executor costs one turn. Links
    from a node to itself and repeated links are allowed; no links give an
    empty result.
    """
    edges = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    if edges.isEmpty():
        return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(_lowest_neighbour(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.union(edges.where("u = v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(lowest)
        edges = small.where("u >= v").distinct().checkpoint()
        # The same links in two turns running mean that every tree is a star.
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
        before = state
