"""Connected components of a graph of links, by alternating large and small stars.

Every round is two joins against per-node minimums. Those are written to the shared
checkpoint folder first, so both sides of a join come straight from a shuffle and
adaptive execution can split a node with very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.session import checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of ``links`` (a, b) with a link; component is the smallest node reachable."""
    edges = checkpoint(_downward(links.select(F.col("a").alias("u"), F.col("b").alias("v"))))
    seen = None
    while (state := _digest(edges)) != seen:
        seen = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = checkpoint(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low")))
        large = checkpoint(_downward(both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
                                     .unionByName(lowest.select("u", F.col("low").alias("v")))))
        lowest = checkpoint(large.groupBy("u").agg(F.min("v").alias("low")))
        small = large.join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = checkpoint(_downward(small.unionByName(lowest.select("u", F.col("low").alias("v")))))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )


def _downward(edges: DataFrame) -> DataFrame:
    """Distinct links from the larger node to the smaller, without loops."""
    return edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.hash("u", "v").cast("long"))).first())
