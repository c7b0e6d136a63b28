"""Connected components of a large graph by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.operators.ordered import lineage_cut


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node of its component for every node of ``edges`` (``a``, ``b``, both long).

    Each round ties all larger neighbours of a node to its smallest neighbour, then all smaller ones.  Edges
    never outnumber the input, components keep together, and it ends when every node hangs directly on
    the smallest of its component.  Only a count and a checksum of the edges reach the driver.  Loops and
    repeated edges don't matter.  Returns ``node`` and ``component``.
    """
    larger, smaller = F.greatest("a", "b"), F.least("a", "b")
    stars, mark = edges.where("a != b").select(larger.alias("a"), smaller.alias("b")).distinct(), None
    while True:
        both = stars.union(stars.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("low"))
        stars = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = stars.groupBy("a").agg(F.min("b").alias("low"))
        moved = stars.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = lineage_cut(moved.union(low).distinct())
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(stars.select("b", "b").distinct())
