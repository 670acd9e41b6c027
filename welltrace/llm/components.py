"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The lowest number reachable from each node, as (node, root), given links (a, b) between numbers.

    Each round points the larger neighbours of a node, then its smaller ones,
    to its smallest; rounds grow with the logarithm of the longest chain. Nodes
    without links to other nodes aren't returned.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        edges = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        joined = edges.join(lowest, "a")
        edges = stored(joined.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state
