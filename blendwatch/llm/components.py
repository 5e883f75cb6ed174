"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blendwatch.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has columns ``a`` and ``b`` of one orderable type. Returns ``node`` and
    ``component`` for every node of a link between two nodes; nulls and links of a
    node with itself are left out. Each round points all neighbours of a node at the
    smallest of them, first the larger neighbours and then the smaller ones, until
    every link leads to the root of its component. No node's links are ever gathered;
    only counts reach the driver.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.where("b > a").join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a")
        moved = smaller.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(moved.union(lowest.select("a", F.col("low").alias("b"))).distinct())
        # Links only ever move to smaller nodes; when none has, all of them are stars.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("component"))
            ).distinct()
        state = now
