"""Groups of linked items, and candidate links that stay few in large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightcab.llm import tables


def components(links: DataFrame) -> DataFrame:
    """The smallest item that each linked item can reach: node, component.

    ``links`` has pairs of integers in its first two columns.  Every round
    connects each item's neighbours to its smallest one instead, until all items
    of a group hang on its smallest; long chains shrink by half or more a round.
    """
    one, two = links.columns[:2]
    edges = links.select(F.least(one, two).alias("low"), F.greatest(one, two).alias("high")).filter("low < high").distinct()
    before = None
    while True:
        edges = tables.stored(edges, "links")
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("low", "high") % 1_000_000_007)).first())
        if state == before or not state[0]:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        before = state
        both = edges.select(F.col("low").alias("at"), F.col("high").alias("next")).union(edges.select("high", "low"))
        least = both.groupBy("at").agg(F.least(F.min("next"), F.col("at")).alias("least"))
        upper = both.join(least, "at").filter("next > at").select(F.col("least").alias("low"), F.col("next").alias("high")).distinct()
        least = upper.groupBy("high").agg(F.min("low").alias("least"))
        lower = upper.join(least, "high")
        edges = lower.select(F.col("least").alias("low"), "high").union(lower.select("least", "low")).filter("low < high").distinct()


def crowded(buckets: DataFrame) -> DataFrame:
    """The rows of ``buckets`` whose bucket holds another item too."""
    return buckets.withColumn("n", F.count("*").over(Window.partitionBy("bucket"))).filter("n > 1").drop("n")


def leader_links(buckets: DataFrame, salt: int) -> DataFrame:
    """For items that share buckets, one candidate link each: node, leader, and n, the buckets that they share.

    Every bucket has one leader, and an item is linked to the leader that it
    meets in most of its buckets, so there are never more links than items.
    ``buckets`` has bucket, node and group; leaders of a node's own group don't count.
    """
    order = F.xxhash64("group", F.lit(salt))
    leaders = buckets.groupBy("bucket").agg(F.min(F.struct(order.alias("order"), "group", "node")).alias("first"), F.count("*").alias("n"))
    leaders = leaders.filter("n > 1").select("bucket", F.col("first.node").alias("leader"), F.col("first.group").alias("leader_group"))
    met = buckets.join(leaders, "bucket").filter(F.col("group") != F.col("leader_group")).groupBy("node", "leader").agg(F.count("*").alias("n"))
    return met.groupBy("node").agg(F.max(F.struct("n", "leader")).alias("best")).select("node", "best.leader", "best.n")
