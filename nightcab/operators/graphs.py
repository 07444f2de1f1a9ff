"""Groups of connected items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightcab.session import work_dir


def components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """node and component, the smallest node that each can reach.

    ``nodes`` has node, and ``edges`` has two columns of nodes, each edge in one
    direction or both.  Every round, a node takes over the smallest label among its
    neighbours, and then the label of that label, so that labels travel twice as
    far each time.  The labels of a round are stored, which cuts the lineage.
    """
    one, two = edges.columns[:2]
    both = edges.select(F.col(one).alias("node"), F.col(two).alias("near"))
    both = both.union(both.select("near", "node")).distinct()
    spark, labels = nodes.sparkSession, nodes.select("node", F.col("node").alias("component"), F.lit(True).alias("changed"))
    while True:
        seen = both.join(labels.select(F.col("node").alias("near"), "component"), "near").groupBy("node").agg(F.min("component").alias("least"))
        least = labels.join(seen, "node", "left").select("node", F.col("component").alias("old"), F.least("component", "least").alias("component"))
        onwards = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        moved = least.join(onwards, "component").select("node", F.least("component", "further").alias("component"), "old")
        path = work_dir(spark, "components")
        moved.select("node", "component", (F.col("component") != F.col("old")).alias("changed")).write.mode("errorifexists").parquet(path)
        labels = spark.read.schema(labels.schema).parquet(path)
        if labels.where("changed").isEmpty():
            return labels.drop("changed")
