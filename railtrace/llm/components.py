"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node that has an edge.

    Each step gives a node the smallest label among its neighbours and then the
    label of that label, which roughly halves the remaining distances. Steps are
    checkpointed, so a lost executor costs one step. Messages are combined
    before the shuffle; a node's own edges are the only rows that meet in a task.
    """
    both = (
        edges.select(F.col(left).alias("src"), F.col(right).alias("dst"))
        .unionByName(edges.select(F.col(right).alias("src"), F.col(left).alias("dst")))
        .where("src <> dst")
        .distinct()
        .checkpoint()
    )
    labels = both.groupBy(F.col("src").alias("node")).agg(F.least("node", F.min("dst")).alias("component")).checkpoint()
    while True:
        heard = both.join(labels, both.src == labels.node).groupBy("dst").agg(F.min("component").alias("heard"))
        nearer = labels.join(heard, labels.node == heard.dst).select(
            "node", F.col("component").alias("old"), F.least("component", "heard").alias("near")
        )
        jump = labels.select(F.col("node").alias("via"), F.col("component").alias("beyond"))
        moved = (
            nearer.join(jump, nearer.near == jump.via)
            .select("node", "old", F.least("near", "beyond").alias("component"))
            .checkpoint()
        )
        labels = moved.select("node", "component")
        if moved.where("component <> old").isEmpty():
            return labels
