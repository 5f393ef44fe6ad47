"""Connected components of a large, sparse graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges (a, b)`` with the smallest node it can reach.

    Each round takes the smallest label among a node's neighbours and then
    follows that label to its own label, which halves the distance to the
    smallest node. Labels live in Spark tables, written to the shared folder
    between rounds. Returns ``node, component``; nodes without an edge do not
    occur.
    """
    both = stored(
        edges.select("a", "b").union(edges.select(F.col("b"), F.col("a"))).where("a <> b").distinct(), "graph-edges"
    )
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        nearest = (
            both.join(labels, both.b == labels.node)
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("nearest"))
        )
        lowered = labels.join(nearest, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "nearest").alias("lower")
        )
        followed = lowered.join(labels.select(F.col("node").alias("lower"), F.col("component").alias("next")), "lower")
        moved = stored(followed.select("node", "old", F.least("lower", "next").alias("component")), "labels")
        labels = moved.select("node", "component")
        if moved.where("component <> old").isEmpty():
            return labels
