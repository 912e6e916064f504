"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchframe.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node of ``links`` (a, b): node and component, its smallest node.

    Each round takes over the smallest label of all neighbours and then that label's
    own label, so the distance covered doubles. Rounds are stored, not collected.
    """
    both = stored(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
                    .select("node", F.least("node", "b").alias("component"), F.lit(True).alias("moved")), "labels")
    while not labels.filter("moved").isEmpty():
        near = (both.join(labels.select(F.col("node").alias("b"), "component"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        closer = labels.join(near, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("step"))
        ahead = labels.select(F.col("node").alias("step"), F.col("component").alias("ahead"))
        labels = stored(closer.join(ahead, "step").select(
            "node", F.least("step", "ahead").alias("component"),
            (F.least("step", "ahead") != F.col("before")).alias("moved")), "labels")
    return labels.select("node", "component")
