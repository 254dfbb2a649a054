"""Connected components of a table of links, without ever collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.session import materialize


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node with a link.

    Every round takes the smallest label among a node's neighbours, then the label of that
    label, so labels travel ever longer ways.  Each round is written as a table, which
    cuts the lineage and survives lost executors.
    """
    spark = links.sparkSession
    ends = links.select(F.col(a).alias("node"), F.col(b).alias("other")).where("node <> other")
    both = materialize(spark, ends.union(ends.select("other", "node")).distinct(), "links")
    labels = materialize(spark, both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("component")), "labels")
    while True:
        near = (both.join(labels.select(F.col("node").alias("other"), "component"), "other")
                .groupBy("node").agg(F.min("component").alias("near"))
                .join(labels, "node").select("node", F.least("near", "component").alias("next"), "component"))
        far = near.select(F.col("node").alias("next"), F.col("next").alias("beyond"))
        jumped = materialize(spark, near.join(far, "next").select("node", F.least("next", "beyond").alias("component"), (F.least("next", "beyond") < F.col("component")).alias("moved")), "labels")
        labels = jumped.select("node", "component")
        if jumped.where("moved").isEmpty():
            return labels
