"""Connected components of an undirected graph of numbered nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.llm.store import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) for links ``a``, ``b`` (longs).

    Each round gives every node the smallest label among its neighbours and then
    that label's own label, so the rounds grow with the logarithm of the longest
    path. Labels only fall; the rounds end when none changes. Nodes that have no
    link aren't returned.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node"))
                    .agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        near = (both.join(labels.select(F.col("node").alias("b"), "component"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        stepped = labels.join(near, "node").select(
            "node", "component", F.least("component", "near").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("jump"))
        moved = stored(stepped.join(jump, "next").select(
            "node", F.least("next", "jump").alias("component"),
            (F.least("next", "jump") < F.col("component")).alias("moved")), "labels")
        labels = moved.drop("moved")
        if moved.filter("moved").isEmpty():
            return labels
