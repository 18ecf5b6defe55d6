"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cargolens.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Smallest node reachable from every linked node.

    ``links`` has long columns ``a`` and ``b``, in either direction.  Returns ``node`` and
    ``component``.  In each pass a node takes the smallest label among its neighbours, then the
    label of that label, so long chains shorten by jumps.  It ends when no label changes.
    """
    both = scratch.save(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    labels = scratch.save(both.groupBy(F.col("a").alias("node"))
                          .agg(F.least(F.min("b"), F.col("a")).alias("component")))
    while True:
        near = (both.join(labels, both.b == labels.node)
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        closer = labels.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("near"))
        closer = scratch.save(closer)
        jump = closer.select(F.col("node").alias("near"), F.col("near").alias("far"))
        new = scratch.save(closer.join(jump, "near").select(
            "node", "old", F.least("near", "far").alias("component")))
        if new.where("old <> component").isEmpty():
            return new.select("node", "component")
        labels = new.select("node", "component")
