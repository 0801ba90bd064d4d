"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.llm.repeats import stored


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every end of ``links`` (columns a, b): the least node
    reachable.  Labels spread to neighbours and jump to their label's label, until
    nothing changes."""
    ends = links.select("a", "b").where("a <> b")
    ends = stored(ends.unionAll(ends.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "link_ends")
    labels = stored(ends.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("component")), "labels")
    while True:
        near = ends.join(labels, ends.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
        spread = labels.join(near, labels.node == near.a).select("node", F.col("component").alias("old"), F.least("component", "near").alias("new"))
        target = labels.select(F.col("node").alias("new"), F.col("component").alias("beyond"))
        labels = stored(spread.join(target, "new").select("node", "old", F.least("new", "beyond").alias("component")), "labels")
        if labels.where("old <> component").isEmpty():
            return labels.select("node", "component")
        labels = labels.drop("old")
