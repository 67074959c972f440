"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimsmith.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node.

    ``links`` has two columns of ids; direction, order and repeats do not
    matter, and links with a missing end are ignored.  Returns ``node`` and
    ``component`` for every node with a link to another one.

    This is union-find on tables.  Every node points to a smaller one.  In
    each pass all nodes that a node points to are joined under the smallest of
    them, and each pointer skips ahead to where its target points.  It ends
    when all pointers lead to a component's smallest node.  No node's links
    are gathered in one place: a pass uses minima and joins only.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    pointers = written(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("target"))
        .where(a.isNotNull() & b.isNotNull()).where("node <> target").distinct(), "links")
    while True:
        lowest = written(pointers.groupBy("node").agg(F.min("target").alias("top")), "lowest")
        joined = (pointers.join(lowest, "node").where("target <> top")
                  .select(F.col("target").alias("node"), F.col("top").alias("target"), F.lit(True).alias("moved")))
        ahead = lowest.select(F.col("node").alias("top"), F.col("top").alias("next"))
        skipped = lowest.join(ahead, "top", "left").select(
            "node", F.coalesce("next", "top").alias("target"), F.col("next").isNotNull().alias("moved"))
        pointers = written(joined.union(skipped).groupBy("node", "target").agg(F.max("moved").alias("moved")),
                           "links")
        if pointers.where("moved").isEmpty():
            return pointers.select("node", F.col("target").alias("component"))
