"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginwatch.sources.store import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """For each node of ``edges`` (a, b), the smallest node it is connected to: id, component.

    Every pass hooks each node, then each neighbour, to the smallest node around it, so a
    chain of n nodes takes about log n passes.  Only minima per node are gathered, never
    a node's neighbours.  Loops and repeated edges are harmless.
    """
    links = materialize(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node <> root").distinct(), "links")
    while True:
        if links.join(links.select(F.col("root").alias("node")).distinct(), "node", "left_semi").isEmpty() and links.groupBy("node").count().where("count > 1").isEmpty():
            break
        both = links.union(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        near = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        hooked = both.where("root > node").join(near, "node").select(F.col("root").alias("node"), F.col("low").alias("root")).where("node <> root").distinct()
        hooked = materialize(hooked, "links")
        near = hooked.groupBy("node").agg(F.min("root").alias("low"))
        joined = hooked.join(near, "node")
        raised = joined.where("root <> low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        links = materialize(raised.union(near.select("node", F.col("low").alias("root"))).distinct(), "links")
    roots = links.select("root").distinct()
    return links.select(F.col("node").alias("id"), F.col("root").alias("component")).union(roots.select(F.col("root").alias("id"), F.col("root").alias("component")))
