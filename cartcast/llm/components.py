"""Connected components of a link table by repeated contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.llm.tables import stored


def _priority(node: str) -> Column:
    return F.struct(F.xxhash64(node), F.col(node))


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b: bigint); connected nodes share one root.

    Every node is merged into its neighbour with the smallest hash, and links between merged
    nodes are dropped, until none is left.  Hashed order shortens any chain by a constant
    share a round.  No node's links are gathered: the smallest neighbour is a plain aggregate
    and the joins are on stored tables, whose hot keys Spark can split.
    """
    left = stored(links.where("a != b").distinct(), "components-links")
    steps = []
    while not left.isEmpty():
        ends = left.select(F.col("a").alias("node"), F.col("b").alias("other")).union(left.select("b", "a"))
        into = ends.groupBy("node").agg(F.min(_priority("other")).alias("best"))
        nearer = F.when(F.col("best") < _priority("node"), F.col("best")["other"]).otherwise(F.col("node"))
        into = stored(into.select("node", nearer.alias("root")), "components-step")
        steps.append(into)
        for end in ("a", "b"):
            left = left.join(into.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("root", end)
        left = stored(left.select("a", "b").where("a != b").distinct(), "components-links")
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root")).limit(0)
    labels = steps[0]
    for step in steps[1:]:
        after = step.select(F.col("node").alias("root"), F.col("root").alias("next"))
        labels = labels.join(after, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    return labels
