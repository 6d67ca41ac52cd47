"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arledger.llm.scratch import stored


def _to_least(edges: DataFrame, upward: bool) -> DataFrame:
    """Link the neighbours of each node to the least of them: those above it, or those below and itself."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if upward else edges
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    linked = both.join(least, "a")
    if upward:
        return linked.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    others = linked.filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return others.unionByName(least.select("a", F.col("m").alias("b")))


def components(edges: DataFrame) -> DataFrame:
    """node and root, the least node it is connected to, for every node of ``edges`` (a, b) but the roots.

    Rounds of linking neighbours to their least one turn every component into a star. Each round
    is a partial aggregate and a join, so a node with very many neighbours is no bottleneck.
    """
    ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    now, before = stored(ordered, "links"), None
    while True:
        mark = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = mark
        raised = _to_least(now, upward=True).filter("a != b").distinct()
        now = stored(_to_least(raised, upward=False).filter("a != b").distinct(), "links")
