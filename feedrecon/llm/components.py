"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrecon.llm.shared import stored


def _towards_least(links: DataFrame, least_of: DataFrame) -> DataFrame:
    return links.join(least_of, "a").select("a", "b", "least")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``; a component is named by its least node.

    Each round hangs the larger neighbours of every node, then the smaller ones, onto the least
    node among them. Paths shrink by a factor each round until only stars are left. A round is
    written to the shared folder, so a lost executor costs one round at most. Links from a node to
    itself count for nothing; no links give no rows.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, before = stored(edges.distinct(), "links"), None
    while True:
        marks = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if marks == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = marks
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Stored sides let Spark split a node with very many links over several tasks.
        around = stored(both.groupBy("a").agg(F.min("b").alias("least")), "least-neighbours")
        larger = _towards_least(both.where("b > a"), around).select(
            F.col("b").alias("a"), F.least("a", "least").alias("b")
        )
        larger = stored(larger.distinct(), "larger-neighbours")
        below = stored(larger.groupBy("a").agg(F.min("b").alias("least")), "least-below")
        smaller = _towards_least(larger, below).select(F.col("b").alias("a"), F.col("least").alias("b"))
        joined = smaller.unionByName(below.select("a", F.col("least").alias("b"))).where("a != b")
        edges = stored(joined.distinct(), "links")
