"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Return (``node``, ``component``) for every node of ``links`` (``a``, ``b``).

    ``component`` is the smallest node reachable. Each round links the larger
    neighbours of a node to its smallest one, then the smaller ones, until every node
    hangs on the smallest of its component; the number of rounds grows with the
    logarithm of the longest path. Every round is written out, so a lost executor costs
    one round, and the smallest neighbour is found by a pre-aggregated minimum, so a
    node with very many links is no burden to one task. Links from a node to itself and
    repeated links are harmless; links with a null end are ignored.
    """
    pairs = links.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
    pairs = saved(pairs.where("low < high").distinct(), "links")
    while True:
        both = pairs.union(pairs.select("high", "low")).toDF("node", "other")
        lowest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("lowest"))
        large = (
            both.where("other > node").join(lowest, "node").select(F.col("lowest").alias("low"), F.col("other").alias("high"))
        )
        large = saved(large.distinct(), "links")
        parents = large.groupBy("high").agg(F.min("low").alias("lowest"))
        small = (
            large.join(parents, "high")
            .select(F.col("lowest").alias("low"), F.explode(F.array("low", "high")).alias("high"))
            .where("low < high")
        )
        after = saved(small.distinct(), "links")
        # A finished table has one link per node, and no node on both sides.
        sides = after.select(F.col("high").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
            after.select("low", F.lit(0), F.lit(1)).distinct()
        )
        if sides.groupBy("node").agg(F.sum("up").alias("up"), F.sum("down").alias("down")).where("up + down > 1").isEmpty():
            break
        pairs = after
    roots = after.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return after.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)
