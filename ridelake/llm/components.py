"""Connected components of a distributed link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node: (node, component), bigint.

    ``links`` has columns a and b; direction, repeats and self-links don't matter, and links with a
    null end are left out. Large-star and small-star passes alternate until every node points
    straight at its smallest one, so long chains shorten by half a pass. A pass is two aggregations
    and joins; nothing but one count goes to the driver, and each pass is checkpointed.
    """
    edges = (links.where("a <> b")
             .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
             .distinct().checkpoint())
    while True:
        # Every node above u moves to the smallest neighbour of u.
        both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("least"))
        least = least.select(F.col("high").alias("hub"), F.least("high", "least").alias("least"))
        large = (edges.select(F.col("high").alias("node"), F.col("low").alias("hub"))
                 .join(least, "hub").select(F.col("node").alias("high"), F.col("least").alias("low"))
                 .where("high <> low"))
        # The smaller neighbours of u, and u itself, move to the smallest of them.
        least = (large.groupBy("high").agg(F.min("low").alias("least")))
        joined = large.join(least, "high")
        small = (joined.select(F.col("low").alias("high"), F.col("least").alias("low"))
                 .union(least.select("high", F.col("least").alias("low")))
                 .where("high <> low").distinct()).checkpoint()
        edges = small
        if edges.join(edges.select(F.col("high").alias("low")), "low", "left_semi").isEmpty():
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
