"""Communities of a weighted graph whose direction doesn't matter.

The quality of a grouping (its modularity) is the share of weight inside groups less the share that
chance would put there. Nodes are merged into groups first; then single nodes move where they fit
better. Every step is a few joins and aggregations over the edges and nodes and stores its result, so
lineage stays one step long.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.sinks.files import stored

#: Moves end after this many tries in a row that raised the quality by under a thousandth.
TRIES = 4


def communities(edges: DataFrame) -> DataFrame:
    """Puts every node into one community: id and community, the smallest id in it.

    ``edges`` has src, dst and weight, a positive whole number; repeated and opposite edges add up and
    loops count. Needs a checkpoint folder on the session.
    """
    low, high = F.least("src", "dst").alias("low"), F.greatest("src", "dst").alias("high")
    pairs = stored(edges.groupBy(low, high).agg(F.sum("weight").alias("weight")))
    total = pairs.agg(F.sum("weight")).first()[0]
    both = pairs.select(F.col("low").alias("a"), F.col("high").alias("b"), "weight").unionByName(
        pairs.select(F.col("high").alias("a"), F.col("low").alias("b"), "weight"))
    # A node's ends are the edge ends at it, two for a loop.
    nodes = stored(both.groupBy(F.col("a").alias("id")).agg(F.sum("weight").alias("ends")))
    links = stored(both.where("a <> b"))
    if total is None:
        return nodes.select("id", F.col("id").alias("community"))
    groups = _moved(links, nodes, _merged(links, nodes, total), total)
    smallest = groups.groupBy("community").agg(F.min("id").alias("smallest"))
    return groups.join(smallest, "community").select("id", F.col("smallest").alias("community"))


def _surplus(weight: Column, ends: Column, other_ends: Column, total: int) -> Column:
    """The weight between two groups beyond what chance would put there."""
    return weight - ends.cast("double") * other_ends / (2.0 * total)


def _merged(links: DataFrame, nodes: DataFrame, total: int) -> DataFrame:
    """Merges groups that are each other's best partner until no merger raises the quality.

    The surplus is weighed by the groups' sizes, else the largest group would take in one node after the other.
    """
    groups = nodes.select("id", F.col("id").alias("community"))
    sizes = [nodes.select(F.col("id").alias(side), F.col("ends").alias(f"{side}_ends")) for side in ("a", "b")]
    between = links.join(sizes[0], "a").join(sizes[1], "b")
    while True:
        surplus = _surplus(F.col("weight"), F.col("a_ends"), F.col("b_ends"), total)
        rate = surplus / F.sqrt(F.col("a_ends").cast("double") * F.col("b_ends"))
        # Both sides rank a pair alike, so the best pair of all is always a mutual choice.
        rank = F.struct(rate, F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
        mutual = (between.where(surplus > 1e-9).groupBy("a")
                  .agg(F.max(F.struct(rank.alias("rank"), (F.col("a_ends") + F.col("b_ends")).alias("ends"))).alias("best"))
                  .groupBy("best.rank.low", "best.rank.high", "best.ends").agg(F.count(F.lit(1)).alias("sides"))
                  .where("sides = 2"))
        merged = stored(mutual.select(F.explode(F.array("low", "high")).alias("old"), F.col("low").alias("new"),
                                      F.col("ends").alias("new_ends")))
        if merged.isEmpty():
            return groups
        groups = stored(groups.join(merged, F.col("community") == F.col("old"), "left")
                        .select("id", F.coalesce("new", "community").alias("community")))
        for side in ("a", "b"):
            between = (between.join(merged, F.col(side) == F.col("old"), "left")
                       .withColumns({side: F.coalesce("new", side), f"{side}_ends": F.coalesce("new_ends", f"{side}_ends")})
                       .drop("old", "new", "new_ends"))
        between = stored(between.where("a <> b").groupBy("a", "b", "a_ends", "b_ends")
                         .agg(F.sum("weight").alias("weight")))


def _moved(links: DataFrame, nodes: DataFrame, groups: DataFrame, total: int) -> DataFrame:
    """Moves nodes to the neighbouring group they fit best, as long as that raises the quality.

    Nodes that move at once can spoil each other's gain, so only some may move in each try, chosen by a
    hash, and fewer after a try that failed.
    """
    def weighed(groups: DataFrame) -> tuple[DataFrame, float]:
        """Weight and ends between every node and each group near it, and the quality of the grouping."""
        placed = groups.join(nodes, "id")
        sizes = placed.groupBy("community").agg(F.sum("ends").alias("group_ends"))
        near = (links.join(groups.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id"), "community")
                .agg(F.sum("weight").alias("weight"))
                .unionByName(groups.withColumn("weight", F.lit(0)))
                .groupBy("id", "community").agg(F.sum("weight").alias("weight")))
        home = placed.withColumnRenamed("community", "home")
        near = stored(near.join(sizes, "community").join(home, "id"))
        # Loops stay inside whatever the grouping, so they are left out of the comparison.
        at_home = near.where("community = home")
        quality = at_home.agg(F.sum(_surplus(F.col("weight"), F.col("ends"), F.col("group_ends"), total))).first()[0]
        return near, quality / (2.0 * total)

    near, quality = weighed(groups)
    part, failed, step = 2, 0, 0
    while failed < TRIES:
        step += 1
        others = F.col("group_ends") - F.when(F.col("community") == F.col("home"), F.col("ends")).otherwise(0)
        fit = F.struct(_surplus(F.col("weight"), F.col("ends"), others, total), -F.col("community"))
        may = F.pmod(F.xxhash64("id", F.lit(step)), F.lit(part)) == 0
        tried = stored(near.groupBy("id", "home").agg(F.max_by("community", fit).alias("best")).select(
            "id", F.when(may, F.col("best")).otherwise(F.col("home")).alias("community")))
        tried_near, tried_quality = weighed(tried)
        small_gain = tried_quality < quality + 1e-3 * abs(quality)
        failed = failed + 1 if small_gain else 0
        if tried_quality > quality:
            groups, near, quality = tried, tried_near, tried_quality
        else:
            part *= 2
    return groups
