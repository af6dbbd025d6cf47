"""Typical travel times between zones, chained where no trip goes directly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.contract import DROPOFF, PICKUP

UNKNOWN_ZONES = [264, 265]
LEGS = 1 << 16  # more than any route has


def typical_legs(flat: DataFrame) -> DataFrame:
    """The exact median duration of the trips from one zone to another: source, target and seconds.

    Trips without a positive duration or with an unknown zone are left out, and so are those within a
    zone, which no shortest route needs.
    """
    source, target = F.col("pickup_location_id"), F.col("dropoff_location_id")
    seconds = F.unix_timestamp(DROPOFF) - F.unix_timestamp(PICKUP)
    counted = (flat.select(source.alias("source"), target.alias("target"), seconds.alias("seconds"))
               .where((F.col("seconds") > 0) & (F.col("source") != F.col("target"))
                      & ~F.col("source").isin(UNKNOWN_ZONES) & ~F.col("target").isin(UNKNOWN_ZONES))
               .groupBy("source", "target", "seconds").agg(F.count(F.lit(1)).alias("n")))
    return counted.groupBy("source", "target").agg(F.expr("percentile(seconds, 0.5, n)").alias("seconds"))


def fastest_routes(legs: DataFrame) -> DataFrame:
    """The fastest chain of legs between every two zones that one joins.

    Each step joins the routes known so far end to end, which doubles their greatest number of legs, until
    no route gets faster. A step handles at most zones cubed combinations, added up within tasks, however
    many trips there were. Of equally fast routes the one with the fewest legs counts.
    """
    # A route is one number, half seconds before legs, so that adding and comparing it does both.
    routes = legs.select("source", "target", (
        (F.col("seconds") * 2).cast("bigint") * LEGS + 1).alias("route")).checkpoint()
    size, tasks = None, 2 * legs.sparkSession.sparkContext.defaultParallelism
    while True:
        first = routes.select("source", F.col("target").alias("via"), F.col("route").alias("one"))
        second = routes.select(F.col("source").alias("via"), "target", F.col("route").alias("other"))
        # The tables are small but their join is not, so it is spread over all cores.
        chained = first.repartition(tasks, "via").join(second.repartition(tasks, "via"), "via").where("source <> target").select(
            "source", "target", (F.col("one") + F.col("other")).alias("route"))
        routes = (routes.unionByName(chained).groupBy("source", "target")
                  .agg(F.min("route").alias("route")).checkpoint())
        now = tuple(routes.agg(F.count(F.lit(1)), F.sum(F.col("route").cast("decimal(38,0)"))).first())
        if now == size:
            break
        size = now
    direct = legs.withColumnRenamed("seconds", "direct_seconds")
    route = F.col("route")
    return (routes.join(direct, ["source", "target"], "left")
            .select(F.col("source").alias("from_location_id"), F.col("target").alias("to_location_id"),
                    (F.shiftright(route, 16) / 2).alias("route_seconds"), route.bitwiseAND(LEGS - 1).alias("legs"),
                    "direct_seconds"))
