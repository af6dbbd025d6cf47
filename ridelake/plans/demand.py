"""How many trips are under way, and how many pickups a zone can expect."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.contract import DROPOFF, PICKUP
from ridelake.operators.dimensional import broadcast_if_small

# Trips that begin or end in one slot are counted in order by one task.
SLOT_SECONDS = 600


def peak_trips_by_day(silver: DataFrame) -> DataFrame:
    """The largest number of trips under way at once on each pickup day, and when it was first reached.

    A trip counts from its pickup to just before its dropoff, on every day it touches. Starts and ends
    are first added up for each instant. Then ten-minute slots are counted through on their own, each
    with the trips carried over from all earlier slots; only the slots' totals, whose number depends on
    the period alone, are summed in order.
    """
    trips = silver.where(F.col(DROPOFF) > F.col(PICKUP))
    begins = F.struct(F.col(PICKUP).alias("at"), F.lit(1).alias("change"), F.lit(1).alias("starts"))
    ends = F.struct(F.col(DROPOFF).alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("starts"))
    changes = (trips.select(F.inline(F.array(begins, ends))).groupBy("at")
               .agg(F.sum("change").alias("change"), F.sum("starts").alias("starts")))
    midnights = trips.select(F.date_trunc("day", PICKUP).alias("at")).distinct().select(
        "at", F.lit(0).cast("bigint").alias("change"), F.lit(0).cast("bigint").alias("starts"))
    # A midnight may hold changes of its own, so both are added up.
    instants = (changes.unionByName(midnights).groupBy("at")
                .agg(F.sum("change").alias("change"), F.sum("starts").alias("starts"))
                .withColumn("slot", F.floor(F.unix_timestamp("at") / SLOT_SECONDS)).checkpoint())
    before = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = (instants.groupBy("slot").agg(F.sum("change").alias("change"))
               .select("slot", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("carried")))
    so_far = Window.partitionBy("slot").orderBy("at")
    levels = (instants.withColumn("level", F.sum("change").over(so_far))
              .join(broadcast_if_small(carried), "slot")
              .withColumn("level", F.col("level") + F.col("carried")))
    day = F.date_trunc("day", "at")
    peaks = (levels.groupBy(day.alias("date"))
             .agg(F.sum("starts").alias("starts"),
                  F.max_by("at", F.struct("level", -F.unix_micros("at"))).alias("peak_at"),
                  F.max("level").alias("peak_trips"))
             .where("starts > 0"))
    return peaks.select(F.year("date").alias("year"), F.month("date").alias("month"),
                        F.dayofmonth("date").alias("day"), "peak_trips", "peak_at")


# Over a relation named ``silver`` (see ``ridelake.plans.silver.with_silver``).
PEAK_TRIPS_BY_DAY_SQL = """
WITH trips AS (SELECT * FROM silver WHERE tpep_dropoff_datetime > tpep_pickup_datetime),
     changes AS (SELECT tpep_pickup_datetime AS t, 1 AS change FROM trips
                 UNION ALL SELECT tpep_dropoff_datetime, -1 FROM trips
                 UNION ALL SELECT DISTINCT date_trunc('day', tpep_pickup_datetime), 0 FROM trips),
     levels AS (SELECT t, sum(sum(change)) OVER (ORDER BY t) AS level FROM changes GROUP BY t),
     days AS (SELECT DISTINCT CAST(tpep_pickup_datetime AS DATE) AS d FROM trips),
     peaks AS (SELECT d, max(level) AS level FROM levels JOIN days ON CAST(t AS DATE) = d GROUP BY d)
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       CAST(p.level AS BIGINT) AS peak_trips, min(t) AS peak_at
FROM peaks p JOIN levels l ON CAST(l.t AS DATE) = p.d AND l.level = p.level GROUP BY d, p.level"""


# Weeks that a forecast looks back on, and the choices it tries on the last of them: how fast older weeks
# lose weight, and how many weeks of a zone's own record weigh as much as the usual course of a week.
WEEKS = 8
DECAYS = [0.6, 0.8, 1.0]
STRENGTHS = [0.5, 2.0, 8.0, 32.0]


def forecast_demand(silver: DataFrame, first_day: dt.date) -> DataFrame:
    """Expected pickups of every zone in each hour of the week from ``first_day``, beside the actual ones.

    A zone's expectation for an hour of the week mixes its own record of that hour with its share of the
    usual week of all zones. Both weigh recent weeks more. How much is chosen by what would have
    forecast the last known week best. Trips are reduced to counts by zone and hour first, so
    everything after one aggregate is bounded by zones times hours.
    """
    start = F.lit(dt.datetime.combine(first_day, dt.time())).cast("timestamp")
    begin = F.unix_timestamp(start)
    hour = F.floor((F.unix_timestamp(F.date_trunc("hour", PICKUP)) - begin) / 3600)
    counts = (silver.where(F.col("pulocationid").isNotNull())
              .groupBy("pulocationid", F.greatest(hour, F.lit(-168 * (WEEKS + 2))).alias("hour"))
              .agg(F.count(F.lit(1)).alias("n")).where("hour < 168").checkpoint())
    # Week 0 is the one to forecast, week 1 the last known one. Trips before the oldest week only
    # tell that a zone exists.
    week, slot = -F.floor(F.col("hour") / 168), F.pmod("hour", F.lit(168)).cast("int")
    weekly = counts.select("pulocationid", week.alias("week"), slot.alias("slot"), "n").where(
        F.col("week") <= WEEKS + 1)
    zones = counts.where("hour < 0").select("pulocationid").distinct()
    grid = zones.select("pulocationid", F.explode(F.sequence(F.lit(0), F.lit(167))).alias("slot"))
    by_week = weekly.groupBy("pulocationid", "slot").agg(*[
        F.sum(F.when(F.col("week") == w, F.col("n")).otherwise(0)).alias(f"w{w}") for w in range(WEEKS + 2)])
    table = (grid.join(by_week, ["pulocationid", "slot"], "left").fillna(0).checkpoint())
    known = table.agg(*[F.max(F.col(f"w{w}") > 0).alias(f"w{w}") for w in range(1, WEEKS + 2)]).first()

    def expected(first: int, decay: float, strength: float) -> Column:
        """Built from WEEKS weeks from ``first`` on; weeks without any trip are left out."""
        weights = {w: decay ** (w - first) for w in range(first, first + WEEKS) if known[f"w{w}"]}
        total = sum(weights.values())
        if not total:
            return F.lit(0.0)
        own = sum(F.col(f"w{w}") * F.lit(v) for w, v in weights.items()) / F.lit(total)
        of_zone, of_slot = F.avg(own).over(zone), F.avg(own).over(Window.partitionBy("slot"))
        usual = F.coalesce(of_zone * of_slot / F.nullif(F.avg(own).over(everywhere), F.lit(0.0)), F.lit(0.0))
        return (own * F.lit(total) + usual * F.lit(strength)) / F.lit(total + strength)

    zone, everywhere = Window.partitionBy("pulocationid"), Window.partitionBy()
    choices = [(decay, strength) for decay in DECAYS for strength in STRENGTHS]
    errors = table.select("w1", *[expected(2, *c).alias(f"e{i}") for i, c in enumerate(choices)]).agg(*[
        F.avg(F.pow(F.col(f"e{i}") - F.col("w1"), F.lit(2))).alias(f"e{i}") for i in range(len(choices))]).first()
    best = min(range(len(choices)), key=lambda i: (errors[i] is None, errors[i]))
    return table.select(
        "pulocationid", F.timestamp_seconds(begin + F.col("slot") * 3600).alias("hour_start"),
        F.col("w0").cast("bigint").alias("actual_trips"), expected(1, *choices[best]).alias("forecast_trips"))
