"""Exploration over the facts: sketches, reproducible samples and heavy zone pairs.

Sketch aggregates are Spark's own: HLL sketches (Apache DataSketches) for distinct counts and
Greenwald-Khanna summaries for quantiles. Each task keeps a small fixed-size summary per group and
only summaries are shuffled, so memory stays bounded however many trips a day, hour or month
holds. HLL sketches keep small sets as exact coupon lists and switch to registers only when a
group grows, so small days are counted exactly and large ones within the sketch's error.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.contract import DROPOFF, PICKUP, TRIP_COLUMN_NAMES
from ridelake.functions.expressions import duration_minutes


def _one():
    return F.lit(1)


# Size (log2 of registers) of the distinct-count sketches; relative standard error is about
# 1.04 / sqrt(2 ** k), so 4 sigma stays inside 5% for zones per day and 2% for distinct trips.
ZONES_LG_K = 14
TRIPS_LG_K = 16
# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_pickup_zones_by_day(flat: DataFrame) -> DataFrame:
    return flat.groupBy("year", "month", "day").agg(
        F.count(_one()).alias("trips"),
        F.hll_sketch_estimate(F.hll_sketch_agg("pickup_location_id", ZONES_LG_K))
        .alias("pickup_zones"))


def approx_duration_quantiles_by_hour(flat: DataFrame) -> DataFrame:
    d = duration_minutes(PICKUP, DROPOFF)
    q = F.percentile_approx(d, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = (flat.where(d.isNotNull()).groupBy("hour")
           .agg(F.count(_one()).alias("trips"), q.alias("__q")))
    return out.select("hour", "trips", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"),
                      F.col("__q")[2].alias("p99"))


def approx_fare_median_by_month(flat: DataFrame) -> DataFrame:
    return (flat.groupBy("year", "month")
            .agg(F.count("fare_amount").alias("trips"),
                 F.percentile_approx("fare_amount", 0.5, QUANTILE_ACCURACY).alias("median_fare")))


def row_fingerprint(cols: list[str], salt: int = 0) -> Column:
    """A 64-bit hash of a row that tells NULL apart from any value (a NULL bitmask is hashed
    along with the values). Another ``salt`` gives an independent hash."""
    mask = sum((F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0))
                for i, c in enumerate(cols)), F.lit(0))
    return F.xxhash64(mask.cast("long") + F.lit(salt << 32), *[F.col(c) for c in cols])


def approx_distinct_trips(conformed: DataFrame) -> DataFrame:
    """Raw rows with a pickup and an estimate of how many distinct trips they hold."""
    rows = conformed.where(F.col(PICKUP).isNotNull())
    return rows.agg(F.count(_one()).alias("raw_rows"),
                    F.hll_sketch_estimate(F.hll_sketch_agg(row_fingerprint(TRIP_COLUMN_NAMES),
                                                           TRIPS_LG_K)).alias("distinct_trips"))


def sample_trips(silver: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each trip independently with probability ``fraction``, decided by a seeded hash of
    the trip's own columns: the same seed on the same rows keeps the same trips whatever the
    partitioning, and a larger fraction keeps a superset."""
    u = (F.pmod(F.xxhash64(F.lit(seed), row_fingerprint(TRIP_COLUMN_NAMES)), F.lit(1 << 53))
         / F.lit(float(1 << 53)))
    return silver.where(u < F.lit(fraction))


def heavy_zone_pairs(flat: DataFrame, limit: int = 50, share: float = 0.01) -> DataFrame:
    """The heaviest (pickup, dropoff) pairs with their trip counts, and all above a share of trips.

    Counts are exact: a partial aggregate per task is bounded by the zone-pair domain (zones
    squared), so memory does not grow with trips. Ties are broken by zone IDs so the report is
    stable. At most ``1 / share`` pairs can lie above the share.
    """
    pairs = (flat.where(F.col("pickup_location_id").isNotNull() &
                        F.col("dropoff_location_id").isNotNull())
             .groupBy("pickup_location_id", "dropoff_location_id")
             .agg(F.count(_one()).alias("trips")))
    heaviest = pairs.orderBy(F.col("trips").desc(), "pickup_location_id", "dropoff_location_id") \
        .limit(max(limit, math.ceil(1 / share))).withColumn("place", F.row_number().over(
            Window.orderBy(F.col("trips").desc(), "pickup_location_id", "dropoff_location_id")))
    total = pairs.agg(F.sum("trips").alias("all_trips"))
    return (heaviest.crossJoin(F.broadcast(total))
            .where((F.col("place") <= limit) | (F.col("trips") > share * F.col("all_trips")))
            .drop("place", "all_trips"))


def daily_pickup_zone_sketches(flat: DataFrame, lg_k: int = ZONES_LG_K) -> DataFrame:
    """One mergeable HLL sketch of pickup zones per stored day (a few KB each), for storing
    beside the day partitions."""
    return flat.groupBy("year", "month", "day").agg(
        F.count(_one()).alias("trips"),
        F.hll_sketch_agg("pickup_location_id", lg_k).alias("zone_sketch"))


def monthly_pickup_zones_from_sketches(day_sketches: DataFrame) -> DataFrame:
    """Distinct pickup zones per month estimated by merging the month's day sketches, without
    reading any trip again; the same merge answers any range of days."""
    return (day_sketches.groupBy("year", "month")
            .agg(F.count(_one()).alias("days"), F.sum("trips").alias("trips"),
                 F.hll_sketch_estimate(F.hll_union_agg("zone_sketch")).alias("pickup_zones")))
