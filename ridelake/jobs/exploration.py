"""Exploration jobs: sketches, samples, heavy pairs, zone flow rank and the tip model."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.jobs.common import flat_rows, silver_rows
from ridelake.operators.communities import communities
from ridelake.operators.conform import union_by_name
from ridelake.operators.dimensional import distinct_over_roles
from ridelake.operators.graph import stationary_rank
from ridelake.plans import exploration as ex
from ridelake.plans import demand, patterns, routes, tip_model
from ridelake.plans.silver import conform_current, conform_legacy
from ridelake.session import checkpoint_root, prepare
from ridelake.sources import trips


def approx_distinct_pickup_zones_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and an HLL estimate of distinct pickup zones per stored day."""
    return ex.approx_distinct_pickup_zones_by_day(flat_rows(spark, source_dir))


def approx_duration_quantiles_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile durations per stored hour."""
    return ex.approx_duration_quantiles_by_hour(flat_rows(spark, source_dir))


def approx_fare_median_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median fare per stored month."""
    return ex.approx_fare_median_by_month(flat_rows(spark, source_dir))


def approx_distinct_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows with a pickup and an HLL estimate of the distinct trips among them."""
    prepare(spark, source_dir)
    conformed = union_by_name([conform_current(trips.read_current(spark, source_dir)),
                               conform_legacy(trips.read_legacy(spark, source_dir))])
    return ex.approx_distinct_trips(conformed)


def sample_trips_by_month(spark: SparkSession, source_dir: str, fraction: float = 0.01,
                          seed: int = 42) -> DataFrame:
    """A reproducible sample of the silver trips; no published table is touched.

    Sampling checkpointed rows, rather than the deduplication plan, keeps the hash predicate off
    the conforming expressions, which the optimizer would otherwise inline into it.
    """
    checkpoint_root(spark)
    return ex.sample_trips(silver_rows(spark, source_dir).checkpoint(), fraction, seed)


def approx_top_zone_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 50 heaviest zone pairs and all above 1% of trips, with their trip counts."""
    return ex.heavy_zone_pairs(flat_rows(spark, source_dir))


def zone_flow_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stationary share of trip flow per zone over the pickup-to-dropoff trip graph.

    Trips reduce to counts per (pickup, dropoff) pair, NULLs included, in one aggregate bounded by
    the zone domain squared; only that small table is checkpointed, and both the weighted edges
    and the node set come from it.
    """
    checkpoint_root(spark)
    pu, do = F.col("pickup_location_id"), F.col("dropoff_location_id")
    pairs = (flat_rows(spark, source_dir).groupBy(pu.alias("src"), do.alias("dst"))
             .agg(F.count(F.lit(1)).cast("double").alias("weight")).checkpoint())
    edges = pairs.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    nodes = distinct_over_roles(pairs, ["src", "dst"], "id").where(F.col("id").isNotNull())
    return stationary_rank(edges, nodes).select(F.col("id").alias("location_id"), "rank")


def tip_amount_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out card trips scored by a tip model trained on the rest."""
    checkpoint_root(spark)
    return tip_model.fit_and_score(flat_rows(spark, source_dir))


def tip_model_holdout_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out rows, RMSE, RMSE of predicting the mean tip, and R squared of the tip model."""
    return tip_model.holdout_metrics(tip_amount_model(spark, source_dir))


def tip_model_by_zone_pair_error(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean absolute tip error per zone pair on held-out trips, to find pairs the features explain
    poorly."""
    checkpoint_root(spark)
    return tip_model.zone_pair_error(
        tip_model.fit_and_score(flat_rows(spark, source_dir), complete=False))


def monthly_pickup_zones_from_day_sketches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly distinct pickup zones from merged per-day sketches (days, trips, estimate)."""
    return ex.monthly_pickup_zones_from_sketches(
        ex.daily_pickup_zone_sketches(flat_rows(spark, source_dir)))


def zone_hourly_demand_forecast(spark: SparkSession, source_dir: str,
                                first_day: dt.date = dt.date(2023, 5, 25)) -> DataFrame:
    """Each zone's expected and actual pickups in every hour of the week from ``first_day``."""
    checkpoint_root(spark)
    return demand.forecast_demand(silver_rows(spark, source_dir), first_day)


def refund_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Combinations of trip attributes that are frequent among refunds, with their lift."""
    checkpoint_root(spark)
    return patterns.refund_patterns(silver_rows(spark, source_dir))


def fastest_zone_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The least typical travel time between every two zones, by any number of legs."""
    checkpoint_root(spark)
    return routes.fastest_routes(routes.typical_legs(flat_rows(spark, source_dir)).checkpoint())


def zone_communities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each zone's community: areas whose zones exchange more trips than chance would give.

    Trips from or to an unknown zone are left out. A community is named by its smallest zone.
    """
    checkpoint_root(spark)
    ends = [F.col("pickup_location_id").alias("src"), F.col("dropoff_location_id").alias("dst")]
    flows = (flat_rows(spark, source_dir).select(*ends).where(
        ~F.col("src").isin(routes.UNKNOWN_ZONES) & ~F.col("dst").isin(routes.UNKNOWN_ZONES))
        .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight")))
    return communities(flows).select(F.col("id").alias("location_id"), "community")
