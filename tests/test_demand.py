"""Trips under way, near repeats and the demand forecast."""

from __future__ import annotations

import datetime as dt
import heapq
import math
import os

import pytest
from pyspark.sql import functions as F

from ridelake.jobs import analytics, exploration
from ridelake.plans import demand, patterns, repeats
from ridelake.plans.exploration import heavy_zone_pairs
from ridelake.plans.silver import silver_trips, with_silver
from tests.helpers import assert_same_rows, duck_rows


def test_peaks_match_a_plain_sweep(spark, small_dir):
    assert_same_rows(analytics.peak_trips_under_way_by_day(spark, small_dir),
                     duck_rows(small_dir, with_silver(demand.PEAK_TRIPS_BY_DAY_SQL)))


def test_trips_of_several_days_and_touching_trips(spark):
    """Made-up trips: one lasts three days, two touch at 10:00, one ends as it begins."""
    def at(day, hour):
        return dt.datetime(2023, 3, day, hour)

    rows = [(at(1, 9), at(3, 12)), (at(2, 8), at(2, 10)), (at(2, 10), at(2, 11)), (at(3, 13), at(3, 14)),
            (at(4, 1), at(4, 1)), (at(5, 1), None)]
    trips = spark.createDataFrame(rows, "tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp")
    assert sorted(tuple(r) for r in demand.peak_trips_by_day(trips).collect()) == [
        (2023, 3, 1, 1, at(1, 9)), (2023, 3, 2, 2, at(2, 8)), (2023, 3, 3, 1, at(3, 0))]


def test_near_repeats_match_all_pairs(spark, small_dir):
    assert_same_rows(analytics.near_repeat_trips(spark, small_dir),
                     duck_rows(small_dir, with_silver(repeats.NEAR_REPEATS_SQL)))


def test_near_repeats_over_an_hour_border(spark):
    """Made-up trips around 10:00, with differences at and just beyond the limits."""
    ten, us = dt.datetime(2023, 3, 1, 10), dt.timedelta(microseconds=1)
    minute = dt.timedelta(minutes=1)
    rows = [(ten - minute / 2, ten, 1.0), (ten + minute / 2, ten + minute, 1.5), (ten + minute / 2 + us, ten, 1.0),
            (ten + minute, ten + 9 * minute, 1.0), (ten, ten, None)]
    raw = spark.createDataFrame([(1, 2, *r) for r in rows], "PULocationID bigint, DOLocationID bigint, "
                                "tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, total_amount double")
    got = repeats.near_repeats(silver_trips(raw)).select("tpep_pickup_datetime", "near_repeats").collect()
    assert {tuple(r) for r in got} == {(rows[0][0], 1), (rows[1][0], 2), (rows[2][0], 1)}


def test_forecast_beats_last_week_and_ignores_later_trips(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = exploration.zone_hourly_demand_forecast(spark, folder).collect()
    silver = exploration.silver_rows(spark, folder).checkpoint()
    first = dt.datetime(2023, 5, 25)
    zones = {r[0] for r in silver.where((F.col("tpep_pickup_datetime") < F.lit(first)) & F.col("pulocationid").isNotNull())
             .select("pulocationid").distinct().collect()}
    hours = {first + dt.timedelta(hours=h) for h in range(168)}
    assert len(got) == len(zones) * 168 and {(r[0], r[1]) for r in got} == {(z, h) for z in zones for h in hours}
    counts = {(r[0], r[1]): r[2] for r in silver.groupBy("pulocationid", F.date_trunc("hour", "tpep_pickup_datetime")).count().collect()}
    assert all(r["actual_trips"] == counts.get((r[0], r[1]), 0) for r in got)
    assert all(math.isfinite(r["forecast_trips"]) and r["forecast_trips"] >= 0 for r in got)
    week = dt.timedelta(days=7)
    ours = sum((r["forecast_trips"] - r["actual_trips"]) ** 2 for r in got)
    repeat = sum((counts.get((r[0], r[1] - week), 0) - r["actual_trips"]) ** 2 for r in got)
    assert ours < repeat and sum(r["actual_trips"] for r in got) >= 100
    earlier = demand.forecast_demand(silver.where(F.col("tpep_pickup_datetime") < F.lit(first)), first.date()).collect()
    assert {(r[0], r[1]): r[3] for r in earlier} == pytest.approx({(r[0], r[1]): r[3] for r in got})


def test_all_pairs_above_one_percent_are_listed(spark):
    """Sixty made-up zone pairs with equally many trips, and a few rare ones."""
    flat = spark.range(600).select((F.col("id") % 60).alias("pickup_location_id"), F.lit(1).alias("dropoff_location_id"))
    rare = spark.range(100, 140).select(F.col("id").alias("pickup_location_id"), F.lit(1).alias("dropoff_location_id"))
    got = heavy_zone_pairs(flat.unionByName(rare)).collect()
    assert {(r[0], r[2]) for r in got} == {(z, 10) for z in range(60)}
    assert len(heavy_zone_pairs(rare).collect()) == 40 and heavy_zone_pairs(rare.where("false")).count() == 0


def test_refund_patterns_match_a_cube(spark, small_dir):
    assert_same_rows(exploration.refund_patterns(spark, small_dir),
                     duck_rows(small_dir, with_silver(patterns.REFUND_PATTERNS_SQL)))


def test_no_refunds_give_no_patterns(spark):
    trips = exploration.silver_rows(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert patterns.refund_patterns(trips.where("total_amount > 0").limit(50)).count() == 0


def test_routes_match_a_plain_search(spark, small_dir):
    legs = {(a, b): (s, 1) for a, b, s in duck_rows(small_dir, with_silver("""
        SELECT pulocationid, dolocationid, median(s) FROM (
          SELECT *, CAST(floor(epoch(tpep_dropoff_datetime)) - floor(epoch(tpep_pickup_datetime)) AS BIGINT) AS s FROM silver) t
        WHERE s > 0 AND pulocationid <> dolocationid AND pulocationid NOT IN (264, 265) AND dolocationid NOT IN (264, 265)
        GROUP BY 1, 2""")).rows}
    after = {}
    for (a, b), (seconds, _) in legs.items():
        after.setdefault(a, []).append((b, seconds))
    expected = set()
    for start in after:
        best, heap = {}, [(0.0, 0, start)]
        while heap:
            seconds, n, at = heapq.heappop(heap)
            if at not in best:
                best[at] = (seconds, n)
                for to, more in after.get(at, []):
                    heapq.heappush(heap, (seconds + more, n + 1, to))
        expected |= {(start, to, s, n, legs.get((start, to), (None,))[0]) for to, (s, n) in best.items() if to != start}
    assert {tuple(r) for r in exploration.fastest_zone_routes(spark, small_dir).collect()} == expected
