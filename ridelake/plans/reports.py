"""The thirteen standing questions over the facts.

Each function takes a fact DataFrame (``fact_trips`` or ``fact_trips_flat``, from a published
table or built in the same job) and returns a small, ordered answer. All of them are one grouped
aggregate with a map-side partial step, so a hot hour or month is pre-aggregated in every task
before the shuffle. Filters on the stored ``year`` and ``month`` prune partitions of a published
fact; filters on ``month(ts)`` could not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.contract import DROPOFF, PICKUP
from ridelake.functions.expressions import duration_minutes, passenger_status, round2, safe_divide


def in_period(year: int, month: int):
    """Equality on both stored partition columns, so a published fact is pruned to one month."""
    return (F.col("year") == F.lit(year)) & (F.col("month") == F.lit(month))


def monthly_avg_total_from_timestamp(fact: DataFrame) -> DataFrame:
    """Mean total per trip for each pickup month, the month taken from the timestamp."""
    return (fact.groupBy(F.year(PICKUP).alias("year"), F.month(PICKUP).alias("month"))
            .agg(round2(F.avg("total_amount")).alias("avg_total_amount"))
            .orderBy("year", "month"))


def monthly_avg_total(fact: DataFrame) -> DataFrame:
    """Mean total per trip for each stored (year, month)."""
    return (fact.groupBy("year", "month")
            .agg(round2(F.avg("total_amount")).alias("avg_total_amount"))
            .orderBy("year", "month"))


def hourly_avg_passengers(fact: DataFrame, year: int = 2023, month: int = 5) -> DataFrame:
    """Mean passengers per pickup hour in one month, the hour taken from the timestamp."""
    return (fact.where(in_period(year, month))
            .groupBy(F.hour(PICKUP).alias("hour"))
            .agg(round2(F.avg("passenger_count")).alias("avg_passenger_count"))
            .orderBy("hour"))


def hourly_avg_passengers_flat(flat: DataFrame, year: int = 2023, month: int = 5) -> DataFrame:
    """Mean passengers per stored hour in one month, from the flat fact."""
    return (flat.where(in_period(year, month))
            .groupBy("hour")
            .agg(round2(F.avg("passenger_count")).alias("avg_passenger_count"))
            .orderBy("hour"))


def monthly_trip_value(fact: DataFrame) -> DataFrame:
    """Trips, rounded mean total and that mean divided again by the trip count, per month.

    ``avg_total_amount_per_trip`` divides a per-trip mean by the count once more; it is kept
    because consumers of the original report read it. ``avg_total_amount`` is the per-trip figure.
    """
    agg = (fact.groupBy("year", "month")
           .agg(F.count(F.lit(1)).alias("total_trips"),
                round2(F.avg("total_amount")).alias("avg_total_amount")))
    return (agg.withColumn("avg_total_amount_per_trip",
                           safe_divide(F.col("avg_total_amount"), F.col("total_trips")))
            .orderBy("year", "month"))


def monthly_revenue_per_distance(fact: DataFrame) -> DataFrame:
    """Summed total and summed distance per month and their rounded ratio.

    ``km`` keeps the unit of the input distance (miles in the delivered files).
    """
    agg = (fact.groupBy("year", "month")
           .agg(F.sum("total_amount").alias("revenue"), F.sum("trip_distance").alias("km")))
    return (agg.withColumn("revenue_per_km", round2(safe_divide(F.col("revenue"), F.col("km"))))
            .orderBy("year", "month"))


def hourly_avg_duration(fact: DataFrame) -> DataFrame:
    """Mean trip minutes per pickup hour, negative durations included."""
    return (fact.groupBy(F.hour(PICKUP).alias("hour"))
            .agg(round2(F.avg(duration_minutes(PICKUP, DROPOFF)))
                 .alias("avg_trip_duration_minutes"))
            .orderBy("hour"))


def hourly_avg_tip(fact: DataFrame) -> DataFrame:
    """Mean tip per pickup hour over all payment types, highest first (ties by hour)."""
    return (fact.groupBy(F.hour(PICKUP).alias("hour"))
            .agg(round2(F.avg("tip_amount")).alias("avg_tip_amount"))
            .orderBy(F.col("avg_tip_amount").desc_nulls_last(), "hour"))


def monthly_avg_fare(fact: DataFrame) -> DataFrame:
    """Mean fare per stored month, chronological."""
    return (fact.groupBy("year", "month")
            .agg(round2(F.avg("fare_amount")).alias("avg_fare_amount"))
            .orderBy("year", "month"))


def hourly_total_passengers(fact: DataFrame) -> DataFrame:
    """Passenger sum per pickup hour, highest first (ties by hour)."""
    return (fact.groupBy(F.hour(PICKUP).alias("hour"))
            .agg(F.sum("passenger_count").alias("total_passengers"))
            .orderBy(F.col("total_passengers").desc_nulls_last(), "hour"))


def top_hours_by_occupancy(fact: DataFrame, k: int = 5) -> DataFrame:
    """The k pickup hours with the highest rounded mean passengers, ties by ascending hour."""
    return (fact.groupBy(F.hour(PICKUP).alias("hour"))
            .agg(F.count(F.lit(1)).alias("total_trips"),
                 F.sum("passenger_count").alias("total_passengers"),
                 round2(F.avg("passenger_count")).alias("avg_passengers_per_trip"))
            .orderBy(F.col("avg_passengers_per_trip").desc_nulls_last(), F.col("hour").asc())
            .limit(k))


def paid_trips_without_passengers(fact: DataFrame) -> DataFrame:
    """Among trips with a positive total, how many record no passengers (NULL or zero).

    One row always; on input with no qualifying trip the count is 0 and the second column NULL.
    """
    no_pax = F.col("passenger_count").isNull() | (F.col("passenger_count") == 0)
    return (fact.where(F.col("total_amount") > 0)
            .agg(F.count(F.lit(1)).alias("total_trips"),
                 F.sum(F.when(no_pax, 1).otherwise(0)).cast("bigint")
                 .alias("invalid_passenger_trips")))


def passenger_quality_profile(fact: DataFrame) -> DataFrame:
    """Trips per passenger-count label: 'NULL', 'ZERO' or 'VALIDOS'."""
    return (fact.groupBy(passenger_status("passenger_count").alias("passenger_status"))
            .agg(F.count(F.lit(1)).alias("total_trips")))


# DuckDB reference SQL for each report over a relation named ``silver`` (see
# ``ridelake.plans.silver.with_silver``). Rounding goes through DECIMAL so halves round away from
# zero as Spark's ``round`` does.
def _r2(x: str) -> str:
    return f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE)"


_HOUR = "CAST(hour(tpep_pickup_datetime) AS INTEGER)"
_MINUTES = "(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60.0)"

MONTHLY_AVG_TOTAL_FROM_TIMESTAMP_SQL = f"""
SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS year,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS month,
       {_r2('avg(total_amount)')} AS avg_total_amount
FROM silver GROUP BY 1, 2 ORDER BY 1, 2"""

MONTHLY_AVG_TOTAL_SQL = f"""
SELECT year, month, {_r2('avg(total_amount)')} AS avg_total_amount
FROM silver GROUP BY 1, 2 ORDER BY 1, 2"""

HOURLY_AVG_PASSENGERS_SQL = f"""
SELECT {_HOUR} AS hour, {_r2('avg(passenger_count)')} AS avg_passenger_count
FROM silver WHERE year = 2023 AND month = 5 GROUP BY 1 ORDER BY 1"""

MONTHLY_TRIP_VALUE_SQL = f"""
SELECT year, month, total_trips, avg_total_amount,
       avg_total_amount / NULLIF(total_trips, 0) AS avg_total_amount_per_trip
FROM (SELECT year, month, CAST(count(*) AS BIGINT) AS total_trips,
             {_r2('avg(total_amount)')} AS avg_total_amount
      FROM silver GROUP BY 1, 2) t
ORDER BY 1, 2"""

MONTHLY_REVENUE_PER_DISTANCE_SQL = f"""
SELECT year, month, revenue, km, {_r2('revenue / NULLIF(km, 0)')} AS revenue_per_km
FROM (SELECT year, month, sum(total_amount) AS revenue, sum(trip_distance) AS km
      FROM silver GROUP BY 1, 2) t
ORDER BY 1, 2"""

HOURLY_AVG_DURATION_SQL = f"""
SELECT {_HOUR} AS hour, {_r2(f'avg({_MINUTES})')} AS avg_trip_duration_minutes
FROM silver GROUP BY 1 ORDER BY 1"""

HOURLY_AVG_TIP_SQL = f"""
SELECT {_HOUR} AS hour, {_r2('avg(tip_amount)')} AS avg_tip_amount
FROM silver GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1"""

MONTHLY_AVG_FARE_SQL = f"""
SELECT year, month, {_r2('avg(fare_amount)')} AS avg_fare_amount
FROM silver GROUP BY 1, 2 ORDER BY 1, 2"""

HOURLY_TOTAL_PASSENGERS_SQL = f"""
SELECT {_HOUR} AS hour, sum(passenger_count) AS total_passengers
FROM silver GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1"""

TOP_HOURS_BY_OCCUPANCY_SQL = f"""
SELECT {_HOUR} AS hour, CAST(count(*) AS BIGINT) AS total_trips,
       sum(passenger_count) AS total_passengers,
       {_r2('avg(passenger_count)')} AS avg_passengers_per_trip
FROM silver GROUP BY 1 ORDER BY 4 DESC NULLS LAST, 1 LIMIT 5"""

PAID_TRIPS_WITHOUT_PASSENGERS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_trips,
       CAST(sum(CASE WHEN passenger_count IS NULL OR passenger_count = 0 THEN 1 ELSE 0 END) AS BIGINT)
         AS invalid_passenger_trips
FROM silver WHERE total_amount > 0"""

PASSENGER_QUALITY_PROFILE_SQL = """
SELECT CASE WHEN passenger_count IS NULL THEN 'NULL' WHEN passenger_count = 0 THEN 'ZERO'
            ELSE 'VALIDOS' END AS passenger_status,
       CAST(count(*) AS BIGINT) AS total_trips
FROM silver GROUP BY 1"""
