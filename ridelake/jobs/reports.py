"""The thirteen standing questions, each answered from the delivered tables.

Jobs derive the facts in the same plan (a projection of silver), so each answer needs one
deduplication shuffle and one small aggregation; over a published fact the same report functions
in ``ridelake.plans.reports`` apply directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.jobs.common import fact_rows, flat_rows
from ridelake.plans import reports as r


def monthly_avg_total_from_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean total amount per trip for each pickup month, month taken from the timestamp."""
    return r.monthly_avg_total_from_timestamp(fact_rows(spark, source_dir))


def monthly_avg_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean total amount per trip for each stored (year, month) of the star fact."""
    return r.monthly_avg_total(fact_rows(spark, source_dir))


def hourly_avg_passengers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean passengers per pickup hour in May 2023, hour taken from the timestamp."""
    return r.hourly_avg_passengers(fact_rows(spark, source_dir))


def hourly_avg_passengers_flat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean passengers per stored hour in May 2023, from the flat fact."""
    return r.hourly_avg_passengers_flat(flat_rows(spark, source_dir))


def monthly_trip_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, rounded mean total and that mean divided again by trips, per month."""
    return r.monthly_trip_value(fact_rows(spark, source_dir))


def monthly_revenue_per_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summed total, summed distance and their rounded ratio, per month."""
    return r.monthly_revenue_per_distance(fact_rows(spark, source_dir))


def hourly_avg_duration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean trip minutes per pickup hour, negative durations included."""
    return r.hourly_avg_duration(fact_rows(spark, source_dir))


def hourly_avg_tip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean tip per pickup hour over all payment types, highest first."""
    return r.hourly_avg_tip(fact_rows(spark, source_dir))


def monthly_avg_fare(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean fare per stored month, chronological."""
    return r.monthly_avg_fare(fact_rows(spark, source_dir))


def hourly_total_passengers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passenger sum per pickup hour, highest first."""
    return r.hourly_total_passengers(fact_rows(spark, source_dir))


def top_hours_by_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five pickup hours with the highest rounded mean passengers."""
    return r.top_hours_by_occupancy(fact_rows(spark, source_dir))


def paid_trips_without_passengers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Among trips with a positive total, how many record no passengers."""
    return r.paid_trips_without_passengers(fact_rows(spark, source_dir))


def passenger_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per passenger-count label: 'NULL', 'ZERO' or 'VALIDOS'."""
    return r.passenger_quality_profile(fact_rows(spark, source_dir))
