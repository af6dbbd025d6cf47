"""Gold models over silver trips: three dimensions, the star fact and the flat fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.contract import DROPOFF, FACT_MEASURES, PICKUP
from ridelake.functions.expressions import surrogate_key
from ridelake.operators.dimensional import distinct_over_roles, distinct_values, keyed, lookup

FACT_COLUMNS = [
    "vendor_id", "pickup_datetime_sk", "pickup_location_sk", "dropoff_location_sk", "payment_sk",
    PICKUP, DROPOFF, *FACT_MEASURES, "year", "month",
]

FLAT_COLUMNS = [
    "vendor_id", PICKUP, DROPOFF, "pickup_location_id", "dropoff_location_id", "payment_type",
    *FACT_MEASURES, "year", "month", "day", "hour",
]


def dim_location(silver: DataFrame) -> DataFrame:
    """Every zone seen at pickup or dropoff (NULL included) with its surrogate key."""
    return keyed(distinct_over_roles(silver, ["pulocationid", "dolocationid"], "location_id"),
                 "location_id", "location_sk")


def dim_datetime(silver: DataFrame) -> DataFrame:
    """Every distinct pickup or dropoff timestamp, untruncated, with calendar parts and key.

    It has a row per distinct timestamp, so it grows with the fact; it is never broadcast.
    """
    base = distinct_over_roles(silver, [PICKUP, DROPOFF], "datetime")
    return base.select(
        "datetime",
        F.year("datetime").alias("year"),
        F.month("datetime").alias("month"),
        F.dayofmonth("datetime").alias("day"),
        F.hour("datetime").alias("hour"),
        surrogate_key("datetime").alias("datetime_sk"),
    )


def dim_payment(silver: DataFrame) -> DataFrame:
    """Every payment type seen (NULL included) with its surrogate key."""
    return keyed(distinct_values(silver, "payment_type"), "payment_type", "payment_sk")


def fact_trips(silver: DataFrame) -> DataFrame:
    """The star fact with surrogate keys hashed inline: one projection, no shuffle.

    Each dimension is built from the same rows and keys hash the natural value, so a lookup would
    return exactly the hash of the row's own value (or NULL); computing it in place gives the same
    table without four joins.
    """
    return silver.select(
        F.col("vendorid").alias("vendor_id"),
        surrogate_key(PICKUP).alias("pickup_datetime_sk"),
        surrogate_key("pulocationid").alias("pickup_location_sk"),
        surrogate_key("dolocationid").alias("dropoff_location_sk"),
        surrogate_key("payment_type").alias("payment_sk"),
        PICKUP, DROPOFF, *FACT_MEASURES, "year", "month",
    )


def with_pickup_key(fact: DataFrame) -> DataFrame:
    """A star fact with the key of its own pickup time."""
    return fact.withColumn("pickup_datetime_sk", surrogate_key(PICKUP))


def fact_trips_joined(silver: DataFrame, dim_loc: DataFrame, dim_dt: DataFrame,
                      dim_pay: DataFrame) -> DataFrame:
    """The star fact by looking keys up in supplied dimensions (two roles for location)."""
    f = lookup(silver, dim_loc, "pulocationid", "location_id", "location_sk", "pickup_location_sk")
    f = lookup(f, dim_loc, "dolocationid", "location_id", "location_sk", "dropoff_location_sk")
    f = lookup(f, dim_dt, PICKUP, "datetime", "datetime_sk", "pickup_datetime_sk")
    f = lookup(f, dim_pay, "payment_type", "payment_type", "payment_sk", "payment_sk")
    return f.withColumnRenamed("vendorid", "vendor_id").select(*FACT_COLUMNS)


def fact_trips_flat(silver: DataFrame) -> DataFrame:
    """The join-free fact: natural keys, six measures and stored calendar parts."""
    return silver.select(
        F.col("vendorid").alias("vendor_id"),
        PICKUP, DROPOFF,
        F.col("pulocationid").alias("pickup_location_id"),
        F.col("dolocationid").alias("dropoff_location_id"),
        "payment_type",
        *FACT_MEASURES,
        "year", "month", "day",
        F.hour(PICKUP).alias("hour"),
    )


# DuckDB reference SQL for the gold models over a relation named ``silver`` (see
# ``ridelake.plans.silver.with_silver``); keys are SHA-256 of the value's text in both engines.
DIM_LOCATION_SQL = """
SELECT location_id, sha256(CAST(location_id AS VARCHAR)) AS location_sk
FROM (SELECT pulocationid AS location_id FROM silver UNION SELECT dolocationid FROM silver) t"""

DIM_PAYMENT_SQL = """
SELECT payment_type, sha256(CAST(payment_type AS VARCHAR)) AS payment_sk
FROM (SELECT DISTINCT payment_type FROM silver) t"""

DIM_DATETIME_SQL = """
SELECT datetime, CAST(year(datetime) AS INTEGER) AS year, CAST(month(datetime) AS INTEGER) AS month,
       CAST(day(datetime) AS INTEGER) AS day, CAST(hour(datetime) AS INTEGER) AS hour,
       sha256(CAST(datetime AS VARCHAR)) AS datetime_sk
FROM (SELECT tpep_pickup_datetime AS datetime FROM silver
      UNION SELECT tpep_dropoff_datetime FROM silver) t"""

FACT_TRIPS_SQL = """
SELECT vendorid AS vendor_id, sha256(CAST(tpep_pickup_datetime AS VARCHAR)) AS pickup_datetime_sk,
       sha256(CAST(pulocationid AS VARCHAR)) AS pickup_location_sk,
       sha256(CAST(dolocationid AS VARCHAR)) AS dropoff_location_sk,
       sha256(CAST(payment_type AS VARCHAR)) AS payment_sk,
       tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, fare_amount,
       tip_amount, tolls_amount, total_amount, year, month
FROM silver"""

FACT_TRIPS_FLAT_SQL = """
SELECT vendorid AS vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime,
       pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id, payment_type,
       passenger_count, trip_distance, fare_amount, tip_amount, tolls_amount, total_amount,
       year, month, day, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour
FROM silver"""
