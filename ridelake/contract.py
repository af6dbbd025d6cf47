"""The trip contract: the 18 columns every delivered file is conformed to, in order."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    StructType,
    TimestampType,
)

# Contract columns in output order with their Spark types.
TRIP_COLUMNS = [
    ("vendorid", LongType()),
    ("pulocationid", LongType()),
    ("dolocationid", LongType()),
    ("payment_type", LongType()),
    ("tpep_pickup_datetime", TimestampType()),
    ("tpep_dropoff_datetime", TimestampType()),
    ("passenger_count", DoubleType()),
    ("trip_distance", DoubleType()),
    ("ratecodeid", DoubleType()),
    ("fare_amount", DoubleType()),
    ("extra", DoubleType()),
    ("mta_tax", DoubleType()),
    ("tip_amount", DoubleType()),
    ("tolls_amount", DoubleType()),
    ("improvement_surcharge", DoubleType()),
    ("total_amount", DoubleType()),
    ("congestion_surcharge", DoubleType()),
    ("airport_fee", DoubleType()),
]

TRIP_SCHEMA = StructType([StructField(n, t, True) for n, t in TRIP_COLUMNS])
TRIP_COLUMN_NAMES = [n for n, _ in TRIP_COLUMNS]

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# Silver adds calendar parts of the pickup and is laid out by them.
SILVER_PARTITIONS = ["year", "month", "day"]
SILVER_SCHEMA = StructType(
    TRIP_SCHEMA.fields + [StructField(n, IntegerType(), True) for n in SILVER_PARTITIONS]
)
SILVER_COLUMN_NAMES = TRIP_COLUMN_NAMES + SILVER_PARTITIONS

# Both facts are laid out by pickup year and month.
FACT_PARTITIONS = ["year", "month"]

# Six measures carried by both facts.
FACT_MEASURES = [
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "total_amount",
]

# Columns the silver table promises to its consumers, with their type names.
PROMISED_SILVER_COLUMNS = [
    ("vendorid", "bigint"),
    ("passenger_count", "double"),
    ("total_amount", "double"),
    ("tpep_pickup_datetime", "timestamp"),
    ("tpep_dropoff_datetime", "timestamp"),
]

# Catalog names of the published tables.
SILVER_TABLE = "silver.yellow_taxi"
FACT_TABLE = "gold.fact_trips"
FLAT_TABLE = "gold.fact_trips_flat"
DIM_LOCATION_TABLE = "gold.dim_location"
DIM_DATETIME_TABLE = "gold.dim_datetime"
DIM_PAYMENT_TABLE = "gold.dim_payment"
