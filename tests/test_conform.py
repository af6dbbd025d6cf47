"""Conforming drifting inputs to the trip contract, on small rows built here (made up for the
tests, including odd values)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from ridelake.contract import TRIP_COLUMN_NAMES, TRIP_SCHEMA
from ridelake.operators.conform import DuplicateColumnError, conform


def test_text_numbers_convert_only_when_they_spell_a_number(spark):
    rows = [("1,50",), (" 2.5 ",), ("n/a",), ("",), (None,), ("1e3",), ("-0.75",),
            ("12abc",), ("1.5d",), ("Infinity",), ("éé long junk message",), ("\t3\n",)]
    df = spark.createDataFrame(rows, "tip_amount string")
    got = [r["tip_amount"] for r in conform(df).collect()]
    assert got == [None, 2.5, None, None, None, 1000.0, -0.75, None, None, None, None, 3.0]


def test_bigint_columns_take_only_exact_values(spark):
    rows = [(1.0, "7", 3), (1.9, "7.0", 4), (float("nan"), "7.5", 5), (1e30, " 8 ", None),
            (-2.0, "x", 6), (float("inf"), "9223372036854775807", 7)]
    df = spark.createDataFrame(rows, "VendorID double, PULocationID string, DOLOCATIONID int")
    got = [(r["vendorid"], r["pulocationid"], r["dolocationid"]) for r in conform(df).collect()]
    assert got == [(1, 7, 3), (None, 7, 4), (None, None, 5), (None, 8, None), (-2, None, 6),
                   (None, 9223372036854775807, 7)]


def test_names_match_case_insensitively_and_missing_columns_are_typed_nulls(spark):
    df = spark.createDataFrame([(5, 2.5, "x")], "PAYMENT_TYPE int, Airport_fee double, extra_col string")
    out = conform(df)
    assert out.schema == TRIP_SCHEMA
    row = out.collect()[0]
    assert row["payment_type"] == 5 and row["airport_fee"] == 2.5
    assert all(row[c] is None for c in TRIP_COLUMN_NAMES if c not in ("payment_type", "airport_fee"))


def test_timestamps_keep_their_wall_clock_value(spark):
    ts = dt.datetime(2023, 3, 12, 2, 30, 0, 123000)
    df = spark.createDataFrame([(ts,)], T.StructType([T.StructField("TPEP_PICKUP_DATETIME",
                                                                    T.TimestampNTZType())]))
    row = conform(df).collect()[0]
    assert row["tpep_pickup_datetime"] == ts


def test_names_that_clash_after_lower_casing_are_refused(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "airport_fee double, Airport_fee double")
    with pytest.raises(DuplicateColumnError):
        conform(df)


def test_same_trip_in_both_formats_conforms_to_equal_rows(spark):
    when = dt.datetime(2023, 1, 15, 8, 0)
    current = spark.createDataFrame(
        [(1, when, when, 1.0, 2.0, 1.0, "N", 10, 20, 1, 10.0, 0.5, 0.5, 2.0, 0.0, 1.0, 14.0,
          None, None, "f.parquet")],
        "VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz,"
        " passenger_count double, trip_distance double, RatecodeID double,"
        " store_and_fwd_flag string, PULocationID bigint, DOLocationID bigint, payment_type bigint,"
        " fare_amount double, extra double, mta_tax double, tip_amount double,"
        " tolls_amount double, improvement_surcharge double, total_amount double,"
        " congestion_surcharge double, Airport_fee double, source_file string")
    legacy = spark.createDataFrame(
        [(when, when, 1, 10, 20, 1, 2.0, 1, "Y", 1, 10.0, 0.5, 0.5, " 2.0 ", 0.0, 1.0, 14.0,
          None, "g_legacy_0.parquet")],
        "TPEP_PICKUP_DATETIME timestamp_ntz, TPEP_DROPOFF_DATETIME timestamp_ntz, VENDORID int,"
        " PULOCATIONID int, DOLOCATIONID int, PASSENGER_COUNT bigint, TRIP_DISTANCE double,"
        " RATECODEID bigint, STORE_AND_FWD_FLAG string, PAYMENT_TYPE bigint, FARE_AMOUNT double,"
        " EXTRA double, MTA_TAX double, TIP_AMOUNT string, TOLLS_AMOUNT double,"
        " IMPROVEMENT_SURCHARGE double, TOTAL_AMOUNT double, EHAIL_FEE double, SOURCE_FILE string")
    assert conform(current).collect() == conform(legacy).collect()
