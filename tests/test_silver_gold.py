"""Silver and gold models against DuckDB reference SQL and their own invariants."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ridelake.contract import DROPOFF, PICKUP, SILVER_COLUMN_NAMES, SILVER_SCHEMA, TRIP_COLUMNS
from ridelake.jobs import lake
from ridelake.jobs.common import conformed_rows, silver_rows
from ridelake.plans import checks, gold, reports, silver
from ridelake.plans.silver import SILVER_TRIPS_SQL
from tests.helpers import assert_same_rows, duck_rows


def test_silver_matches_duckdb(spark, small_dir):
    actual = silver_rows(spark, small_dir)
    assert actual.schema.simpleString() == SILVER_SCHEMA.simpleString()
    expected = duck_rows(small_dir, SILVER_TRIPS_SQL)
    assert_same_rows(actual.select(*SILVER_COLUMN_NAMES), expected[SILVER_COLUMN_NAMES])


def test_surrogate_keys_hash_text_forms(spark):
    df = spark.createDataFrame(
        [(1, dt.datetime(2023, 5, 1, 8, 0))], "v bigint, t timestamp").select(
        F.sha2(F.col("v").cast("string"), 256).alias("k1"),
        F.sha2(F.col("t").cast("string"), 256).alias("k2"))
    k1, k2 = df.collect()[0]
    assert k1 == "6b86b273ff34fce19d6b804eff5a3f5747ada4eaa22f1d49c01e52ddb7875b4b"
    assert k2 == "4bb2c6cf25a92b6577d7ef99b5d7941e079a5f216d4cc6cf5f27be82fddb0e01"


def test_dimensions_are_unique_and_include_null(spark, small_dir):
    silver = silver_rows(spark, small_dir)
    for dim, key in [(gold.dim_location(silver), "location_id"),
                     (gold.dim_datetime(silver), "datetime"),
                     (gold.dim_payment(silver), "payment_type")]:
        assert dim.count() == dim.select(key).distinct().count()
    loc = gold.dim_location(silver)
    has_null = silver.where(F.col("pulocationid").isNull() | F.col("dolocationid").isNull()).count()
    assert loc.where(F.col("location_id").isNull()).count() == (1 if has_null else 0)


def test_joined_fact_equals_inline_fact(spark, small_dir):
    silver = silver_rows(spark, small_dir)
    inline = gold.fact_trips(silver)
    joined = gold.fact_trips_joined(silver, gold.dim_location(silver), gold.dim_datetime(silver),
                                    gold.dim_payment(silver))
    assert inline.columns == joined.columns
    assert inline.exceptAll(joined).count() == 0 and joined.exceptAll(inline).count() == 0


def test_inline_fact_needs_no_shuffle(spark, small_dir):
    silver = silver_rows(spark, small_dir)
    exchanges = silver._jdf.queryExecution().executedPlan().toString().count("Exchange")
    fact = gold.fact_trips(silver)
    # The deduplication of silver is the only exchange; computing the keys adds none.
    assert fact._jdf.queryExecution().executedPlan().toString().count("Exchange") == exchanges


def test_key_integrity_and_star_answers(spark, small_dir):
    silver = silver_rows(spark, small_dir)
    fact, flat = gold.fact_trips(silver), gold.fact_trips_flat(silver)
    integrity = checks.dimension_key_integrity(fact, gold.dim_location(silver),
                                               gold.dim_datetime(silver), gold.dim_payment(silver))
    for r in integrity.collect():
        assert r["orphan_keys"] == 0 and r["duplicate_dim_keys"] == 0
        assert r["fact_rows"] == silver.count()
    star = checks.star_hourly_trips(fact, gold.dim_datetime(silver))
    direct = flat.groupBy("year", "month", "hour").agg(F.count(F.lit(1)).alias("trips"))
    assert_same_rows(star, direct)


def test_paired_reports_agree(spark, small_dir):
    silver = silver_rows(spark, small_dir)
    fact, flat = gold.fact_trips(silver), gold.fact_trips_flat(silver)
    assert_same_rows(reports.monthly_avg_total(fact),
                     reports.monthly_avg_total_from_timestamp(fact), ordered=True)
    assert_same_rows(reports.hourly_avg_passengers(fact),
                     reports.hourly_avg_passengers_flat(flat), ordered=True)


def test_paid_trips_report_on_empty_input(spark, small_dir):
    fact = gold.fact_trips(silver_rows(spark, small_dir)).where(F.lit(False))
    assert reports.paid_trips_without_passengers(fact).collect()[0] == (0, None)


def test_layer_reconciliation_balances(spark, small_dir):
    r = lake.layer_row_reconciliation(spark, small_dir).collect()[0]
    assert r["raw_rows"] - r["null_pickup_rows"] - r["merged_rows"] == r["silver_rows"]
    assert r["facts_match"]


def test_rows_for_writing_take_one_shuffle_and_merge_the_same_repeats(spark, small_dir):
    rows = conformed_rows(spark, small_dir)
    laid = silver.clean_by(rows.unionByName(rows), ["year", "month"], rows_per_piece=100)
    assert laid._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    expected = silver.clean(rows)
    assert laid.columns == expected.columns
    assert laid.exceptAll(expected).count() == 0 and expected.exceptAll(laid).count() == 0


def test_pieces_for_writing_are_dealt_out_evenly(spark):
    # 40 days of 100 trips each: without numbering them, some tasks would get several days and others none.
    rows = spark.range(4000).select(
        *[F.col("id").cast(t).alias(n) if n not in (PICKUP, DROPOFF) else
          F.timestamp_seconds(F.floor(F.col("id") / 100) * 86400 + F.col("id") % 100).alias(n)
          for n, t in TRIP_COLUMNS])
    laid = silver.clean_by(rows, ["year", "month", "day"], rows_per_piece=100)
    sizes = [r["count"] for r in laid.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 4000 and max(sizes) <= 200


def test_key_integrity_counts_faults_without_a_join(spark):
    fact = spark.createDataFrame(
        [("t1", "a", "b", None), ("t1", "x", "b", "p"), ("t2", "a", "b", "p")],
        "pickup_datetime_sk string, pickup_location_sk string, dropoff_location_sk string, payment_sk string")

    def dim(name, *keys):
        return spark.createDataFrame([(k,) for k in keys], f"{name}_sk string")

    found = checks.dimension_key_integrity(fact, dim("location", "a", "b", "b", None),
                                           dim("datetime", "t1"), dim("payment", "p", None, None))
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(tuple(r) for r in found.collect()) == [
        ("dropoff_location_sk", 3, 0, 0, 1), ("payment_sk", 3, 1, 0, 0),
        ("pickup_datetime_sk", 3, 0, 1, 0), ("pickup_location_sk", 3, 0, 1, 1)]
