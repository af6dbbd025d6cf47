"""Gold models, conforming and re-sent-file plans against DuckDB reference SQL."""

from __future__ import annotations

from ridelake.contract import SILVER_COLUMN_NAMES
from ridelake.jobs.common import silver_rows
from ridelake.jobs.redelivery import _inputs
from ridelake.plans import gold, redelivery
from ridelake.plans.silver import (
    CONFORMED_CURRENT_SQL,
    CONFORMED_LEGACY_SQL,
    conform_current,
    conform_legacy,
    with_silver,
)
from ridelake.sources import trips
from ridelake.streaming.trips import MONTHLY_REVENUE_SQL
from tests.helpers import assert_same_rows, duck_rows


def _check(actual, expected):
    assert actual.columns == list(expected.columns)
    assert_same_rows(actual, expected)


def test_conforming_matches_duckdb(spark, small_dir):
    _check(conform_current(trips.read_current(spark, small_dir)),
           duck_rows(small_dir, CONFORMED_CURRENT_SQL))
    _check(conform_legacy(trips.read_legacy(spark, small_dir)),
           duck_rows(small_dir, CONFORMED_LEGACY_SQL))


def test_gold_models_match_duckdb(spark, small_dir):
    silver = silver_rows(spark, small_dir)
    for plan, sql in [(gold.dim_location(silver), gold.DIM_LOCATION_SQL),
                      (gold.dim_payment(silver), gold.DIM_PAYMENT_SQL),
                      (gold.dim_datetime(silver), gold.DIM_DATETIME_SQL),
                      (gold.fact_trips(silver), gold.FACT_TRIPS_SQL),
                      (gold.fact_trips_flat(silver), gold.FACT_TRIPS_FLAT_SQL)]:
        _check(plan, duck_rows(small_dir, with_silver(sql)))


def test_monthly_revenue_end_state_matches_duckdb(spark, small_dir):
    from pyspark.sql import functions as F
    silver = silver_rows(spark, small_dir)
    plan = silver.groupBy("year", "month").agg(F.count(F.lit(1)).alias("trips"),
                                               F.sum("total_amount").alias("revenue"))
    _check(plan, duck_rows(small_dir, with_silver(MONTHLY_REVENUE_SQL)))


def test_redelivery_plans_match_duckdb(spark, small_dir):
    current, legacy, redeliveries = _inputs(spark, small_dir)
    applied = redelivery.applied_silver(current, legacy, redeliveries)
    _check(applied.select(*SILVER_COLUMN_NAMES), duck_rows(small_dir, redelivery.APPLIED_SILVER_SQL))
    _check(redelivery.change_report(current, redeliveries),
           duck_rows(small_dir, redelivery.CHANGE_REPORT_SQL))
