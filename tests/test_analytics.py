"""Analyses and delivery-file ledgers against DuckDB reference SQL on the delivered tables."""

from __future__ import annotations

import pytest

from ridelake.jobs import analytics as jobs
from ridelake.jobs import lake
from ridelake.plans import analytics as sql
from ridelake.plans import quality as qsql
from ridelake.plans.silver import with_silver
from tests.helpers import assert_same_rows, duck_rows

SILVER_CASES = [
    (jobs.monthly_kpis, sql.MONTHLY_KPIS_SQL),
    (jobs.payment_mix_by_month, sql.PAYMENT_MIX_BY_MONTH_SQL),
    (jobs.vendor_monthly_revenue, sql.VENDOR_MONTHLY_REVENUE_SQL),
    (jobs.tip_rate_by_payment_type, sql.TIP_RATE_BY_PAYMENT_TYPE_SQL),
    (jobs.hour_of_week_demand, sql.HOUR_OF_WEEK_DEMAND_SQL),
    (jobs.pickup_zone_hourly_demand, sql.PICKUP_ZONE_HOURLY_DEMAND_SQL),
    (jobs.top_zone_pairs_by_month, sql.TOP_ZONE_PAIRS_BY_MONTH_SQL),
    (jobs.top_pickup_zones_by_month, sql.TOP_PICKUP_ZONES_BY_MONTH_SQL),
    (jobs.fare_component_mismatch, sql.FARE_COMPONENT_MISMATCH_SQL),
    (jobs.refund_trips_by_month, sql.REFUND_TRIPS_BY_MONTH_SQL),
    (jobs.negative_duration_trips_by_month, sql.NEGATIVE_DURATION_TRIPS_BY_MONTH_SQL),
    (jobs.airport_trips_by_month, sql.AIRPORT_TRIPS_BY_MONTH_SQL),
    (jobs.rate_code_profile, sql.RATE_CODE_PROFILE_SQL),
    (jobs.surcharge_revenue_by_month, sql.SURCHARGE_REVENUE_BY_MONTH_SQL),
    (jobs.zone_flow_matrix, sql.ZONE_FLOW_MATRIX_SQL),
    (jobs.monthly_distinct_zones, sql.MONTHLY_DISTINCT_ZONES_SQL),
    (jobs.duration_median_by_hour, sql.DURATION_MEDIAN_BY_HOUR_SQL),
    (lake.daily_trip_counts, sql.DAILY_TRIP_COUNTS_SQL),
]

RAW_CASES = [
    (jobs.dedup_report_by_file, qsql.DEDUP_REPORT_BY_FILE_SQL),
    (jobs.late_records_by_file, qsql.LATE_RECORDS_BY_FILE_SQL),
    (jobs.column_null_profile, qsql.COLUMN_NULL_PROFILE_SQL),
    (jobs.store_and_forward_share, qsql.STORE_AND_FORWARD_SHARE_SQL),
    (jobs.cross_format_duplicates, qsql.CROSS_FORMAT_DUPLICATES_SQL),
]


@pytest.mark.parametrize("job,ref", SILVER_CASES, ids=[c[0].__name__ for c in SILVER_CASES])
def test_analysis_matches_duckdb(spark, small_dir, job, ref):
    actual = job(spark, small_dir)
    expected = duck_rows(small_dir, with_silver(ref))
    assert actual.columns == list(expected.columns)
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("job,ref", RAW_CASES, ids=[c[0].__name__ for c in RAW_CASES])
def test_file_ledger_matches_duckdb(spark, small_dir, job, ref):
    actual = job(spark, small_dir)
    expected = duck_rows(small_dir, ref)
    assert actual.columns == list(expected.columns)
    assert_same_rows(actual, expected)


def test_lower_median_keeps_groups_without_values(spark):
    rows = [(1, 5.0), (1, 1.0), (1, 3.0), (1, 2.0), (2, None), (3, -1.0)]
    df = spark.createDataFrame(rows, "hour int, duration double")
    out = {r["hour"]: (r["trips"], r["median"]) for r in
           sql.lower_quantile(df, ["hour"], "duration", 0.5, "trips", "median").collect()}
    assert out == {1: (4, 2.0), 2: (0, None), 3: (1, -1.0)}
