"""The thirteen reports against DuckDB reference SQL on the delivered tables."""

from __future__ import annotations

import pytest

from ridelake.jobs import reports as jobs
from ridelake.plans import reports as sql
from ridelake.plans.silver import with_silver
from tests.helpers import assert_same_rows, duck_rows

# (job, reference SQL, ordered?, indexes of rounded columns)
CASES = [
    (jobs.monthly_avg_total_from_timestamp, sql.MONTHLY_AVG_TOTAL_FROM_TIMESTAMP_SQL, True, (2,)),
    (jobs.monthly_avg_total, sql.MONTHLY_AVG_TOTAL_SQL, True, (2,)),
    (jobs.hourly_avg_passengers, sql.HOURLY_AVG_PASSENGERS_SQL, True, (1,)),
    (jobs.hourly_avg_passengers_flat, sql.HOURLY_AVG_PASSENGERS_SQL, True, (1,)),
    (jobs.monthly_trip_value, sql.MONTHLY_TRIP_VALUE_SQL, True, (3,)),
    (jobs.monthly_revenue_per_distance, sql.MONTHLY_REVENUE_PER_DISTANCE_SQL, True, (4,)),
    (jobs.hourly_avg_duration, sql.HOURLY_AVG_DURATION_SQL, True, (1,)),
    (jobs.hourly_avg_tip, sql.HOURLY_AVG_TIP_SQL, False, (1,)),
    (jobs.monthly_avg_fare, sql.MONTHLY_AVG_FARE_SQL, True, (2,)),
    (jobs.hourly_total_passengers, sql.HOURLY_TOTAL_PASSENGERS_SQL, False, ()),
    (jobs.top_hours_by_occupancy, sql.TOP_HOURS_BY_OCCUPANCY_SQL, True, (3,)),
    (jobs.paid_trips_without_passengers, sql.PAID_TRIPS_WITHOUT_PASSENGERS_SQL, False, ()),
    (jobs.passenger_quality_profile, sql.PASSENGER_QUALITY_PROFILE_SQL, False, ()),
]


@pytest.mark.parametrize("job,ref,ordered,rounded", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_duckdb(spark, small_dir, job, ref, ordered, rounded):
    actual = job(spark, small_dir)
    expected = duck_rows(small_dir, with_silver(ref))
    assert actual.columns == list(expected.columns)
    assert_same_rows(actual, expected, ordered=ordered, rounded=rounded)


def test_passenger_labels_add_up_to_fact_rows(spark, small_dir):
    from ridelake.jobs.common import fact_rows
    total = sum(r["total_trips"] for r in jobs.passenger_quality_profile(spark, small_dir).collect())
    assert total == fact_rows(spark, small_dir).count()
