"""Revenue, demand, duration and data-quality analyses, each run from the delivered tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.jobs.common import flat_rows, silver_rows
from ridelake.plans import analytics as a
from ridelake.plans import demand, repeats
from ridelake.plans import quality as q
from ridelake.session import checkpoint_root, prepare
from ridelake.sources import trips


def monthly_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """One summary row per month: trips, measure sums and mean duration."""
    return a.monthly_kpis(flat_rows(spark, source_dir))


def payment_mix_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, revenue and share of the month's trips per payment type."""
    return a.payment_mix_by_month(flat_rows(spark, source_dir))


def vendor_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, revenue and mean total per vendor and month."""
    return a.vendor_monthly_revenue(flat_rows(spark, source_dir))


def tip_rate_by_payment_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tips as a share of fares per payment type over all trips."""
    return a.tip_rate_by_payment_type(flat_rows(spark, source_dir))


def hour_of_week_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and mean total per ISO weekday and pickup hour."""
    return a.hour_of_week_demand(flat_rows(spark, source_dir))


def pickup_zone_hourly_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and mean distance per pickup zone and pickup hour."""
    return a.pickup_zone_hourly_demand(flat_rows(spark, source_dir))


def top_zone_pairs_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten busiest pickup-to-dropoff zone pairs in each month."""
    return a.top_zone_pairs_by_month(flat_rows(spark, source_dir))


def top_pickup_zones_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten pickup zones with most trips in each month, with revenue."""
    return a.top_pickup_zones_by_month(flat_rows(spark, source_dir))


def fare_component_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver trips whose total disagrees with the sum of its parts by over a cent."""
    return a.fare_component_mismatch(silver_rows(spark, source_dir))


def refund_trips_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: trips, negative and zero totals, and the refunded amount."""
    return a.refund_trips_by_month(flat_rows(spark, source_dir))


def negative_duration_trips_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: trips with negative, missing or over-a-day durations."""
    return a.negative_duration_trips_by_month(flat_rows(spark, source_dir))


def airport_trips_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: trips charged an airport fee, fees collected, unknown fees."""
    return a.airport_trips_by_month(silver_rows(spark, source_dir))


def rate_code_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and mean fare per rate code and month, unknown codes included."""
    return a.rate_code_profile(silver_rows(spark, source_dir))


def surcharge_revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: sums of each surcharge, tax and toll."""
    return a.surcharge_revenue_by_month(silver_rows(spark, source_dir))


def zone_flow_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, mean duration and mean fare for every zone pair over the whole period."""
    return a.zone_flow_matrix(flat_rows(spark, source_dir))


def monthly_distinct_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distinct pickup zones, dropoff zones and zone pairs per month."""
    return a.monthly_distinct_zones(flat_rows(spark, source_dir))


def duration_median_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact lower median trip duration per stored pickup hour."""
    return a.duration_median_by_hour(flat_rows(spark, source_dir))


def _raw(spark: SparkSession, source_dir: str):
    prepare(spark, source_dir)
    return trips.read_current(spark, source_dir), trips.read_legacy(spark, source_dir)


def dedup_report_by_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivery file: rows, distinct conformed rows and rows without a pickup."""
    return q.dedup_report_by_file(*_raw(spark, source_dir))


def late_records_by_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivery file: pickups before and after the file's delivery month."""
    return q.late_records_by_file(*_raw(spark, source_dir))


def column_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivery file and contract column: rows and NULLs after conforming."""
    return q.column_null_profile(*_raw(spark, source_dir))


def store_and_forward_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of raw rows held in the vehicle before sending, per format and vendor."""
    return q.store_and_forward_share(*_raw(spark, source_dir))


def cross_format_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per pickup month: distinct legacy trips and those also delivered by the current exporter."""
    return q.cross_format_duplicates(*_raw(spark, source_dir))


def conflicting_trip_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips that silver holds more than once with differing details, which reports count twice."""
    return q.conflicting_trip_versions(silver_rows(spark, source_dir))


def peak_trips_under_way_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most trips under way at once on each day, and when that was reached."""
    checkpoint_root(spark)
    return demand.peak_trips_by_day(silver_rows(spark, source_dir))


def near_repeat_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips that silver probably holds twice, as seconds or cents differ."""
    return repeats.near_repeats(silver_rows(spark, source_dir))
