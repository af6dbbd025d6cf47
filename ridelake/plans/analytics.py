"""Revenue, demand and duration analyses over silver trips and the flat fact.

Every analysis is a grouped aggregate that Spark computes with a map-side partial step, so the
skewed pickup zone (about a tenth of all trips) or a hot month is pre-aggregated inside each task
before any shuffle. Rankings and shares run over the aggregated rows, whose count is bounded by the
key domain (months x zones x zones at most), never over trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.contract import DROPOFF, PICKUP
from ridelake.functions.expressions import duration_minutes, safe_divide


def _one():
    return F.lit(1)


def _duration() -> F.Column:
    return duration_minutes(PICKUP, DROPOFF)


def monthly_kpis(flat: DataFrame) -> DataFrame:
    """One row per stored month: trips, sums of the measures and mean duration, unrounded."""
    return flat.groupBy("year", "month").agg(
        F.count(_one()).alias("trips"),
        F.sum("passenger_count").alias("passengers"),
        F.sum("trip_distance").alias("distance"),
        F.sum("fare_amount").alias("fare"),
        F.sum("tip_amount").alias("tips"),
        F.sum("tolls_amount").alias("tolls"),
        F.sum("total_amount").alias("revenue"),
        F.avg(_duration()).alias("avg_duration_minutes"),
    )


def payment_mix_by_month(flat: DataFrame) -> DataFrame:
    """Trips, revenue and share of the month's trips per payment type (NULL its own group)."""
    per_type = flat.groupBy("year", "month", "payment_type").agg(
        F.count(_one()).alias("trips"), F.sum("total_amount").alias("revenue"))
    month = Window.partitionBy("year", "month")
    return per_type.withColumn("trip_share", F.col("trips") / F.sum("trips").over(month))


def vendor_monthly_revenue(flat: DataFrame) -> DataFrame:
    return flat.groupBy("year", "month", "vendor_id").agg(
        F.count(_one()).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.avg("total_amount").alias("avg_total_amount"),
    )


def tip_rate_by_payment_type(flat: DataFrame) -> DataFrame:
    """Tips as a share of fares per payment type, refunds included as they are."""
    agg = flat.groupBy("payment_type").agg(
        F.count(_one()).alias("trips"),
        F.sum("tip_amount").alias("tips"),
        F.sum("fare_amount").alias("fares"),
    )
    return agg.withColumn("tip_rate", safe_divide(F.col("tips"), F.col("fares")))


def hour_of_week_demand(flat: DataFrame) -> DataFrame:
    """Trips and mean total per ISO weekday (1 = Monday) and stored pickup hour."""
    return (flat.groupBy((F.weekday(PICKUP) + 1).alias("day_of_week"), "hour")
            .agg(F.count(_one()).alias("trips"), F.avg("total_amount").alias("avg_total_amount")))


def pickup_zone_hourly_demand(flat: DataFrame) -> DataFrame:
    return flat.groupBy("pickup_location_id", "hour").agg(
        F.count(_one()).alias("trips"), F.avg("trip_distance").alias("avg_distance"))


def top_zone_pairs_by_month(flat: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest (pickup, dropoff) pairs per month, ties by ascending zone IDs, NULL first."""
    pairs = flat.groupBy("year", "month", "pickup_location_id", "dropoff_location_id").agg(
        F.count(_one()).alias("trips"))
    order = Window.partitionBy("year", "month").orderBy(
        F.col("trips").desc(), F.col("pickup_location_id").asc_nulls_first(),
        F.col("dropoff_location_id").asc_nulls_first())
    ranked = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("year", "month", F.col("rank").cast("int"), "pickup_location_id",
                         "dropoff_location_id", "trips")


def top_pickup_zones_by_month(flat: DataFrame, k: int = 10) -> DataFrame:
    """The k pickup zones with most trips per month, with revenue; ties by zone, NULL first."""
    zones = flat.groupBy("year", "month", "pickup_location_id").agg(
        F.count(_one()).alias("trips"), F.sum("total_amount").alias("revenue"))
    order = Window.partitionBy("year", "month").orderBy(
        F.col("trips").desc(), F.col("pickup_location_id").asc_nulls_first())
    ranked = zones.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("year", "month", F.col("rank").cast("int"), "pickup_location_id",
                         "trips", "revenue")


# Charged parts whose sum should equal the total amount.
FARE_PARTS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
              "improvement_surcharge", "congestion_surcharge", "airport_fee"]


def fare_component_mismatch(silver: DataFrame, tolerance: float = 0.01 + 1e-9) -> DataFrame:
    """Trips whose total differs from the sum of its parts (NULL parts as 0) by over a cent."""
    parts = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in FARE_PARTS[1:]),
                F.coalesce(F.col(FARE_PARTS[0]), F.lit(0.0)))
    out = silver.withColumn("parts_sum", parts).withColumn(
        "difference", F.col("total_amount") - F.col("parts_sum"))
    return out.where(F.col("total_amount").isNotNull() &
                     (F.abs(F.col("difference")) > F.lit(tolerance)))


def refund_trips_by_month(flat: DataFrame) -> DataFrame:
    total = F.col("total_amount")
    return flat.groupBy("year", "month").agg(
        F.count(_one()).alias("trips"),
        F.count_if(total < 0).alias("negative_trips"),
        F.sum(F.when(total < 0, total)).alias("refund_amount"),
        F.count_if(total == 0).alias("zero_trips"),
    )


def negative_duration_trips_by_month(flat: DataFrame) -> DataFrame:
    d = _duration()
    return flat.groupBy("year", "month").agg(
        F.count(_one()).alias("trips"),
        F.count_if(d < 0).alias("negative_duration_trips"),
        F.count_if(F.col(DROPOFF).isNull()).alias("missing_dropoff_trips"),
        F.count_if(d > 1440).alias("over_day_trips"),
    )


def airport_trips_by_month(silver: DataFrame) -> DataFrame:
    fee = F.col("airport_fee")
    return silver.groupBy("year", "month").agg(
        F.count(_one()).alias("trips"),
        F.count_if(fee > 0).alias("airport_trips"),
        F.sum(fee).alias("airport_fees"),
        F.count_if(fee.isNull()).alias("unknown_fee_trips"),
    )


def rate_code_profile(silver: DataFrame) -> DataFrame:
    return silver.groupBy("year", "month", "ratecodeid").agg(
        F.count(_one()).alias("trips"), F.avg("fare_amount").alias("avg_fare_amount"))


SURCHARGES = ["extra", "mta_tax", "improvement_surcharge", "congestion_surcharge", "airport_fee",
              "tolls_amount"]


def surcharge_revenue_by_month(silver: DataFrame) -> DataFrame:
    return silver.groupBy("year", "month").agg(*[F.sum(c).alias(c) for c in SURCHARGES])


def zone_flow_matrix(flat: DataFrame) -> DataFrame:
    return flat.groupBy("pickup_location_id", "dropoff_location_id").agg(
        F.count(_one()).alias("trips"),
        F.avg(_duration()).alias("avg_duration_minutes"),
        F.avg("fare_amount").alias("avg_fare_amount"),
    )


def monthly_distinct_zones(flat: DataFrame) -> DataFrame:
    """Exact distinct pickup zones, dropoff zones and zone pairs per month.

    Trips first reduce to distinct (month, pickup, dropoff) with a partial aggregate, bounded by
    months x zones x zones; the three distinct counts then run over that small set instead of
    expanding every trip three times.
    """
    pu, do = F.col("pickup_location_id"), F.col("dropoff_location_id")
    pairs = flat.select("year", "month", "pickup_location_id", "dropoff_location_id").distinct()
    return pairs.groupBy("year", "month").agg(
        F.count_distinct(pu).alias("pickup_zones"),
        F.count_distinct(do).alias("dropoff_zones"),
        F.count(F.when(pu.isNotNull() & do.isNotNull(), _one())).alias("zone_pairs"),
    )


def lower_quantile(df: DataFrame, group: list[str], value: str, q: float,
                   count_name: str, out_name: str) -> DataFrame:
    """Exact lower q-quantile of ``value`` per group: the smallest v with at least q of the
    non-NULL values <= v. Every group present gets a row; one with no value has count 0 and a
    NULL quantile.

    Values are first counted per (group, value) with a partial aggregate, so each group's window
    holds one row per distinct value rather than one per trip.
    """
    counts = df.groupBy(*group, value).agg(F.count(_one()).alias("__n"))
    groups = counts.select(*group).distinct()
    values = counts.where(F.col(value).isNotNull())
    by_value = Window.partitionBy(*group).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*group)
    cum = (values.withColumn("__cum", F.sum("__n").over(by_value))
           .withColumn("__total", F.sum("__n").over(whole)))
    hit = cum.where(F.col("__cum") >= F.lit(q) * F.col("__total"))
    found = hit.groupBy(*group).agg(
        F.first("__total").alias(count_name), F.min(value).alias(out_name))
    return (groups.join(found, group, "left")
            .select(*group, F.coalesce(F.col(count_name), F.lit(0)).cast("bigint")
                    .alias(count_name), out_name))


def duration_median_by_hour(flat: DataFrame) -> DataFrame:
    """Exact lower median of trip minutes per stored hour, negative durations included."""
    d = flat.select("hour", _duration().alias("duration"))
    return lower_quantile(d, ["hour"], "duration", 0.5, "trips", "median_duration_minutes")


# DuckDB reference SQL for the analyses, over a relation named ``silver`` (see
# ``ridelake.plans.silver.with_silver``); the flat fact's columns are silver's under other names.
_MINUTES = "(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60.0)"
_HOUR = "CAST(hour(tpep_pickup_datetime) AS INTEGER)"

MONTHLY_KPIS_SQL = f"""
SELECT year, month, CAST(count(*) AS BIGINT) AS trips, sum(passenger_count) AS passengers,
       sum(trip_distance) AS distance, sum(fare_amount) AS fare, sum(tip_amount) AS tips,
       sum(tolls_amount) AS tolls, sum(total_amount) AS revenue,
       avg({_MINUTES}) AS avg_duration_minutes
FROM silver GROUP BY 1, 2"""

PAYMENT_MIX_BY_MONTH_SQL = """
SELECT year, month, payment_type, CAST(count(*) AS BIGINT) AS trips,
       sum(total_amount) AS revenue,
       count(*) / sum(count(*)) OVER (PARTITION BY year, month) AS trip_share
FROM silver GROUP BY 1, 2, 3"""

VENDOR_MONTHLY_REVENUE_SQL = """
SELECT year, month, vendorid AS vendor_id, CAST(count(*) AS BIGINT) AS trips,
       sum(total_amount) AS revenue, avg(total_amount) AS avg_total_amount
FROM silver GROUP BY 1, 2, 3"""

TIP_RATE_BY_PAYMENT_TYPE_SQL = """
SELECT payment_type, CAST(count(*) AS BIGINT) AS trips, sum(tip_amount) AS tips,
       sum(fare_amount) AS fares, sum(tip_amount) / NULLIF(sum(fare_amount), 0) AS tip_rate
FROM silver GROUP BY 1"""

HOUR_OF_WEEK_DEMAND_SQL = f"""
SELECT CAST(isodow(tpep_pickup_datetime) AS INTEGER) AS day_of_week, {_HOUR} AS hour,
       CAST(count(*) AS BIGINT) AS trips, avg(total_amount) AS avg_total_amount
FROM silver GROUP BY 1, 2"""

PICKUP_ZONE_HOURLY_DEMAND_SQL = f"""
SELECT pulocationid AS pickup_location_id, {_HOUR} AS hour, CAST(count(*) AS BIGINT) AS trips,
       avg(trip_distance) AS avg_distance
FROM silver GROUP BY 1, 2"""

TOP_ZONE_PAIRS_BY_MONTH_SQL = """
SELECT year, month, CAST(rank AS INTEGER) AS rank, pickup_location_id, dropoff_location_id, trips
FROM (SELECT year, month, pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
             CAST(count(*) AS BIGINT) AS trips,
             row_number() OVER (PARTITION BY year, month ORDER BY count(*) DESC,
                                pulocationid ASC NULLS FIRST, dolocationid ASC NULLS FIRST) AS rank
      FROM silver GROUP BY 1, 2, 3, 4) t
WHERE rank <= 10"""

TOP_PICKUP_ZONES_BY_MONTH_SQL = """
SELECT year, month, CAST(rank AS INTEGER) AS rank, pickup_location_id, trips, revenue
FROM (SELECT year, month, pulocationid AS pickup_location_id, CAST(count(*) AS BIGINT) AS trips,
             sum(total_amount) AS revenue,
             row_number() OVER (PARTITION BY year, month ORDER BY count(*) DESC,
                                pulocationid ASC NULLS FIRST) AS rank
      FROM silver GROUP BY 1, 2, 3) t
WHERE rank <= 10"""

FARE_COMPONENT_MISMATCH_SQL = """
SELECT *, total_amount - parts_sum AS difference
FROM (SELECT *, coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0)
                + coalesce(tip_amount, 0) + coalesce(tolls_amount, 0)
                + coalesce(improvement_surcharge, 0) + coalesce(congestion_surcharge, 0)
                + coalesce(airport_fee, 0) AS parts_sum
      FROM silver) t
WHERE total_amount IS NOT NULL AND abs(total_amount - parts_sum) > 0.01 + 1e-9"""

REFUND_TRIPS_BY_MONTH_SQL = """
SELECT year, month, CAST(count(*) AS BIGINT) AS trips,
       CAST(count(*) FILTER (WHERE total_amount < 0) AS BIGINT) AS negative_trips,
       sum(total_amount) FILTER (WHERE total_amount < 0) AS refund_amount,
       CAST(count(*) FILTER (WHERE total_amount = 0) AS BIGINT) AS zero_trips
FROM silver GROUP BY 1, 2"""

NEGATIVE_DURATION_TRIPS_BY_MONTH_SQL = f"""
SELECT year, month, CAST(count(*) AS BIGINT) AS trips,
       CAST(count(*) FILTER (WHERE {_MINUTES} < 0) AS BIGINT) AS negative_duration_trips,
       CAST(count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) AS BIGINT)
         AS missing_dropoff_trips,
       CAST(count(*) FILTER (WHERE {_MINUTES} > 1440) AS BIGINT) AS over_day_trips
FROM silver GROUP BY 1, 2"""

AIRPORT_TRIPS_BY_MONTH_SQL = """
SELECT year, month, CAST(count(*) AS BIGINT) AS trips,
       CAST(count(*) FILTER (WHERE airport_fee > 0) AS BIGINT) AS airport_trips,
       sum(airport_fee) AS airport_fees,
       CAST(count(*) FILTER (WHERE airport_fee IS NULL) AS BIGINT) AS unknown_fee_trips
FROM silver GROUP BY 1, 2"""

RATE_CODE_PROFILE_SQL = """
SELECT year, month, ratecodeid, CAST(count(*) AS BIGINT) AS trips, avg(fare_amount) AS avg_fare_amount
FROM silver GROUP BY 1, 2, 3"""

SURCHARGE_REVENUE_BY_MONTH_SQL = """
SELECT year, month, sum(extra) AS extra, sum(mta_tax) AS mta_tax,
       sum(improvement_surcharge) AS improvement_surcharge,
       sum(congestion_surcharge) AS congestion_surcharge, sum(airport_fee) AS airport_fee,
       sum(tolls_amount) AS tolls_amount
FROM silver GROUP BY 1, 2"""

ZONE_FLOW_MATRIX_SQL = f"""
SELECT pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
       CAST(count(*) AS BIGINT) AS trips, avg({_MINUTES}) AS avg_duration_minutes,
       avg(fare_amount) AS avg_fare_amount
FROM silver GROUP BY 1, 2"""

MONTHLY_DISTINCT_ZONES_SQL = """
SELECT year, month, CAST(count(DISTINCT pulocationid) AS BIGINT) AS pickup_zones,
       CAST(count(DISTINCT dolocationid) AS BIGINT) AS dropoff_zones,
       CAST(count(DISTINCT (pulocationid, dolocationid))
            FILTER (WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL) AS BIGINT)
         AS zone_pairs
FROM silver GROUP BY 1, 2"""

DURATION_MEDIAN_BY_HOUR_SQL = f"""
WITH d AS (SELECT {_HOUR} AS hour, {_MINUTES} AS m FROM silver
           WHERE tpep_dropoff_datetime IS NOT NULL),
     ranked AS (SELECT hour, m, row_number() OVER (PARTITION BY hour ORDER BY m) AS pos,
                       count(*) OVER (PARTITION BY hour) AS n
                FROM d)
SELECT hour, CAST(max(n) AS BIGINT) AS trips,
       max(m) FILTER (WHERE pos = CAST(ceil(n / 2.0) AS BIGINT)) AS median_duration_minutes
FROM ranked GROUP BY hour"""

DAILY_TRIP_COUNTS_SQL = """
SELECT year, month, day, CAST(count(*) AS BIGINT) AS trips, sum(total_amount) AS revenue
FROM silver GROUP BY 1, 2, 3"""
