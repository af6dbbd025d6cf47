"""Streaming jobs over arriving trip rows: silver upkeep, hourly zone counts, monthly revenue
upserts and late-record alerts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.contract import PICKUP, SILVER_COLUMN_NAMES, SILVER_PARTITIONS
from ridelake.plans.silver import add_calendar_parts
from ridelake.sinks import tables
from ridelake.streaming.common import (
    append_trips,
    new_trips,
    overwrite_batch,
    read_or_none,
    register_path,
    run_available,
    stateful_settings,
)


def silver_batch(conformed: DataFrame) -> DataFrame:
    """Silver columns of a batch of conformed rows (NULL pickups dropped, not yet deduplicated)."""
    return add_calendar_parts(conformed.where(F.col(PICKUP).isNotNull())).select(
        *SILVER_COLUMN_NAMES)


def keep_silver_current(conformed_stream: DataFrame, store: str, checkpoint: str,
                        table: str | None = None) -> None:
    """Append each micro-batch's new distinct trips to the day-partitioned silver store.

    Deduplication spans all batches: a row equal to any stored row adds nothing, however late it
    arrives. A restart resumes from the checkpoint; a replayed batch appends nothing twice.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        append_trips(new_trips(silver_batch(batch), store), store)

    run_available(conformed_stream.writeStream.foreachBatch(merge), checkpoint)
    if table:
        register_path(conformed_stream.sparkSession, table, store, SILVER_PARTITIONS)


def hourly_zone_counts(conformed_stream: DataFrame, store: str, checkpoint: str) -> None:
    """Maintain trips per (pickup hour, pickup zone), updated in place as rows arrive.

    Counts live in Spark's state store (keyed by hour and zone, no watermark, so nothing is
    dropped for lateness); each micro-batch emits the new totals of the keys it touched, and the
    store is rewritten only for the days of those hours, by dynamic partition overwrite. Emitted
    totals are absolute, so replaying a batch writes the same values.
    """
    counts = (conformed_stream.where(F.col(PICKUP).isNotNull())
              .groupBy(F.date_trunc("hour", PICKUP).alias("window_start"), "pulocationid")
              .agg(F.count(F.lit(1)).alias("trips")))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_days(batch.withColumn("window_day", F.to_date("window_start")), store, "window_day",
                    ["window_start", "pulocationid"])

    with stateful_settings(conformed_stream.sparkSession):
        run_available(counts.writeStream.outputMode("update").foreachBatch(upsert), checkpoint)


def upsert_days(updates: DataFrame, store: str, day: str, keys: list[str]) -> None:
    """Replace or add rows by key in a store partitioned by day; only the updates' days are rewritten."""
    spark = updates.sparkSession
    updates = updates.checkpoint()
    old = read_or_none(spark, store)
    merged = updates
    if old is not None:
        days = updates.select(day).distinct()
        kept = (old.join(F.broadcast(days), day, "left_semi")
                .join(updates.select(*keys), [old[k].eqNullSafe(updates[k]) for k in keys], "left_anti"))
        merged = updates.unionByName(kept.select(*updates.columns)).checkpoint()
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(day).parquet(store))


def joined_sessions(parts: DataFrame, keys: list[str], gap_seconds: int) -> DataFrame:
    """Joins parts of sessions that follow each other by at most the gap, within equal keys.

    ``parts`` has session_start, session_end and trips; a part may be a single pickup. NULL keys are equal.
    """
    order = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    ended = F.max(F.unix_micros("session_end")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.unix_micros("session_start") - ended > gap_seconds * 1_000_000, F.lit(True))
    return (parts.withColumn("begins", begins.cast("int")).withColumn("nth", F.sum("begins").over(order))
            .groupBy(*keys, "nth").agg(F.min("session_start").alias("session_start"),
                                       F.max("session_end").alias("session_end"), F.sum("trips").alias("trips"))
            .drop("nth"))


def zone_pickup_sessions(conformed_stream: DataFrame, store: str, checkpoint: str,
                         gap_seconds: int = 600) -> None:
    """Keep each zone's unbroken runs of pickups current, whatever the order in which rows arrive.

    Pickups of one zone within one slot as long as the gap always belong together, so the stream's state
    holds only first, last and number of pickups for each zone and slot, without a watermark. A batch
    replaces the slots it touched, and then the sessions of their days, which joins sessions that a late row
    connects. Totals are absolute, so a replayed batch writes the same. A session over midnight is
    stored in a part for each day; ``read_sessions`` joins them.
    """
    slots_store, sessions_store = os.path.join(store, "slots"), os.path.join(store, "sessions")
    day = F.to_date(PICKUP).alias("day")
    slot = F.floor(F.unix_micros(PICKUP) / (gap_seconds * 1_000_000)).alias("slot")
    slots = (conformed_stream.where(F.col(PICKUP).isNotNull()).groupBy(day, "pulocationid", slot)
             .agg(F.min(PICKUP).alias("session_start"), F.max(PICKUP).alias("session_end"),
                  F.count(F.lit(1)).alias("trips")))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        touched = batch.checkpoint()
        if touched.isEmpty():
            return
        upsert_days(touched, slots_store, "day", ["day", "pulocationid", "slot"])
        days = F.broadcast(touched.select("day").distinct())
        parts = batch.sparkSession.read.parquet(slots_store).join(days, "day", "left_semi")
        (joined_sessions(parts, ["day", "pulocationid"], gap_seconds)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(sessions_store))

    with stateful_settings(conformed_stream.sparkSession):
        run_available(slots.writeStream.outputMode("update").foreachBatch(upsert), checkpoint)


def read_sessions(spark: SparkSession, store: str, gap_seconds: int = 600) -> DataFrame | None:
    """The sessions kept by ``zone_pickup_sessions``, whole over midnight; None before the first row."""
    parts = read_or_none(spark, os.path.join(store, "sessions"))
    return None if parts is None else joined_sessions(parts, ["pulocationid"], gap_seconds)


def monthly_revenue_upsert(conformed_stream: DataFrame, trip_store: str, table_root: str,
                           name: str, checkpoint: str) -> None:
    """Upsert trips and revenue per pickup month as rows arrive, counting repeats once.

    Each batch's new distinct trips (see ``new_trips``) are summed per month and added to
    the monthly table, which is small and swapped whole. The monthly table records the last batch
    it applied, and is updated before the trip store, so a batch replayed after a failure is
    applied exactly once.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = new_trips(silver_batch(batch), trip_store)
        current = tables.current_location(spark, table_root, name)
        old = read_or_none(spark, current) if current else None
        applied = old.agg(F.max("batch_id")).collect()[0][0] if old is not None else None
        if applied is not None and applied >= batch_id:
            append_trips(fresh, trip_store)
            return
        delta = fresh.groupBy("year", "month").agg(
            F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
        combined = delta if old is None else old.drop("batch_id").unionByName(delta)
        totals = (combined.groupBy("year", "month")
                  .agg(F.sum("trips").cast("bigint").alias("trips"),
                       F.sum("revenue").alias("revenue"))
                  .withColumn("batch_id", F.lit(int(batch_id)).cast("long")))
        tables.publish(totals.checkpoint(), table_root, name)
        append_trips(fresh, trip_store)

    run_available(conformed_stream.writeStream.foreachBatch(upsert), checkpoint)


def late_record_alerts(trip_stream: DataFrame, store: str, checkpoint: str,
                       max_lag_hours: int = 24) -> None:
    """Flag arriving rows picked up more than ``max_lag_hours`` before the newest plausible pickup
    of earlier deliveries.

    A row's delivery month is that of its source_file's folders. A pickup after its delivery month
    is a clock error and doesn't count as newest. Every batch's rows and its newest plausible pickup
    for each month are kept in its own ``batch_id`` partition; then the alerts of the batch's
    months, and of later ones, are written anew. So neither the order of arrival nor a replay
    changes the alerts, and rows that become late when an earlier delivery arrives are flagged then.
    """
    seen, marks, alerts = (os.path.join(store, x) for x in ("rows", "newest", "alerts"))

    def alert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = [F.regexp_extract("source_file", r"yellow_taxi/(\d{4})/(\d{2})/", i).try_cast("int")
                  for i in (1, 2)]
        rows = batch.select(
            "source_file", F.col("VendorID").cast("long").alias("vendorid"),
            F.col("PULocationID").cast("long").alias("pulocationid"),
            F.col(PICKUP).cast("timestamp").alias(PICKUP),
            (folder[0] * 12 + folder[1] - 1).alias("delivery_month"),
        ).where(F.col("delivery_month").isNotNull() & F.col(PICKUP).isNotNull())
        overwrite_batch(rows, seen, batch_id)
        picked_in = F.year(PICKUP) * 12 + F.month(PICKUP) - 1
        overwrite_batch(rows.where(picked_in <= F.col("delivery_month")).groupBy("delivery_month")
                        .agg(F.max(PICKUP).alias("newest")), marks, batch_id)
        first = rows.agg(F.min("delivery_month")).collect()[0][0]
        if first is None:
            return
        newest = spark.read.parquet(marks).groupBy("delivery_month").agg(F.max("newest").alias("newest"))
        earlier = newest.select(F.col("delivery_month").alias("before"), "newest")
        months = (spark.read.parquet(seen).select("delivery_month").distinct()
                  .where(F.col("delivery_month") >= first)
                  .join(earlier, F.col("before") < F.col("delivery_month"))
                  .groupBy("delivery_month").agg(F.max("newest").alias("newest_pickup")))
        late = F.col("newest_pickup") - F.expr(f"INTERVAL {int(max_lag_hours)} HOURS")
        (spark.read.parquet(seen).join(F.broadcast(months), "delivery_month")
         .where(F.col(PICKUP) < late)
         .select("source_file", "vendorid", "pulocationid", PICKUP, "newest_pickup", "delivery_month")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("delivery_month").parquet(alerts))

    run_available(trip_stream.writeStream.foreachBatch(alert), checkpoint)


# DuckDB reference SQL for the final state of two streams once every row has arrived.
def _hourly_zone_counts_sql() -> str:
    from ridelake.plans.silver import CONFORMED_CURRENT_SQL
    return f"""
SELECT date_trunc('hour', tpep_pickup_datetime) AS window_start, pulocationid,
       CAST(count(*) AS BIGINT) AS trips
FROM ({CONFORMED_CURRENT_SQL}) c
WHERE tpep_pickup_datetime IS NOT NULL
GROUP BY 1, 2"""


HOURLY_ZONE_COUNTS_SQL = _hourly_zone_counts_sql()

# Over a relation named ``silver`` (see ``ridelake.plans.silver.with_silver``).
MONTHLY_REVENUE_SQL = """
SELECT year, month, CAST(count(*) AS BIGINT) AS trips, sum(total_amount) AS revenue
FROM silver GROUP BY 1, 2"""


def _pickup_sessions_sql() -> str:
    from ridelake.plans.silver import CONFORMED_CURRENT_SQL
    return f"""
WITH pickups AS (SELECT pulocationid, tpep_pickup_datetime AS pickup FROM ({CONFORMED_CURRENT_SQL}) c
                 WHERE tpep_pickup_datetime IS NOT NULL),
     marked AS (SELECT *, coalesce(epoch_us(pickup) - epoch_us(lag(pickup) OVER w) > 600000000, true) AS begins
                FROM pickups WINDOW w AS (PARTITION BY pulocationid ORDER BY pickup)),
     numbered AS (SELECT *, count(*) FILTER (begins) OVER (
                    PARTITION BY pulocationid ORDER BY pickup RANGE UNBOUNDED PRECEDING) AS nth FROM marked)
SELECT pulocationid, min(pickup) AS session_start, max(pickup) AS session_end, CAST(count(*) AS BIGINT) AS trips
FROM numbered GROUP BY pulocationid, nth"""


PICKUP_SESSIONS_SQL = _pickup_sessions_sql()
