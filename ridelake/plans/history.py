"""The history of every delivered trip row across the versions of its file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.contract import PICKUP, TRIP_COLUMN_NAMES
from ridelake.operators.conform import conform
from ridelake.operators.dimensional import broadcast_if_small

HISTORY_COLUMNS = ["source_file", *TRIP_COLUMN_NAMES, "valid_from", "valid_to"]


def version_history(current: DataFrame, redeliveries: DataFrame) -> DataFrame:
    """Each distinct conformed row of a file with every unbroken run of versions that hold it.

    A file's first delivery has no known time; its re-sent versions follow by ``delivered_at``.
    ``valid_from`` is the time of the run's first version, ``valid_to`` that of the first one after it,
    NULL for a run that reaches the latest version. Rows of files never sent again need no more than a
    distinct; for the others, the versions holding a row are one small array, so no window over a file's
    rows is needed.
    """
    first = conform(current, keep=["source_file"])
    resent = conform(redeliveries, keep=["source_file", "delivered_at"]).withColumn(
        "delivered_at", F.col("delivered_at").cast("timestamp"))
    stamps = (resent.groupBy("source_file")
              .agg(F.sort_array(F.collect_set("delivered_at")).alias("stamps")).checkpoint())
    never = first.join(broadcast_if_small(stamps.select("source_file")), "source_file", "left_anti")
    again = first.join(broadcast_if_small(stamps.select("source_file")), "source_file", "left_semi")
    delivered = again.select("source_file").distinct().withColumn("delivered_first", F.lit(True))
    versions = stamps.join(delivered, "source_file", "left").select(
        "source_file", F.when(F.col("delivered_first"), F.array(F.lit(None).cast("timestamp")))
        .otherwise(F.array().cast("array<timestamp>")).alias("first"), "stamps")
    versions = versions.select("source_file", F.concat("first", "stamps").alias("stamps"))

    held = (again.withColumn("delivered_at", F.lit(None).cast("timestamp")).unionByName(resent)
            .groupBy("source_file", *TRIP_COLUMN_NAMES)
            .agg(F.max(F.col("delivered_at").isNull()).alias("in_first"),
                 F.collect_set("delivered_at").alias("at")))

    def runs(places: Column) -> Column:
        """First and last version of each run: those without a direct neighbour on that side."""
        starts = F.filter(places, lambda v: ~F.array_contains(places, v - 1))
        ends = F.filter(places, lambda v: ~F.array_contains(places, v + 1))
        return F.arrays_zip(starts.alias("start"), ends.alias("end"))

    places = F.array_sort(F.concat(
        F.when(F.col("in_first"), F.array(F.lit(1).cast("bigint"))).otherwise(F.array().cast("array<bigint>")),
        F.transform("at", lambda t: F.array_position("stamps", t))))
    spans = (held.join(broadcast_if_small(versions), "source_file")
             .withColumn("places", places).withColumn("run", F.explode(runs(F.col("places")))))
    stamp = [F.get("stamps", (F.col("run.start") - 1).cast("int")).alias("valid_from"),
             F.get("stamps", F.col("run.end").cast("int")).alias("valid_to")]
    unknown = F.lit(None).cast("timestamp")
    return (spans.select("source_file", *TRIP_COLUMN_NAMES, *stamp)
            .unionByName(never.distinct().withColumns({"valid_from": unknown, "valid_to": unknown}))
            .select(*HISTORY_COLUMNS))


def as_of(history: DataFrame, time: Column) -> DataFrame:
    """The rows that a history held at a time, by file."""
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= time)
    return history.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > time)))


def revenue_restatements(history: DataFrame, legacy: DataFrame, silver: DataFrame) -> DataFrame:
    """How each delivery of re-sent files changed a month's trips and revenue.

    ``history`` comes from ``version_history``, ``silver`` from the first deliveries. A trip is in silver
    while any file holds it, so only deliveries at which its last holder goes or its first one comes
    count. These few changes are then added to the month's first figures in order.
    """
    spans = (history.select(*TRIP_COLUMN_NAMES, "valid_from", "valid_to")
             .unionByName(conform(legacy), allowMissingColumns=True)
             .where(F.col(PICKUP).isNotNull())
             .groupBy(*TRIP_COLUMN_NAMES).agg(F.collect_set(F.struct("valid_from", "valid_to")).alias("spans")))
    times = F.array_compact(F.array_distinct(F.concat("spans.valid_from", "spans.valid_to")))

    def held(time: Column, just_before: bool) -> Column:
        def holds(span: Column) -> Column:
            begun, over = span["valid_from"], span["valid_to"]
            return ((begun.isNull() | (begun < time if just_before else begun <= time))
                    & (over.isNull() | (over >= time if just_before else over > time)))
        return F.exists("spans", holds).cast("int")

    steps = F.transform(times, lambda t: F.struct(t.alias("delivered_at"),
                                                  (held(t, False) - held(t, True)).alias("step")))
    moved = (spans.withColumn("change", F.explode(F.filter(steps, lambda s: s["step"] != 0)))
             .groupBy("change.delivered_at", F.year(PICKUP).alias("year"), F.month(PICKUP).alias("month"))
             .agg(F.sum("change.step").alias("trips"),
                  F.sum(F.col("change.step") * F.col("total_amount").isNotNull().cast("int")).alias("priced"),
                  F.sum(F.col("change.step") * F.coalesce("total_amount", F.lit(0.0))).alias("revenue")))
    first = silver.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("trips"), F.count("total_amount").alias("priced"),
        F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("revenue"))
    # A month's first figures open its list, as a change before all deliveries.
    so_far = Window.partitionBy("year", "month").orderBy(F.asc_nulls_first("delivered_at"))
    run = (moved.unionByName(first, allowMissingColumns=True)
           .withColumns({c: F.sum(c).over(so_far) for c in ("trips", "priced", "revenue")})
           .withColumn("total", F.when(F.col("priced") > 0, F.col("revenue"))))
    return (run.select("delivered_at", "year", "month",
                       F.coalesce(F.lag("trips").over(so_far), F.lit(0)).cast("bigint").alias("trips_before"),
                       F.col("trips").cast("bigint").alias("trips_after"),
                       F.lag("total").over(so_far).alias("revenue_before"),
                       F.col("total").alias("revenue_after"))
            .where(F.col("delivered_at").isNotNull()))


def _version_history_sql() -> str:
    from ridelake.plans.silver import conformed_current_sql
    columns = ", ".join(TRIP_COLUMN_NAMES)
    return f"""
WITH held AS (
       SELECT DISTINCT * FROM ({conformed_current_sql(
           "trip_records", ", source_file, CAST(NULL AS TIMESTAMP) AS delivered_at")}) a
       UNION ALL
       SELECT DISTINCT * FROM ({conformed_current_sql("trip_redeliveries", ", source_file, delivered_at")}) b),
     versions AS (
       SELECT source_file, delivered_at, lead(delivered_at) OVER w AS next_at, row_number() OVER w AS place
       FROM (SELECT DISTINCT source_file, delivered_at FROM held) v
       WINDOW w AS (PARTITION BY source_file ORDER BY delivered_at NULLS FIRST)),
     placed AS (
       SELECT h.*, v.next_at, v.place, v.place - row_number() OVER (
                PARTITION BY h.source_file, {", ".join("h." + c for c in TRIP_COLUMN_NAMES)} ORDER BY v.place) AS run
       FROM held h JOIN versions v
         ON h.source_file = v.source_file AND h.delivered_at IS NOT DISTINCT FROM v.delivered_at)
SELECT source_file, {columns}, arg_min(struct_pack(t := delivered_at), place).t AS valid_from,
       arg_max(struct_pack(t := next_at), place).t AS valid_to
FROM placed GROUP BY source_file, {columns}, run"""


# DuckDB reference SQL over views named trip_records and trip_redeliveries.
VERSION_HISTORY_SQL = _version_history_sql()
