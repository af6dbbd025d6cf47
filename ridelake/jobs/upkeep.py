"""Jobs that keep a published lake up to date instead of rebuilding it: after files were re-sent, month
by month as files are delivered, and by removing what outdated versions hold."""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.contract import (
    DIM_DATETIME_TABLE,
    DIM_LOCATION_TABLE,
    DIM_PAYMENT_TABLE,
    DROPOFF,
    FACT_PARTITIONS,
    FACT_TABLE,
    FLAT_TABLE,
    PICKUP,
    SILVER_COLUMN_NAMES,
    SILVER_PARTITIONS,
    SILVER_TABLE,
    TRIP_COLUMN_NAMES,
)
from ridelake.jobs.lake import (
    GOLD_PARTITIONS,
    build_silver_version,
    cluster_layout,
    publish_gold_versions,
    publish_silver,
    read_gold,
    read_silver,
)
from ridelake.jobs.landing import DEFAULT_MONTHS, landed_copies
from ridelake.jobs.redelivery import of_partitions, update_silver
from ridelake.operators.dimensional import BROADCAST_ROW_LIMIT, distinct_over_roles, has_at_most
from ridelake.plans import gold
from ridelake.plans import redelivery as rd
from ridelake.plans.silver import clean
from ridelake.session import checkpoint_root, lake_root, prepare
from ridelake.sinks import tables
from ridelake.sources import landing, trips

FACTS = {FACT_TABLE: gold.fact_trips, FLAT_TABLE: gold.fact_trips_flat}
# Each dimension's plan, the silver columns whose values it lists, and its own column for them.
DIMENSIONS = {
    DIM_LOCATION_TABLE: (gold.dim_location, ["pulocationid", "dolocationid"], "location_id"),
    DIM_DATETIME_TABLE: (gold.dim_datetime, [PICKUP, DROPOFF], "datetime"),
    DIM_PAYMENT_TABLE: (gold.dim_payment, ["payment_type"], "payment_type"),
}
TABLES = [SILVER_TABLE, *GOLD_PARTITIONS]


def _values_gone(silver: DataFrame, before: DataFrame, after: DataFrame, roles: list[str]) -> DataFrame:
    """Values of the rows before an update that no silver row holds any more."""
    suspects = (distinct_over_roles(before, roles, "value")
                .subtract(distinct_over_roles(after, roles, "value")).checkpoint())
    listed = suspects.withColumnRenamed("value", "suspect")
    if has_at_most(listed, BROADCAST_ROW_LIMIT):
        listed = F.broadcast(listed)
    every = silver.select(F.explode(F.array(*roles)).alias("value"))
    held = every.join(listed, F.col("value").eqNullSafe(F.col("suspect")), "left_semi").distinct()
    return suspects.subtract(held).checkpoint()


def update_dimension(root: str, name: str, location: str, silver: DataFrame, before: DataFrame,
                     after: DataFrame) -> tuple[str, int]:
    """Publish a dimension anew if its values changed; returns its version and 1, or 0 if they didn't.

    ``before`` and ``after`` hold at least the silver rows that went and came. Only values that these lost
    are looked up in the rest of silver.
    """
    plan, roles, column = DIMENSIONS[name]
    spark = silver.sparkSession
    held = read_gold(spark, name, location)
    gone = _values_gone(silver, before, after, roles)
    new = (distinct_over_roles(after, roles, "value")
           .subtract(held.select(F.col(column).alias("value"))).checkpoint())
    if gone.limit(1).count() + new.limit(1).count() == 0:
        return location, 0
    # Everything else in a dimension follows from its values, so only these are moved.
    values = held.select(F.col(column).alias("value"))
    kept = values.join(gone, values["value"].eqNullSafe(gone["value"]), "left_anti").unionByName(new)
    rows = plan(kept.select(*[F.col("value").alias(role) for role in roles]))
    return tables.publish_version(rows, root, name, layout=tables.as_laid), 1


def update_gold(root: str, versions: dict[str, str], silver_before: str, silver_after: str,
                days: list[tuple], compared: tuple[DataFrame, DataFrame] | None = None,
                ) -> dict[str, tuple[str, int]]:
    """Carry changed silver days into the gold tables; returns each one's version and the number of its
    changed partitions.

    Facts are derived again for the months of these days only, and just the months that differ are
    written. The star fact stays clustered. Dimensions follow the rows of these days, before and after, or
    fewer: ``compared`` may hold just those among which silver differs.
    """
    spark = SparkSession.getActiveSession()
    before, silver = read_silver(spark, silver_before), read_silver(spark, silver_after)
    months = sorted({day[:2] for day in days})
    done = {}
    for name, plan in FACTS.items():
        new = plan(of_partitions(silver, months, FACT_PARTITIONS))
        old = of_partitions(read_gold(spark, name, versions[name]), months, FACT_PARTITIONS)
        changed = [tuple(r) for r in rd.changed_partitions(
            old.select(*new.columns), new, FACT_PARTITIONS).collect()]
        rows = of_partitions(new, changed, FACT_PARTITIONS)
        layout = cluster_layout(rows) if changed and name == FACT_TABLE else tables.as_laid
        done[name] = (tables.publish_changes(rows, changed, versions[name], root, name, FACT_PARTITIONS,
                                             layout=layout), len(changed))
    old, new = compared or [of_partitions(rows, days, SILVER_PARTITIONS) for rows in (before, silver)]
    for name in DIMENSIONS:
        done[name] = update_dimension(root, name, versions[name], silver, old, new) if days else (
            versions[name], 0)
    return done


def build_lake(spark: SparkSession, source_dir: str, root: str) -> dict[str, str]:
    """The six tables from the first deliveries, the star fact clustered; their version folders."""
    silver = build_silver_version(spark, source_dir, root)
    return {SILVER_TABLE: silver} | publish_gold_versions(read_silver(spark, silver), root, cluster=True)


def refresh_lake(spark: SparkSession, source_dir: str, root: str,
                 versions: dict[str, str]) -> dict[str, tuple[str, int]]:
    """Bring the six tables up to date with the latest version of every re-sent file.

    Silver goes first, then gold follows its changed days. Returns each table's version and the number
    of its changed partitions. Tables that are up to date are left alone.
    """
    prepare(spark, source_dir)
    checkpoint_root(spark)
    silver, days, compared = update_silver(
        spark, root, trips.read_current(spark, source_dir), trips.read_legacy(spark, source_dir),
        trips.read_redeliveries(spark, source_dir), location=versions[SILVER_TABLE])
    return {SILVER_TABLE: (silver, len(days))} | update_gold(
        root, versions, versions[SILVER_TABLE], silver, days, compared)


def rows_of(spark: SparkSession, name: str, location: str) -> int:
    return (read_silver(spark, location) if name == SILVER_TABLE else read_gold(spark, name, location)).count()


def refresh_lake_from_redeliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the lake from the first deliveries, then bring it up to date with the files sent again.

    One row per table: its rows afterwards, and how many partitions the update changed.
    """
    root = lake_root(spark, source_dir)
    done = refresh_lake(spark, source_dir, root, build_lake(spark, source_dir, root))
    return spark.createDataFrame(
        [(name, rows_of(spark, name, done[name][0]), done[name][1]) for name in TABLES],
        "table_name string, row_count bigint, changed_partitions bigint")


def expire_table_versions(spark: SparkSession, source_dir: str,
                          least_age: timedelta = timedelta(0)) -> DataFrame:
    """Remove the data files that an updated lake doesn't use any more; one row per table.

    The job keeps a lake of its own, so that it never removes files that another job still reads.
    """
    root = os.path.join(lake_root(spark, source_dir), "expiring")
    done = refresh_lake(spark, source_dir, root, build_lake(spark, source_dir, root))
    removed = {name: tables.expire_versions(spark, root, name, least_age) for name in TABLES}
    return spark.createDataFrame(
        [(name, rows_of(spark, name, done[name][0]), removed[name]) for name in TABLES],
        "table_name string, row_count bigint, removed_files bigint")


LOADS_TABLE = "silver.month_loads"
LOAD_PARTITIONS = ["load_month", *SILVER_PARTITIONS]


def load_month(root: str, listing: DataFrame, year: int, month: int,
               versions: dict[str, str]) -> tuple[dict[str, str], tuple]:
    """Load one month's delivered files into a lake, or load them again.

    ``versions`` are the lake's tables so far, none before the first month. The month's distinct rows are
    kept in a table of their own, by the month they were delivered for and their pickup day. Silver
    then takes the days that changed from all months' loads, so a month loaded again replaces just what
    it brought before. A month without files fails before any table is touched. Returns the tables and
    (year, month, files loaded, files rejected, silver rows gained, silver rows).
    """
    spark = listing.sparkSession
    bronze = os.path.join(root, "bronze")
    with landing.arrow_batches_of_few_files(spark):
        ledger = landing.land_files(listing, [(year, month)], bronze).checkpoint()
    copies = landed_copies(spark, bronze, ledger)
    rows, rejected = landing.read_landed(copies)
    landing.require_accepted(copies, rejected)
    code = year * 100 + month
    loaded = clean(rows.drop("path")).withColumn("load_month", F.lit(code)).checkpoint()

    if not versions:
        loads = tables.publish_version(loaded, root, LOADS_TABLE, LOAD_PARTITIONS)
        silver = publish_silver(loaded.drop("load_month"), root)
        done = publish_gold_versions(read_silver(spark, silver), root, cluster=True)
        gained = total = rows_of(spark, SILVER_TABLE, silver)
    else:
        def held(location: str) -> DataFrame:
            return tables.read_version(spark, location, loaded.schema, LOAD_PARTITIONS)

        before = held(versions[LOADS_TABLE]).where(F.col("load_month") == code).select(*loaded.columns)
        changed = [tuple(r) for r in rd.changed_partitions(before, loaded, LOAD_PARTITIONS).collect()]
        loads = tables.publish_changes(of_partitions(loaded, changed, LOAD_PARTITIONS), changed,
                                       versions[LOADS_TABLE], root, LOADS_TABLE, LOAD_PARTITIONS)
        days = sorted({part[1:] for part in changed})
        fresh = (of_partitions(held(loads), days, SILVER_PARTITIONS).dropDuplicates(TRIP_COLUMN_NAMES)
                 .select(*SILVER_COLUMN_NAMES).checkpoint())
        old = read_silver(spark, versions[SILVER_TABLE])
        days = [tuple(r) for r in rd.changed_partitions(
            of_partitions(old, days, SILVER_PARTITIONS), fresh, SILVER_PARTITIONS).collect()]
        silver = tables.publish_changes(of_partitions(fresh, days, SILVER_PARTITIONS), days,
                                        versions[SILVER_TABLE], root, SILVER_TABLE, SILVER_PARTITIONS)
        gold_now = update_gold(root, versions, versions[SILVER_TABLE], silver, days)
        done = {name: location for name, (location, _) in gold_now.items()}
        total = rows_of(spark, SILVER_TABLE, silver)
        gained = total - old.count()
    files, bad = copies.count(), rejected.select("path").distinct().count()
    return ({LOADS_TABLE: loads, SILVER_TABLE: silver} | done,
            (year, month, files - bad, bad, gained, total))


def load_lake_month_by_month(spark: SparkSession, source_dir: str,
                             months: list[tuple[int, int]] = DEFAULT_MONTHS) -> DataFrame:
    """Fill an empty lake with one delivered month after the other; one row per month loaded."""
    prepare(spark, source_dir)
    checkpoint_root(spark)
    root = os.path.join(lake_root(spark, source_dir), "monthly")
    listing, versions, done = trips.read_landing_listing(spark, source_dir), {}, []
    for year, month in months:
        versions, row = load_month(root, listing, year, month, versions)
        done.append(row)
    return spark.createDataFrame(done, "year int, month int, files_loaded bigint, files_rejected bigint, "
                                       "rows_added bigint, silver_rows bigint")
