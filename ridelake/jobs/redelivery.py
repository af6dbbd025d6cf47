"""Jobs that apply re-sent trip files to silver and report what they change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.contract import PICKUP, SILVER_COLUMN_NAMES, SILVER_PARTITIONS, SILVER_TABLE
from ridelake.jobs.common import silver_rows
from ridelake.jobs.lake import build_silver_version, read_silver
from ridelake.plans import history
from ridelake.plans import redelivery as rd
from ridelake.session import checkpoint_root, lake_root, prepare
from ridelake.sinks import tables
from ridelake.sources import trips


def _inputs(spark: SparkSession, source_dir: str):
    prepare(spark, source_dir)
    return (trips.read_current(spark, source_dir), trips.read_legacy(spark, source_dir),
            trips.read_redeliveries(spark, source_dir))


def redelivery_change_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per re-sent file: versions, latest stamp, and rows kept, withdrawn and added."""
    current, _, redeliveries = _inputs(spark, source_dir)
    return rd.change_report(current, redeliveries)


def update_silver(spark: SparkSession, root: str, current: DataFrame, legacy: DataFrame,
                  redeliveries: DataFrame, table: str = SILVER_TABLE,
                  touched_files: DataFrame | None = None, days: DataFrame | None = None,
                  location: str | None = None) -> tuple[str, list[tuple], tuple[DataFrame, DataFrame]]:
    """Publish silver with the day partitions replaced whose rows the latest file versions change.

    Only rows that differ between versions of a re-sent file are derived again; the other rows of the days
    that change are taken over from the published ones as they lie. Running it again with no newer version
    writes nothing. ``touched_files`` limits the update to the days of some re-sent files (all versions still
    count), which are then recomputed whole; a caller that knows these days passes them as ``days`` instead.
    ``location`` is the version to start from; by default, the table's current one. Returns the new version's
    folder, its changed days, and the rows compared: those published before, and those that replace them.
    """
    checkpoint_root(spark)
    location = location or tables.current_location(spark, root, table)
    published = read_silver(spark, location)
    if days is None and touched_files is None:
        moved = rd.moved_rows(current, redeliveries).checkpoint()
        fresh = rd.silver_of_moved(current, legacy, redeliveries, moved).checkpoint()
        old, kept = rd.among(published, moved).checkpoint(), rd.among(published, moved, "left_anti")
    else:
        if days is None:
            files = F.broadcast(touched_files)
            days = rd.touched_days(current.join(files, "source_file", "left_semi"),
                                   redeliveries.join(files, "source_file", "left_semi"))
        days = days.checkpoint()
        fresh = rd.silver_of_days(current, legacy, redeliveries, days).checkpoint()
        old, kept = published.join(F.broadcast(days), SILVER_PARTITIONS, "left_semi"), None
    changed = [tuple(r) for r in rd.changed_partitions(old, fresh, SILVER_PARTITIONS).collect()]
    rows = of_partitions(fresh, changed, SILVER_PARTITIONS)
    if kept is not None:
        rows = (of_partitions(kept, changed, SILVER_PARTITIONS).unionByName(rows)
                .sortWithinPartitions(*SILVER_PARTITIONS, PICKUP))
    return tables.publish_changes(rows, changed, location, root, table, SILVER_PARTITIONS,
                                  layout=tables.as_laid), changed, (old, fresh)


def of_partitions(rows: DataFrame, wanted: list[tuple], partition_by: list[str]) -> DataFrame:
    """The rows of the given partitions (read by a table's layout, only their files are opened)."""
    if not wanted:
        return rows.where("false")
    listed = rows.sparkSession.createDataFrame(wanted, ", ".join(f"{c} int" for c in partition_by))
    return rows.join(F.broadcast(listed), partition_by, "left_semi").select(*rows.columns)


def apply_to_published_silver(spark: SparkSession, root: str, current: DataFrame,
                              legacy: DataFrame, redeliveries: DataFrame, **options) -> DataFrame:
    """``update_silver``, returning the rows of the version that it ends with."""
    location, *_ = update_silver(spark, root, current, legacy, redeliveries, **options)
    return read_silver(spark, location)


def apply_redeliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish silver from the first deliveries, then apply each file's latest version."""
    location = build_silver_version(spark, source_dir)
    current, legacy, redeliveries = _inputs(spark, source_dir)
    return apply_to_published_silver(spark, lake_root(spark, source_dir), current, legacy,
                                     redeliveries, location=location)


def reprocess_published_month(spark: SparkSession, root: str, current: DataFrame,
                              legacy: DataFrame, redeliveries: DataFrame, year: int,
                              month: int, location: str | None = None) -> DataFrame:
    """Replace one pickup month of the published silver with rows rebuilt from the latest file
    versions; every other partition stays as it is, and days that lose all rows are emptied.

    The month's days are published together, so readers see all of them or none.
    """
    checkpoint_root(spark)
    location = location or tables.current_location(spark, root, SILVER_TABLE)
    rows = rd.in_month(rd.applied_silver(current, legacy, redeliveries), year, month)
    rows = rows.select(*SILVER_COLUMN_NAMES).checkpoint()
    days = {r["day"] for df in (rd.in_month(read_silver(spark, location), year, month), rows)
            for r in df.select("day").distinct().collect()}
    changed = [(year, month, day) for day in sorted(days)]
    return read_silver(spark, tables.publish_changes(rows, changed, location, root, SILVER_TABLE,
                                                     SILVER_PARTITIONS))


def reprocess_month(spark: SparkSession, source_dir: str, year: int = 2023,
                    month: int = 3) -> DataFrame:
    """Publish silver from the first deliveries, then rebuild one month from latest versions."""
    location = build_silver_version(spark, source_dir)
    current, legacy, redeliveries = _inputs(spark, source_dir)
    return reprocess_published_month(spark, lake_root(spark, source_dir), current, legacy,
                                     redeliveries, year, month, location)


def trip_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every delivered trip row with the times between which its file held it."""
    current, _, redeliveries = _inputs(spark, source_dir)
    checkpoint_root(spark)
    return history.version_history(current, redeliveries)


def monthly_revenue_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and revenue of every month before and after each delivery that changed them."""
    current, legacy, redeliveries = _inputs(spark, source_dir)
    checkpoint_root(spark)
    return history.revenue_restatements(history.version_history(current, redeliveries), legacy,
                                        silver_rows(spark, source_dir))
