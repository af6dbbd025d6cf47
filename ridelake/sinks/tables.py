"""Publish DataFrames as catalog tables without exposing half-written data.

Every publish writes a new folder of its own, ``<root>/<schema>/<table>/version=<run>``, and then
one entry in a folder of its own below ``_log``. Jobs that publish the same table at once therefore
never touch each other's files; each gets back exactly the rows it wrote, and the table ends as one
whole version. A run that stops midway leaves no entry, so readers keep the version before.

Partition-level updates (``publish_changes``) are versions too: their folder holds the partitions that
changed, and its ``_parts`` name the folders of all partitions, most of them in older versions. No
file that a reader may have open is ever rewritten. ``expire_versions`` removes what the current
version doesn't use.
"""

from __future__ import annotations

import os
import threading
import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridelake.sinks import files

LOG_SCHEMA = "version bigint, published_at string, run string"
PARTS_A_STATEMENT = 500
# A version without a log entry may still be in the making for so long.
UNFINISHED = timedelta(days=1)

# Catalog changes are serialized when several tables publish from concurrent threads.
_CATALOG_LOCK = threading.RLock()


def _table_dir(root: str, name: str) -> str:
    schema, table = name.split(".")
    return os.path.join(root, schema, table)


def _version_dir(root: str, name: str, run: str) -> str:
    return os.path.join(_table_dir(root, name), f"version={run}")


def _entries(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The log, newest entry first; of two jobs that published at once, the later one's."""
    folder = os.path.join(_table_dir(root, name), "_log")
    if not files.list_files(spark, folder):
        return None
    log = spark.read.schema(LOG_SCHEMA).json(os.path.join(folder, "*"))
    return log.orderBy(F.desc("version"), F.desc("published_at"), F.desc("run"))


def _latest_entry(spark: SparkSession, root: str, name: str):
    log = _entries(spark, root, name)
    rows = log.head(1) if log is not None else []
    return rows[0] if rows else None


def current_location(spark: SparkSession, root: str, name: str) -> str | None:
    """The folder of the published version, or None before the first publish."""
    entry = _latest_entry(spark, root, name)
    return None if entry is None else _version_dir(root, name, entry["run"])


def version_parts(spark: SparkSession, location: str) -> list[str] | None:
    """Folders of all partitions of a version that shares some with older ones, relative to the
    table's folder; None for a version that holds all of its own."""
    if not files.list_files(spark, os.path.join(location, "_parts")):
        return None
    return [r["value"] for r in spark.read.text(os.path.join(location, "_parts", "part-*")).collect()]


def own_parts(spark: SparkSession, location: str) -> list[str]:
    """Folders with data files inside a version's own folder, relative to the table's folder."""
    version = os.path.basename(location)
    found = set()
    for file in files.list_files(spark, location):
        inner = file.path.split(f"/{version}/", 1)[1]
        if not any(part.startswith(("_", ".")) for part in inner.split("/")):
            found.add(os.path.join(version, os.path.dirname(inner)).rstrip("/"))
    return sorted(found)


def register(spark: SparkSession, name: str, location: str, fmt: str,
             partition_by: list[str], schema: StructType | None = None) -> None:
    """Bind a catalog name to a location afresh, so schema and partitions follow the data.

    A version that shares partitions with older ones needs its schema, as it may have no file."""
    with _CATALOG_LOCK:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        parts = version_parts(spark, location) if partition_by else None
        if parts is None:
            spark.catalog.createTable(name, path=location, source=fmt)
            if partition_by:
                spark.catalog.recoverPartitions(name)
        else:
            listed = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            spark.sql(f"CREATE TABLE {name} ({listed}) USING {fmt} "
                      f"PARTITIONED BY ({', '.join(partition_by)}) LOCATION '{location}'")
            for at in range(0, len(parts), PARTS_A_STATEMENT):
                added = " ".join(
                    f"PARTITION ({_values(part)}) LOCATION '{os.path.dirname(location)}/{part}'"
                    for part in parts[at:at + PARTS_A_STATEMENT])
                spark.sql(f"ALTER TABLE {name} ADD {added}")
        spark.catalog.refreshTable(name)


def _values(part: str) -> str:
    """The partition values of a folder, as SQL."""
    return ", ".join("{}='{}'".format(*level.split("=", 1)) for level in part.split("/")[1:])


def as_laid(df: DataFrame) -> DataFrame:
    """The layout of rows that are written as they lie, without another shuffle."""
    return df


def _writer(df: DataFrame, fmt: str, partition_by: list[str]):
    writer = df.write.format(fmt)
    if fmt == "parquet":
        writer = writer.option("compression", "zstd")
    return writer.partitionBy(*partition_by) if partition_by else writer


def publish_version(df: DataFrame, root: str, name: str, partition_by: list[str] = (),
                    fmt: str = "parquet", layout=None) -> str:
    """Write ``df`` as the next version of table ``name``, register it and return its folder.

    ``layout`` optionally reorganizes rows before the write (for example clustering); by default
    rows are rebalanced on the partition columns, so each partition gets few, evenly sized files
    and a hot partition is split rather than written by one task.
    """
    spark = df.sparkSession
    partition_by = list(partition_by)
    run = uuid.uuid4().hex
    location = _version_dir(root, name, run)
    out = layout(df) if layout is not None else df.hint("rebalance", *partition_by)
    # Nobody reads the folder before its log entry exists, so the faster file commit that moves
    # each task's files at task end (not atomic for the job) is safe here.
    (_writer(out, fmt, partition_by)
     .option("mapreduce.fileoutputcommitter.algorithm.version", "2").save(location))
    _enter(spark, root, name, run, fmt, partition_by, df.schema)
    return location


def _enter(spark: SparkSession, root: str, name: str, run: str, fmt: str,
           partition_by: list[str], schema: StructType) -> None:
    """Make a written version the current one."""
    entry = _latest_entry(spark, root, name)
    now = datetime.now(timezone.utc).isoformat()
    (spark.createDataFrame([(1 if entry is None else entry["version"] + 1, now, run)], LOG_SCHEMA)
     .coalesce(1).write.json(os.path.join(_table_dir(root, name), "_log", f"entry-{run}")))
    with _CATALOG_LOCK:
        register(spark, name, current_location(spark, root, name), fmt, partition_by, schema)


def publish(df: DataFrame, root: str, name: str, partition_by: list[str] = (),
            fmt: str = "parquet", layout=None) -> DataFrame:
    """``publish_version``, returning the rows written, whatever other jobs publish meanwhile."""
    location = publish_version(df, root, name, partition_by, fmt, layout)
    return read_version(df.sparkSession, location, df.schema, partition_by, fmt)


def read_version(spark: SparkSession, location: str, schema, partition_by: list[str] = (),
                 fmt: str = "parquet") -> DataFrame:
    """One version's rows by folder; partition columns come last. Without a schema, files tell it."""
    reader = spark.read.format(fmt)
    if schema is not None:
        last = [f for f in schema.fields if f.name in partition_by]
        schema = StructType([f for f in schema.fields if f.name not in partition_by] + last)
        reader = reader.schema(schema)
    parts = version_parts(spark, location)
    if parts is None:
        return reader.load(location)
    if not parts:
        return spark.createDataFrame([], schema or StructType([]))
    # Below the table's folder, the version is one more partition level.
    base = os.path.dirname(location)
    return reader.option("basePath", base).load([os.path.join(base, p) for p in parts]).drop("version")


def publish_changes(df: DataFrame, changed: list[tuple], location: str, root: str, name: str,
                    partition_by: list[str], fmt: str = "parquet", layout=None) -> str:
    """Publish the version at ``location`` with some partitions replaced; returns the new one's folder.

    ``changed`` lists the partitions' values. ``df`` holds their new rows; those without any vanish.
    Only these rows are written. Without changes nothing is, and the old folder comes back.
    """
    if not changed:
        return location
    spark, partition_by = df.sparkSession, list(partition_by)
    run = uuid.uuid4().hex
    new = _version_dir(root, name, run)
    out = layout(df) if layout is not None else df.hint("rebalance", *partition_by)
    _writer(out, fmt, partition_by).save(new)
    gone = {"/".join(f"{k}={v}" for k, v in zip(partition_by, values)) for values in changed}
    before = version_parts(spark, location)
    if before is None:
        before = own_parts(spark, location)
    parts = [p for p in before if p.split("/", 1)[1] not in gone] + own_parts(spark, new)
    (spark.createDataFrame([(p,) for p in sorted(parts)], "value string").coalesce(1)
     .write.text(os.path.join(new, "_parts")))
    _enter(spark, root, name, run, fmt, partition_by, df.schema)
    return new


def expire_versions(spark: SparkSession, root: str, name: str,
                    least_age: timedelta = timedelta(0)) -> int:
    """Remove data files that the current version doesn't use; returns how many.

    Only files that went out of use at least ``least_age`` ago go. Those of a version without a log
    entry, left by a stopped run or still being written, count from a day after their last change. The
    current version is read before anything is removed, so a run that stops midway can be repeated.
    """
    log = _entries(spark, root, name)
    entries = log.collect() if log is not None else []
    if not entries:
        return 0
    table, now = _table_dir(root, name), datetime.now(timezone.utc)
    out_of_use: dict[str, datetime | None] = {}
    used_until = None
    for entry in entries:
        location = _version_dir(root, name, entry["run"])
        parts = version_parts(spark, location)
        for part in own_parts(spark, location) if parts is None else parts:
            out_of_use.setdefault(part, used_until)
        used_until = datetime.fromisoformat(entry["published_at"])
    known = {entry["run"]: datetime.fromisoformat(entry["published_at"]) for entry in entries}
    removed = 0
    folders: dict[str, list[files.File]] = {}
    for file in files.list_files(spark, table):
        inner = file.path.split(f"{table}/", 1)[1]
        if inner.startswith("version=") and "/_" not in inner:
            folders.setdefault(os.path.dirname(inner), []).append(file)
    for folder, held in folders.items():
        run = folder.split("/")[0].removeprefix("version=")
        if folder in out_of_use:
            since = out_of_use[folder]
        elif run in known:
            since = known[run]
        else:
            newest = max(file.modified_ms for file in held) / 1000
            since = datetime.fromtimestamp(newest, timezone.utc) + UNFINISHED
        if since is not None and now - since >= least_age:
            removed += sum(files.remove(spark, file.path) for file in held)
    return removed


def read_current(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read the published version of ``name`` by path (no catalog needed)."""
    location = current_location(spark, root, name)
    if location is None:
        raise FileNotFoundError(f"table {name} has not been published under {root}")
    return read_version(spark, location, None, fmt=fmt)


def row_count_frame(spark: SparkSession, counts: list[tuple]) -> DataFrame:
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
