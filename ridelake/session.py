"""Session settings every job relies on, and the shared folders it writes to."""

from __future__ import annotations

import hashlib
import math
import os

from pyspark.sql import SparkSession

from ridelake.sources import trips

# How many parts a shuffle starts with, at least, and how much of the delivered files goes into one.
# Adaptive execution joins small parts, but can't cut a part whose rows are grouped, so the number grows
# with the tables to keep a task's share of them small.
SHUFFLE_PARTS = 200
BYTES_A_PART = 4 << 20
# How much shuffled data a task takes. Merging repeats needs about fifteen times that in memory.
TASK_BYTES = "16m"
# How much of a table's files a task reads. Trips take many times that in memory while repeats merge.
READ_BYTES = "16m"


def delivered_bytes(spark: SparkSession, source_dir: str) -> int:
    """The size of a folder's delivered trip files, from the file system alone."""
    total = 0
    for name in trips.TABLES:
        at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(trips.table_path(source_dir, name))
        system = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if system.exists(at):
            total += system.getContentSummary(at).getLength()
    return total


def prepare(spark: SparkSession, source_dir: str | None = None) -> SparkSession:
    """Fix the session time zone to UTC, keep adaptive execution on, and keep tasks small.

    With ``source_dir``, shuffles are cut by the size of the trips delivered there.

    Trip timestamps are zoneless wall-clock values. Reading them as timestamps, taking calendar
    parts and hashing their text all follow the session time zone, so one fixed zone without
    daylight saving keeps every wall-clock value intact.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    parts = max(SHUFFLE_PARTS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    if source_dir is not None:
        parts = max(parts, math.ceil(delivered_bytes(spark, source_dir) / BYTES_A_PART))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", parts)
    if spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None:
        spark.conf.set("spark.sql.files.maxPartitionBytes", READ_BYTES)
    if spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", None) is None:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", TASK_BYTES)
    return spark


def warehouse_dir(spark: SparkSession) -> str:
    path = spark.conf.get("spark.sql.warehouse.dir")
    if path.startswith("file:"):
        path = path[len("file:"):]
    return path


def lake_root(spark: SparkSession, source_dir: str) -> str:
    """The lake folder for one delivered-data folder, inside the session's warehouse.

    Each source folder gets its own lake, so tables and stream progress of different inputs never
    mix.
    """
    src = source_dir.rstrip("/")
    if "://" not in src:
        src = os.path.abspath(src)
    tag = hashlib.sha256(src.encode()).hexdigest()[:10]
    return os.path.join(warehouse_dir(spark), "ridelake", f"{os.path.basename(src)}-{tag}")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When the session names none, one is set inside the warehouse, which is shared storage.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = os.path.join(warehouse_dir(spark), "_checkpoints")
        spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path
