"""Readers for the delivered trip tables.

Each table is a Parquet dataset; its path is an argument. The readers only name the data, so
Catalyst still prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

CURRENT = "trip_records"
LEGACY = "trip_records_legacy"
REDELIVERIES = "trip_redeliveries"
LANDING_LISTING = "raw_files"
TABLES = [CURRENT, LEGACY, REDELIVERIES, LANDING_LISTING]


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def read_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the current exporter: mixed-case names, ``source_file`` naming the delivery."""
    return read_table(spark, source_dir, CURRENT)


def read_legacy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the older exporter: upper-case names, narrower integers, text tips."""
    return read_table(spark, source_dir, LEGACY)


def read_redeliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole re-sent versions of current-format files, stamped with ``delivered_at``."""
    return read_table(spark, source_dir, REDELIVERIES)


def read_landing_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    """A landing-folder listing with file bytes: path, modification_time, length, content."""
    return read_table(spark, source_dir, LANDING_LISTING)


def source_file_column(df: DataFrame) -> str:
    """The delivery-file column of a trip table, whatever its case."""
    for c in df.columns:
        if c.lower() == "source_file":
            return c
    raise ValueError("table has no source_file column")
