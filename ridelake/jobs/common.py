"""Shared steps of the jobs: read the delivered tables and derive silver and the facts lazily."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators.conform import union_by_name
from ridelake.plans import gold, silver
from ridelake.session import prepare
from ridelake.sources import trips


def silver_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver trips from both delivered formats (not written)."""
    prepare(spark, source_dir)
    return silver.silver_trips(trips.read_current(spark, source_dir),
                               trips.read_legacy(spark, source_dir))


def silver_rows_by(spark: SparkSession, source_dir: str, partition_by: list[str]) -> DataFrame:
    """``silver_rows``, laid out for writing by ``partition_by``."""
    prepare(spark, source_dir)
    return silver.clean_by(conformed_rows(spark, source_dir), partition_by)


def conformed_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of both delivered formats in contract form, repeats kept."""
    return union_by_name([silver.conform_current(trips.read_current(spark, source_dir)),
                          silver.conform_legacy(trips.read_legacy(spark, source_dir))])


def fact_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Star fact rows derived from silver in the same plan (not written)."""
    return gold.fact_trips(silver_rows(spark, source_dir))


def flat_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flat fact rows derived from silver in the same plan (not written)."""
    return gold.fact_trips_flat(silver_rows(spark, source_dir))
