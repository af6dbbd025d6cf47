"""Jobs that build and publish the lake: silver, the five gold tables, clustering and refresh.

Published tables live under the session's warehouse (one lake per delivered-data folder, see
``ridelake.session.lake_root``) and are registered as ``silver.yellow_taxi`` and ``gold.*``.
Publishing gold (``publish_gold``, ``full_refresh``) reads the published silver table, so lineage
is cut at the silver write and a lost executor during the gold build recomputes from silver
files, not from raw input. Jobs that publish a single gold table derive silver in the same plan.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.contract import (
    DIM_DATETIME_TABLE,
    DIM_LOCATION_TABLE,
    DIM_PAYMENT_TABLE,
    FACT_PARTITIONS,
    FACT_TABLE,
    FLAT_TABLE,
    PICKUP,
    SILVER_COLUMN_NAMES,
    SILVER_PARTITIONS,
    SILVER_SCHEMA,
    SILVER_TABLE,
)
from ridelake.jobs.common import conformed_rows, silver_rows, silver_rows_by
from ridelake.operators.dimensional import BROADCAST_ROW_LIMIT, has_at_most
from ridelake.operators.zorder import clustered, code_rank, files_for, key_code
from ridelake.plans import checks, gold
from ridelake.plans.silver import conform_current, conform_legacy
from ridelake.session import checkpoint_root, lake_root, prepare
from ridelake.sinks import tables
from ridelake.sources import trips

CLUSTER_KEYS = ["pickup_location_sk", "dropoff_location_sk", "payment_sk"]
# Target rows per clustered fact file (about 64 MB of Parquet for this fact), and the fewest files
# that a month of average size is cut into: each key is narrowed by half with two cuts.
CLUSTER_ROWS_PER_FILE = 1_000_000
CLUSTER_FILES_PER_MONTH = 16

GOLD_PARTITIONS = {
    FACT_TABLE: FACT_PARTITIONS, DIM_LOCATION_TABLE: [], DIM_DATETIME_TABLE: [], DIM_PAYMENT_TABLE: [],
    FLAT_TABLE: FACT_PARTITIONS,
}


class EmptyInput(RuntimeError):
    """No delivered row has a pickup; existing tables are left as they are."""


def require_rows(conformed: DataFrame) -> None:
    """Fail unless some delivered row has a pickup (reads at most one row)."""
    if conformed.where(F.col(PICKUP).isNotNull()).limit(1).count() == 0:
        raise EmptyInput("no delivered trip row with a pickup time")


# ----- conforming -------------------------------------------------------------------------

def conform_current_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current-format rows in contract form, repeats kept."""
    prepare(spark, source_dir)
    return conform_current(trips.read_current(spark, source_dir))


def conform_legacy_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Older-format rows in contract form, repeats kept."""
    prepare(spark, source_dir)
    return conform_legacy(trips.read_legacy(spark, source_dir))


# ----- silver -----------------------------------------------------------------------------

def publish_silver(silver: DataFrame, root: str, layout=None) -> str:
    """Write silver by pickup day as a new version, register it and return its folder."""
    return tables.publish_version(silver.select(*SILVER_COLUMN_NAMES), root, SILVER_TABLE,
                                  SILVER_PARTITIONS, layout=layout)


def read_silver(spark: SparkSession, location: str) -> DataFrame:
    """The rows of one silver version."""
    return tables.read_version(spark, location, SILVER_SCHEMA, SILVER_PARTITIONS).select(
        *SILVER_COLUMN_NAMES)


def build_silver_version(spark: SparkSession, source_dir: str, root: str | None = None) -> str:
    """Conform, deduplicate and publish silver; fails before writing when no row has a pickup.

    Returns the folder written, so that later steps of a job read their own version. ``root`` is the
    lake to write to, by default that of ``source_dir``.
    """
    prepare(spark, source_dir)
    require_rows(conformed_rows(spark, source_dir))
    return publish_silver(silver_rows_by(spark, source_dir, SILVER_PARTITIONS),
                          root or lake_root(spark, source_dir), tables.as_laid)


def build_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """``build_silver_version``, returning the published rows."""
    return read_silver(spark, build_silver_version(spark, source_dir))


def silver_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build, publish and return the silver trip table."""
    return build_silver(spark, source_dir)


# ----- gold -------------------------------------------------------------------------------

def publish_gold_versions(silver: DataFrame, root: str, cluster: bool = False) -> dict[str, str]:
    """Write and register the five gold tables from silver; returns each one's version folder.

    The five writes are independent Spark jobs and run concurrently, so the small dimension
    jobs share the cluster with the two facts instead of waiting for them. Silver's files hold a day
    each, so the facts are written from them without a shuffle. With ``cluster`` the star fact is
    z-ordered on its location and payment keys as it is written, which saves rewriting it afterwards.
    """
    plans = [
        (FACT_TABLE, gold.fact_trips(silver), cluster_layout(silver) if cluster else tables.as_laid),
        (DIM_LOCATION_TABLE, gold.dim_location(silver), tables.as_laid),
        (DIM_DATETIME_TABLE, gold.dim_datetime(silver), tables.as_laid),
        (DIM_PAYMENT_TABLE, gold.dim_payment(silver), tables.as_laid),
        (FLAT_TABLE, gold.fact_trips_flat(silver), tables.as_laid),
    ]

    def write(plan):
        name, df, layout = plan
        return name, tables.publish_version(df, root, name, GOLD_PARTITIONS[name], layout=layout)

    with ThreadPoolExecutor(max_workers=len(plans)) as pool:
        return dict(pool.map(write, plans))


def publish_gold_from(silver: DataFrame, root: str, cluster: bool = False) -> DataFrame:
    """``publish_gold_versions``, returning one row per table: name, rows, partition columns."""
    spark = silver.sparkSession
    versions = publish_gold_versions(silver, root, cluster)
    rows = [(name, read_gold(spark, name, location).count(), ",".join(GOLD_PARTITIONS[name]))
            for name, location in versions.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, "
                                       "partition_columns string")


def read_gold(spark: SparkSession, name: str, location: str) -> DataFrame:
    """The rows of one version of a gold table."""
    return tables.read_version(spark, location, None, GOLD_PARTITIONS[name])


def publish_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build silver, then write and register the five gold tables from the published silver."""
    root = lake_root(spark, source_dir)
    silver = build_silver(spark, source_dir)
    return publish_gold_from(silver, root)


def _silver_for_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver rows for a single gold table: derived in the same plan, not written first."""
    return silver_rows(spark, source_dir)


def fact_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish and return the star fact (keys hashed inline, partitioned by year and month)."""
    silver = silver_rows_by(spark, source_dir, FACT_PARTITIONS)
    return tables.publish(gold.fact_trips(silver), lake_root(spark, source_dir), FACT_TABLE,
                          FACT_PARTITIONS, layout=tables.as_laid).select(*gold.FACT_COLUMNS)


def fact_trips_flat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish and return the join-free flat fact, partitioned by year and month."""
    silver = silver_rows_by(spark, source_dir, FACT_PARTITIONS)
    return tables.publish(gold.fact_trips_flat(silver), lake_root(spark, source_dir), FLAT_TABLE,
                          FACT_PARTITIONS, layout=tables.as_laid).select(*gold.FLAT_COLUMNS)


def dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish and return the location dimension."""
    silver = _silver_for_gold(spark, source_dir)
    return tables.publish(gold.dim_location(silver), lake_root(spark, source_dir),
                          DIM_LOCATION_TABLE, layout=tables.as_laid)


def dim_datetime(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish and return the datetime dimension."""
    silver = _silver_for_gold(spark, source_dir)
    return tables.publish(gold.dim_datetime(silver), lake_root(spark, source_dir),
                          DIM_DATETIME_TABLE, layout=tables.as_laid)


def dim_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish and return the payment dimension."""
    silver = _silver_for_gold(spark, source_dir)
    return tables.publish(gold.dim_payment(silver), lake_root(spark, source_dir),
                          DIM_PAYMENT_TABLE, layout=tables.as_laid)


def fact_trips_joined(spark: SparkSession, source_dir: str) -> DataFrame:
    """The star fact by lookups in the dimensions built from the same silver rows.

    Silver and the dimensions are checkpointed once, so that checking their sizes and joining them
    doesn't derive them again.
    """
    checkpoint_root(spark)
    silver = silver_rows(spark, source_dir).checkpoint()
    dimensions = (gold.dim_location(silver), gold.dim_datetime(silver), gold.dim_payment(silver))
    return gold.fact_trips_joined(silver, *[d.checkpoint() for d in dimensions])


# ----- clustering ---------------------------------------------------------------------------

def cluster_files(rows: DataFrame, rows_per_file: int) -> int:
    """Files for a clustered fact: by rows, but CLUSTER_FILES_PER_MONTH for each full month.

    A month counts as full if it has a tenth of the largest month's rows or more, so the few trips
    of clock errors don't add files.
    """
    months = rows.groupBy(*FACT_PARTITIONS).count()
    total, largest = months.agg(F.sum("count"), F.max("count")).head()
    full = months.where(F.col("count") * 10 >= (largest or 0)).count()
    return max(files_for(total or 0, rows_per_file), CLUSTER_FILES_PER_MONTH * full)


def cluster_layout(rows: DataFrame, rows_per_file: int = CLUSTER_ROWS_PER_FILE):
    """How a star fact over these rows is laid out: z-ordered on its three keys within each month.

    The shuffle doesn't move the long keys. That of the pickup is derived again. The others, few and often
    repeated, travel as numbers and are looked up afterwards, if each has a number of its own.
    """
    files = cluster_files(rows, rows_per_file)

    def layout(fact: DataFrame) -> DataFrame:
        narrow = fact.drop("pickup_datetime_sk")
        keys = narrow.select(F.explode(F.array(*CLUSTER_KEYS)).alias("key")).distinct()
        checkpoint_root(fact.sparkSession)
        keys = keys.select("key", key_code("key").alias("code")).checkpoint()
        if not has_at_most(keys, BROADCAST_ROW_LIMIT) or keys.count() > keys.select("code").distinct().count():
            laid = clustered(narrow, CLUSTER_KEYS, FACT_PARTITIONS, files)
        else:
            laid = clustered(narrow.withColumns({k: key_code(k) for k in CLUSTER_KEYS}), CLUSTER_KEYS,
                             FACT_PARTITIONS, files, rank=code_rank)
            for k in CLUSTER_KEYS:
                named = F.broadcast(keys.select(F.col("code").alias(k), F.col("key").alias(f"__{k}")))
                laid = laid.join(named, k, "left").drop(k).withColumnRenamed(f"__{k}", k)
        return gold.with_pickup_key(laid).select(*fact.columns)

    return layout


def cluster_fact(fact: DataFrame, root: str,
                 rows_per_file: int = CLUSTER_ROWS_PER_FILE) -> DataFrame:
    """Rewrite a published star fact z-ordered on its three keys within each month."""
    return tables.publish(fact, root, FACT_TABLE, FACT_PARTITIONS,
                          layout=cluster_layout(fact, rows_per_file)).select(*gold.FACT_COLUMNS)


def cluster_fact_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the star fact, then rewrite it clustered; returns the clustered table."""
    return cluster_fact(fact_trips(spark, source_dir), lake_root(spark, source_dir))


def file_key_ranges(fact: DataFrame, keys: list[str] = CLUSTER_KEYS) -> DataFrame:
    """Per data file: its partition, row count and min/max of each clustering key."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for k in keys:
        aggs += [F.min(k).alias(f"min_{k}"), F.max(k).alias(f"max_{k}")]
    return (fact.withColumn("file_path", F.input_file_name())
            .groupBy("file_path", "year", "month").agg(*aggs))


def fact_file_key_ranges(spark: SparkSession, source_dir: str,
                         rows_per_file: int = CLUSTER_ROWS_PER_FILE) -> DataFrame:
    """Cluster the published fact and report each written file's key ranges."""
    return file_key_ranges(cluster_fact(fact_trips(spark, source_dir),
                                        lake_root(spark, source_dir), rows_per_file))


def fact_file_skipping_share(spark: SparkSession, source_dir: str,
                             rows_per_file: int = CLUSTER_ROWS_PER_FILE) -> DataFrame:
    """Cluster the published fact and report, per clustering key, the mean share of its files
    that an equality filter on one key value would still have to read."""
    fact = cluster_fact(fact_trips(spark, source_dir), lake_root(spark, source_dir), rows_per_file)
    return checks.file_skipping_share(file_key_ranges(fact), fact, CLUSTER_KEYS)


# ----- refresh ----------------------------------------------------------------------------

def refresh_from_silver(silver: DataFrame, root: str) -> DataFrame:
    """Publish gold from the published silver with the fact clustered; one row per table."""
    spark = silver.sparkSession
    published = publish_gold_from(silver, root, cluster=True)
    rows = [(SILVER_TABLE, silver.count())]
    rows += [(r["table_name"], r["row_count"]) for r in published.collect()]
    return tables.row_count_frame(spark, rows)


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild silver from both delivered formats, then gold with the fact clustered.

    Silver is written and registered before any gold table is touched; an empty input fails
    before anything is written. Every table swaps whole, so a rerun after a failure ends with the
    same tables as an uninterrupted run.
    """
    silver = build_silver(spark, source_dir)
    return refresh_from_silver(silver, lake_root(spark, source_dir))


# ----- checks -----------------------------------------------------------------------------

def dimension_key_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per fact key column of freshly published tables: NULL keys, orphan keys and duplicate
    dimension keys."""
    versions = publish_gold_versions(build_silver(spark, source_dir), lake_root(spark, source_dir))
    return checks.dimension_key_integrity(*[
        read_gold(spark, name, versions[name])
        for name in (FACT_TABLE, DIM_LOCATION_TABLE, DIM_DATETIME_TABLE, DIM_PAYMENT_TABLE)])


def star_hourly_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per (year, month, hour) answered through the datetime dimension."""
    silver = silver_rows(spark, source_dir)
    return checks.star_hourly_trips(gold.fact_trips(silver), gold.dim_datetime(silver))


def daily_trip_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and revenue per pickup day, one row per silver partition."""
    return checks.daily_trip_counts(silver_rows(spark, source_dir))


def silver_required_columns_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish silver and validate its promised columns; fails on a broken promise."""
    silver = build_silver(spark, source_dir)
    return checks.require_promised_columns(checks.promised_columns_profile(silver))


def layer_row_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts from raw input through the silver and fact tables that this job publishes."""
    prepare(spark, source_dir)
    root = lake_root(spark, source_dir)
    raw = conformed_rows(spark, source_dir)
    silver = build_silver(spark, source_dir)
    fact = tables.publish(gold.fact_trips(silver), root, FACT_TABLE, FACT_PARTITIONS,
                          layout=tables.as_laid)
    flat = tables.publish(gold.fact_trips_flat(silver), root, FLAT_TABLE, FACT_PARTITIONS,
                          layout=tables.as_laid)
    return checks.layer_row_reconciliation(spark, raw, silver, fact, flat)
