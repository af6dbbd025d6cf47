"""Checks over the published layers: row reconciliation, key integrity and promised columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.contract import PICKUP, PROMISED_SILVER_COLUMNS
from ridelake.operators.conform import union_by_name


class MissingPromisedColumn(RuntimeError):
    """The silver table lacks a promised column or has NULL pickups."""


# Fact key columns and the dimension (and its key column) each resolves in.
FACT_KEY_ROLES = [
    ("pickup_datetime_sk", "datetime"),
    ("pickup_location_sk", "location"),
    ("dropoff_location_sk", "location"),
    ("payment_sk", "payment"),
]


def dimension_key_integrity(fact: DataFrame, dim_loc: DataFrame, dim_dt: DataFrame,
                            dim_pay: DataFrame) -> DataFrame:
    """Per fact key column: fact rows, NULL keys, keys missing from the dimension, and keys that
    occur more than once in the dimension.

    Fact and dimensions are counted by key in one aggregate, map-side first, so each distinct key is
    moved once and nothing is joined.
    """
    used = F.array(*[F.struct(F.lit(dim).alias("dim"), F.col(name).alias("key"), F.lit(name).alias("role"))
                     for name, dim in FACT_KEY_ROLES])
    held = [df.select(F.lit(dim).alias("dim"), F.col(f"{dim}_sk").alias("key"), F.lit("dim").alias("role"))
            .where(F.col("key").isNotNull())
            for dim, df in (("location", dim_loc), ("datetime", dim_dt), ("payment", dim_pay))]
    per_key = union_by_name([fact.select(F.inline(used)), *held]).groupBy("dim", "key").agg(
        *[F.count_if(F.col("role") == name).alias(name) for name, _ in FACT_KEY_ROLES],
        F.count_if(F.col("role") == "dim").alias("dim_rows"))
    roles = F.array(*[F.struct(F.lit(name).alias("key_column"), F.lit(dim).alias("role_dim"),
                               F.col(name).alias("rows")) for name, dim in FACT_KEY_ROLES])
    known = F.col("key").isNotNull()
    return (per_key.select("dim", "key", "dim_rows", F.inline(roles)).where("dim = role_dim")
            .groupBy("key_column").agg(
                F.sum("rows").alias("fact_rows"),
                F.sum(F.when(~known, F.col("rows")).otherwise(0)).alias("null_keys"),
                F.sum(F.when(known & (F.col("dim_rows") == 0), F.col("rows")).otherwise(0))
                .alias("orphan_keys"),
                F.count_if(known & (F.col("dim_rows") > 1)).alias("duplicate_dim_keys"))
            .where("fact_rows > 0"))


def star_hourly_trips(fact: DataFrame, dim_dt: DataFrame) -> DataFrame:
    """Trips per (year, month, hour) answered through the datetime dimension.

    The fact is first reduced to trips per pickup key, so the join with the (large) datetime
    dimension is over distinct timestamps; a left join keeps trips whose key is missing.
    """
    per_key = fact.groupBy("pickup_datetime_sk").agg(F.count(F.lit(1)).alias("trips"))
    joined = per_key.join(dim_dt, per_key["pickup_datetime_sk"] == dim_dt["datetime_sk"], "left")
    return (joined.groupBy(dim_dt["year"], dim_dt["month"], dim_dt["hour"])
            .agg(F.sum("trips").cast("bigint").alias("trips")))


def daily_trip_counts(silver: DataFrame) -> DataFrame:
    """Trips and revenue per pickup day: one row per silver partition."""
    return (silver.groupBy("year", "month", "day")
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue")))


def promised_columns_profile(silver: DataFrame) -> DataFrame:
    """Presence, type and NULL count of each promised silver column, from one scan."""
    spark = silver.sparkSession
    types = {f.name: f.dataType.simpleString() for f in silver.schema.fields}
    present = [n for n, _ in PROMISED_SILVER_COLUMNS if n in types]
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.sum(F.when(F.col(n).isNull(), 1).otherwise(0)).alias(n) for n in present]
    row = silver.agg(*aggs).collect()[0]
    rows = row["__rows"]
    out = []
    for name, _ in PROMISED_SILVER_COLUMNS:
        if name in types:
            out.append((name, True, types[name], rows, int(row[name] or 0)))
        else:
            out.append((name, False, None, rows, None))
    return spark.createDataFrame(
        out, "column_name string, present boolean, spark_type string, rows bigint, "
             "null_count bigint")


def require_promised_columns(profile: DataFrame) -> DataFrame:
    """Fail when a promised column is missing or the pickup has NULLs."""
    bad = profile.where(~F.col("present") |
                        ((F.col("column_name") == PICKUP) & (F.col("null_count") > 0))).collect()
    if bad:
        raise MissingPromisedColumn(f"silver breaks its promised columns: {bad}")
    return profile


def layer_row_reconciliation(spark: SparkSession, raw: DataFrame, silver: DataFrame,
                             fact: DataFrame, flat: DataFrame) -> DataFrame:
    """One row reconciling raw rows, NULL pickups, silver rows, merged repeats and both facts."""
    r = raw.agg(F.count(F.lit(1)).alias("raw_rows"),
                F.sum(F.when(F.col(PICKUP).isNull(), 1).otherwise(0)).alias("null_pickup_rows")
                ).collect()[0]
    silver_rows = silver.count()
    fact_rows = fact.count()
    flat_rows = flat.count()
    raw_rows, null_rows = r["raw_rows"], int(r["null_pickup_rows"] or 0)
    merged = raw_rows - null_rows - silver_rows
    row = (raw_rows, null_rows, silver_rows, merged, fact_rows, flat_rows,
           fact_rows == silver_rows and flat_rows == silver_rows)
    return spark.createDataFrame(
        [row], "raw_rows bigint, null_pickup_rows bigint, silver_rows bigint, merged_rows bigint, "
               "fact_rows bigint, flat_rows bigint, facts_match boolean")


def file_skipping_share(files: DataFrame, fact: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: files, distinct values, and the mean share of files whose [min, max] range admits
    an equality filter on a value of that key (lower is better; 1.0 means no file is skipped).

    ``files`` has one row per data file with ``min_<key>`` and ``max_<key>``. Instead of joining
    every value with every file, range starts (+1), range ends (-1, just after the end) and the
    key's values are merged into one ordered sweep per key; the running sum at a value is the
    number of files admitting it. A key's sweep holds two rows per file plus one per distinct
    value.
    """
    events = None
    values = None
    for k in keys:
        starts = files.select(F.lit(k).alias("key"), F.col(f"min_{k}").alias("v"),
                              F.lit(0).alias("phase"), F.lit(1).alias("delta"))
        ends = files.select(F.lit(k).alias("key"), F.col(f"max_{k}").alias("v"),
                            F.lit(2).alias("phase"), F.lit(-1).alias("delta"))
        probes = (fact.select(F.col(k).alias("v")).where(F.col("v").isNotNull()).distinct()
                  .select(F.lit(k).alias("key"), "v", F.lit(1).alias("phase"),
                          F.lit(0).alias("delta")))
        part = starts.unionByName(ends).unionByName(probes)
        events = part if events is None else events.unionByName(part)
        counts = files.agg(F.count(F.lit(1)).alias("files")).select(F.lit(k).alias("key"), "files")
        values = counts if values is None else values.unionByName(counts)
    order = Window.partitionBy("key").orderBy("v", "phase").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    swept = events.withColumn("open_files", F.sum("delta").over(order)).where(F.col("phase") == 1)
    per_key = swept.groupBy("key").agg(F.count(F.lit(1)).alias("values"),
                                       F.avg("open_files").alias("__open"))
    return (per_key.join(values, "key")
            .select(F.col("key").alias("key_column"), "files", "values",
                    (F.col("__open") / F.col("files")).alias("mean_file_share")))
