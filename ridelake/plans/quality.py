"""Load ledgers and data-quality profiles of the delivered files, before and after conforming."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.contract import PICKUP, TRIP_COLUMN_NAMES
from ridelake.operators.conform import conform
from ridelake.sources.trips import source_file_column


def _one():
    return F.lit(1)


# Folder part of a delivery path that names its month: yellow_taxi/YYYY/MM/.
DELIVERY_MONTH_PATTERN = r"yellow_taxi/([0-9]{4})/([0-9]{2})/"


def conformed_with_file(df: DataFrame, fmt: str) -> DataFrame:
    """Contract columns plus ``source_file`` and ``format`` for per-file ledgers."""
    src = source_file_column(df)
    out = conform(df, keep=[src])
    if src != "source_file":
        out = out.withColumnRenamed(src, "source_file")
    return out.withColumn("format", F.lit(fmt))


def dedup_report_by_file(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Per delivery file: rows read, distinct conformed rows and rows without a pickup.

    Rows are first counted per (file, conformed row), a partial aggregate that collapses repeats
    inside each task, then summed per file.
    """
    rows = conformed_with_file(current, "current").unionByName(
        conformed_with_file(legacy, "legacy"))
    per_row = rows.groupBy("source_file", "format", *TRIP_COLUMN_NAMES).agg(
        F.count(_one()).alias("__n"))
    return per_row.groupBy("source_file", "format").agg(
        F.sum("__n").cast("bigint").alias("rows"),
        F.count(_one()).alias("distinct_rows"),
        F.sum(F.when(F.col(PICKUP).isNull(), F.col("__n")).otherwise(0)).cast("bigint")
        .alias("null_pickup_rows"),
    ).select("source_file", "format", "rows", "distinct_rows", "null_pickup_rows")


def late_records_by_file(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Per delivery file: pickups before and after the month named by the file's folders."""
    rows = (conformed_with_file(current, "current").select("source_file", PICKUP)
            .unionByName(conformed_with_file(legacy, "legacy").select("source_file", PICKUP)))
    fy = F.regexp_extract("source_file", DELIVERY_MONTH_PATTERN, 1)
    fm = F.regexp_extract("source_file", DELIVERY_MONTH_PATTERN, 2)
    with_month = rows.withColumns({
        "file_year": F.when(fy != "", fy.cast("int")),
        "file_month": F.when(fm != "", fm.cast("int")),
    })
    file_index = F.col("file_year") * 12 + F.col("file_month")
    pickup_index = F.year(PICKUP) * 12 + F.month(PICKUP)
    return with_month.groupBy("source_file", "file_year", "file_month").agg(
        F.count(F.col(PICKUP)).alias("rows"),
        F.count_if(pickup_index < file_index).alias("before_month_rows"),
        F.count_if(pickup_index > file_index).alias("after_month_rows"),
    )


def column_null_profile(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Per delivery file and contract column: rows and NULLs after conforming."""
    rows = conformed_with_file(current, "current").unionByName(
        conformed_with_file(legacy, "legacy"))
    wide = rows.groupBy("source_file").agg(
        F.count(_one()).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in TRIP_COLUMN_NAMES])
    return wide.unpivot(["source_file", "rows"], TRIP_COLUMN_NAMES, "column_name",
                        "null_count").select("source_file", "column_name", "rows", "null_count")


def _flag_rows(df: DataFrame, fmt: str) -> DataFrame:
    lower = {c.lower(): c for c in df.columns}
    vendor = F.col(lower["vendorid"]).cast("bigint")
    flag = F.col(lower["store_and_fwd_flag"])
    return df.select(F.lit(fmt).alias("format"), vendor.alias("vendor_id"), flag.alias("flag"))


def store_and_forward_share(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Share of raw rows held in the vehicle before sending, per file format and vendor."""
    rows = _flag_rows(current, "current").unionByName(_flag_rows(legacy, "legacy"))
    flagged = F.upper(F.trim(F.col("flag"))) == "Y"
    agg = rows.groupBy("format", "vendor_id").agg(
        F.count(_one()).alias("rows"),
        F.count_if(flagged).alias("flagged_rows"),
        F.count_if(F.col("flag").isNull()).alias("null_flag_rows"),
    )
    return agg.withColumn("flagged_share", F.col("flagged_rows") / F.col("rows"))


def cross_format_duplicates(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Per pickup month: distinct legacy trips and how many equal some current-format trip.

    Both formats are tagged and grouped on all 18 contract columns (NULL equal to NULL) in one
    aggregate, instead of an 18-column join.
    """
    tagged = (conform(current).where(F.col(PICKUP).isNotNull())
              .withColumns({"__cur": _one(), "__leg": F.lit(0)})
              .unionByName(conform(legacy).where(F.col(PICKUP).isNotNull())
                           .withColumns({"__cur": F.lit(0), "__leg": _one()})))
    trips = tagged.groupBy(*TRIP_COLUMN_NAMES).agg(
        F.max("__cur").alias("cur"), F.max("__leg").alias("leg"))
    return (trips.where(F.col("leg") == 1)
            .groupBy(F.year(PICKUP).alias("year"), F.month(PICKUP).alias("month"))
            .agg(F.count(_one()).alias("legacy_trips"),
                 F.sum("cur").cast("bigint").alias("also_current")))


# DuckDB reference SQL for the delivery-file ledgers, over views named trip_records and
# trip_records_legacy.
def _conformed_with_file() -> str:
    from ridelake.plans.silver import conformed_trips_sql
    return conformed_trips_sql(", source_file, 'current' AS format", ", SOURCE_FILE, 'legacy'")


DEDUP_REPORT_BY_FILE_SQL = f"""
SELECT source_file, format, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(coalesce(sum(n) FILTER (WHERE tpep_pickup_datetime IS NULL), 0) AS BIGINT)
         AS null_pickup_rows
FROM (SELECT *, count(*) AS n FROM ({_conformed_with_file()}) c GROUP BY ALL) t
GROUP BY 1, 2"""

LATE_RECORDS_BY_FILE_SQL = f"""
SELECT source_file, file_year, file_month,
       CAST(count(tpep_pickup_datetime) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE tpep_pickup_datetime < make_timestamp(file_year, file_month, 1,
                                                                        0, 0, 0)) AS BIGINT)
         AS before_month_rows,
       CAST(count(*) FILTER (WHERE tpep_pickup_datetime >= make_timestamp(file_year, file_month, 1,
                                                                         0, 0, 0)
                                   + INTERVAL 1 MONTH) AS BIGINT) AS after_month_rows
FROM (SELECT *, CAST(regexp_extract(source_file, 'yellow_taxi/([0-9]{{4}})/', 1) AS INTEGER)
                  AS file_year,
             CAST(regexp_extract(source_file, 'yellow_taxi/[0-9]{{4}}/([0-9]{{2}})/', 1) AS INTEGER)
                  AS file_month
      FROM ({_conformed_with_file()}) c) t
GROUP BY 1, 2, 3"""

COLUMN_NULL_PROFILE_SQL = f"""
WITH c AS ({_conformed_with_file()})
SELECT source_file, column_name, CAST(rows AS BIGINT) AS rows, CAST(null_count AS BIGINT) AS null_count
FROM (UNPIVOT (SELECT source_file, count(*) AS rows,
                      {", ".join(f"count(*) FILTER (WHERE {n} IS NULL) AS {n}"
                                 for n in TRIP_COLUMN_NAMES)}
               FROM c GROUP BY source_file)
      ON {", ".join(TRIP_COLUMN_NAMES)} INTO NAME column_name VALUE null_count)"""

STORE_AND_FORWARD_SHARE_SQL = """
SELECT format, vendor_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE upper(trim(flag)) = 'Y') AS BIGINT) AS flagged_rows,
       CAST(count(*) FILTER (WHERE flag IS NULL) AS BIGINT) AS null_flag_rows,
       count(*) FILTER (WHERE upper(trim(flag)) = 'Y') / count(*) AS flagged_share
FROM (SELECT 'current' AS format, CAST(VendorID AS BIGINT) AS vendor_id,
             CAST(store_and_fwd_flag AS VARCHAR) AS flag FROM trip_records
      UNION ALL
      SELECT 'legacy', CAST(VENDORID AS BIGINT), CAST(STORE_AND_FWD_FLAG AS VARCHAR)
      FROM trip_records_legacy) t
GROUP BY 1, 2"""

CROSS_FORMAT_DUPLICATES_SQL = f"""
WITH c AS ({_conformed_with_file()}),
     cur AS (SELECT * EXCLUDE (source_file, format) FROM c
             WHERE format = 'current' AND tpep_pickup_datetime IS NOT NULL),
     leg AS (SELECT DISTINCT * EXCLUDE (source_file, format) FROM c
             WHERE format = 'legacy' AND tpep_pickup_datetime IS NOT NULL),
     both_formats AS (SELECT * FROM leg INTERSECT SELECT * FROM cur),
     per_month AS (SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS year,
                          CAST(month(tpep_pickup_datetime) AS INTEGER) AS month,
                          CAST(count(*) AS BIGINT) AS legacy_trips FROM leg GROUP BY 1, 2),
     shared AS (SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS year,
                       CAST(month(tpep_pickup_datetime) AS INTEGER) AS month,
                       CAST(count(*) AS BIGINT) AS also_current FROM both_formats GROUP BY 1, 2)
SELECT p.year, p.month, p.legacy_trips, CAST(coalesce(s.also_current, 0) AS BIGINT) AS also_current
FROM per_month p LEFT JOIN shared s ON p.year = s.year AND p.month = s.month"""


TRIP_KEY = ["vendorid", "pulocationid", "dolocationid", "tpep_pickup_datetime",
            "tpep_dropoff_datetime"]


def conflicting_trip_versions(silver: DataFrame) -> DataFrame:
    """Trips held more than once with differing details: the key, how many rows share it, and the
    names of the columns in which they differ (NULL differs from any value)."""
    others = [c for c in TRIP_COLUMN_NAMES if c not in TRIP_KEY]
    rows = F.count(F.lit(1))
    differs = [F.when((F.min(c) != F.max(c)) | ((F.count(c) > 0) & (F.count(c) < rows)), F.lit(c))
               for c in others]
    return (silver.dropna(subset=TRIP_KEY).groupBy(*TRIP_KEY)
            .agg(rows.alias("versions"), F.array_compact(F.array(*differs)).alias("differing_columns"))
            .where("versions > 1"))
