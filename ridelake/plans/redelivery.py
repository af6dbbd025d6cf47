"""Re-sent trip files: pick each file's latest version, report what changed, apply it to silver.

A re-sent file arrives whole, stamped with ``delivered_at``; the version with the largest stamp
replaces every earlier copy of that file. Versions are resolved with an aggregate (latest stamp per
file, bounded by the number of files) and a size-checked broadcast join, never with a window over a
file's rows, so one huge file is never gathered into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.contract import PICKUP, SILVER_PARTITIONS, TRIP_COLUMN_NAMES
from ridelake.operators.conform import conform
from ridelake.operators.dimensional import BROADCAST_ROW_LIMIT, has_at_most
from ridelake.plans.exploration import row_fingerprint
from ridelake.plans.silver import add_calendar_parts, clean, clean_by, silver_trips

# Fingerprints that are sent to every task, at most. They take about 80 bytes each there.
FINGERPRINT_LIMIT = 4_000_000


def _small(df: DataFrame) -> DataFrame:
    """Broadcast ``df`` when its row count is proven small; otherwise leave it to a shuffle."""
    return F.broadcast(df) if has_at_most(df, BROADCAST_ROW_LIMIT) else df


def latest_stamps(redeliveries: DataFrame) -> DataFrame:
    """Per re-sent file: its number of versions and latest delivery stamp."""
    return redeliveries.groupBy("source_file").agg(
        F.count_distinct("delivered_at").alias("versions"),
        F.max("delivered_at").alias("latest_delivered_at"))


def latest_versions(redeliveries: DataFrame) -> DataFrame:
    """Rows of each re-sent file's latest version (all rows sharing the largest stamp)."""
    latest = _small(latest_stamps(redeliveries).select("source_file", "latest_delivered_at"))
    return (redeliveries.join(latest, "source_file")
            .where(F.col("delivered_at") == F.col("latest_delivered_at"))
            .drop("latest_delivered_at"))


def replace_resent_files(current: DataFrame, redeliveries: DataFrame) -> DataFrame:
    """Current-format rows with every re-sent file replaced by its latest version."""
    resent = _small(redeliveries.select("source_file").distinct())
    kept = current.join(resent, "source_file", "left_anti")
    newest = latest_versions(redeliveries).drop("delivered_at")
    return kept.unionByName(newest.select(*kept.columns))


def applied_silver(current: DataFrame, legacy: DataFrame, redeliveries: DataFrame) -> DataFrame:
    """What the silver build gives once each re-sent file is replaced by its latest version."""
    return silver_trips(replace_resent_files(current, redeliveries), legacy)


def change_report(current: DataFrame, redeliveries: DataFrame) -> DataFrame:
    """Per re-sent file: versions, latest stamp, and distinct conformed rows kept, withdrawn and
    added by the latest version compared with the first delivery.

    Original and latest rows are tagged and grouped on (file, 18 contract columns) in one
    aggregate; NULL compares equal to NULL.
    """
    stamps = latest_stamps(redeliveries)
    files = _small(stamps.select("source_file"))
    original = (conform(current.join(files, "source_file", "left_semi"), keep=["source_file"])
                .withColumns({"__o": F.lit(1), "__l": F.lit(0)}))
    latest = (conform(latest_versions(redeliveries), keep=["source_file"])
              .withColumns({"__o": F.lit(0), "__l": F.lit(1)}))
    per_row = original.unionByName(latest).groupBy("source_file", *TRIP_COLUMN_NAMES).agg(
        F.max("__o").alias("o"), F.max("__l").alias("l"))
    counts = per_row.groupBy("source_file").agg(
        F.count_if((F.col("o") == 1) & (F.col("l") == 1)).alias("kept_rows"),
        F.count_if((F.col("o") == 1) & (F.col("l") == 0)).alias("withdrawn_rows"),
        F.count_if((F.col("o") == 0) & (F.col("l") == 1)).alias("added_rows"))
    return (stamps.join(counts, "source_file", "left")
            .select("source_file", F.col("versions").cast("bigint"),
                    F.col("latest_delivered_at").cast("timestamp").alias("latest_delivered_at"),
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ["kept_rows", "withdrawn_rows", "added_rows"]]))


def touched_days(current: DataFrame, redeliveries: DataFrame) -> DataFrame:
    """Pickup days holding a row of a re-sent file, in its first delivery or any later version;
    only these silver partitions can change."""
    files = _small(redeliveries.select("source_file").distinct())
    rows = (conform(current.join(files, "source_file", "left_semi"))
            .unionByName(conform(redeliveries)))
    return (rows.where(F.col(PICKUP).isNotNull())
            .select(F.year(PICKUP).alias("year"), F.month(PICKUP).alias("month"),
                    F.dayofmonth(PICKUP).alias("day")).distinct())


def moved_rows(current: DataFrame, redeliveries: DataFrame) -> DataFrame:
    """Fingerprints of the rows that re-sent files don't hold in every version, the first delivery included.

    Whichever of these versions silver has taken, it needs no other rows changed to take the latest. Versions
    are compared by two hashes of each row, so that few bytes move however wide the rows are.
    """
    stamps = latest_stamps(redeliveries).select("source_file", "versions")
    first = (conform(current.join(_small(stamps), "source_file", "left_semi"), keep=["source_file"])
             .withColumn("delivered_at", F.lit(None).cast(redeliveries.schema["delivered_at"].dataType)))
    rows = (first.unionByName(conform(redeliveries, keep=["source_file", "delivered_at"]))
            .where(F.col(PICKUP).isNotNull())
            .select("source_file", "delivered_at", row_fingerprint(TRIP_COLUMN_NAMES).alias("row"),
                    row_fingerprint(TRIP_COLUMN_NAMES, salt=1).alias("check")))
    held = (rows.repartition("row").distinct().groupBy("row", "source_file", "check")
            .agg(F.count(F.lit(1)).alias("held_by")))
    return (held.join(_small(stamps), "source_file").where(F.col("held_by") <= F.col("versions"))
            .select("row").distinct())


def among(rows: DataFrame, moved: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows whose fingerprint is among ``moved``, or with ``left_anti`` all others."""
    if has_at_most(moved, FINGERPRINT_LIMIT):
        moved = F.broadcast(moved)
    return rows.withColumn("row", row_fingerprint(TRIP_COLUMN_NAMES)).join(moved, "row", how).drop("row")


def delivered_by_day(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Every delivered row with a pickup, conformed, with its calendar parts and source_file.

    Stored by day, it lets an update read only the days it touches. Rows of the older format, whose files
    are never re-sent, have no source_file.
    """
    rows = conform(current, keep=["source_file"]).unionByName(
        conform(legacy).withColumn("source_file", F.lit(None).cast("string")))
    return add_calendar_parts(rows.where(F.col(PICKUP).isNotNull()))


def fingerprints(rows: DataFrame, partition_by: list[str]) -> DataFrame:
    """Order-independent fingerprint of each partition's rows: count and hash sums.

    The place of a NULL counts, so a value that moves to a neighbouring empty column is a change.
    """
    row = row_fingerprint([c for c in rows.columns if c not in partition_by])
    return rows.groupBy(*partition_by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(row.cast("decimal(38,0)")).alias("hash_sum"),
        F.sum(F.hash(row).cast("bigint")).alias("hash_mix"))


def changed_partitions(old: DataFrame, new: DataFrame, partition_by: list[str]) -> DataFrame:
    """Partitions whose rows differ between two versions of a table (either may lack the partition)."""
    a, b = fingerprints(old, partition_by).alias("a"), fingerprints(new, partition_by).alias("b")
    joined = a.join(b, partition_by, "full_outer")
    same = ((F.col("a.rows") == F.col("b.rows")) & (F.col("a.hash_sum") == F.col("b.hash_sum"))
            & (F.col("a.hash_mix") == F.col("b.hash_mix")))
    return joined.where(~F.coalesce(same, F.lit(False))).select(*partition_by)


def in_month(df: DataFrame, year: int, month: int) -> DataFrame:
    return df.where((F.col("year") == year) & (F.col("month") == month))


def silver_of_moved(current: DataFrame, legacy: DataFrame, redeliveries: DataFrame,
                    moved: DataFrame) -> DataFrame:
    """Applied silver rows with a fingerprint among ``moved`` only, each day's in one task."""
    conformed = conform(replace_resent_files(current, redeliveries)).unionByName(conform(legacy))
    return clean(among(conformed, moved)).repartition(*SILVER_PARTITIONS)


def silver_of_days(current: DataFrame, legacy: DataFrame, redeliveries: DataFrame,
                   days: DataFrame) -> DataFrame:
    """Applied silver rows of the given pickup days only.

    Identical rows share their pickup day, so rows are filtered to those days (a small broadcast
    list) before deduplication: only the touched days are shuffled, not the whole table. The rows are laid
    out for writing by day.
    """
    conformed = conform(replace_resent_files(current, redeliveries)).unionByName(conform(legacy))
    with_day = add_calendar_parts(conformed.where(F.col(PICKUP).isNotNull()))
    kept = with_day.join(_small(days), ["year", "month", "day"], "left_semi")
    return clean_by(kept, SILVER_PARTITIONS)


# DuckDB reference SQL over views named trip_records, trip_records_legacy and trip_redeliveries.
def _latest_versions_sql() -> str:
    return """
latest AS (SELECT source_file, max(delivered_at) AS latest_delivered_at,
                  count(DISTINCT delivered_at) AS versions
           FROM trip_redeliveries GROUP BY 1),
newest AS (SELECT r.* EXCLUDE (delivered_at) FROM trip_redeliveries r
           JOIN latest l ON r.source_file = l.source_file
                        AND r.delivered_at = l.latest_delivered_at),
replaced AS (SELECT * FROM trip_records
             WHERE source_file NOT IN (SELECT source_file FROM latest)
             UNION ALL BY NAME SELECT * FROM newest)"""


def _applied_silver_sql() -> str:
    from ridelake.plans.silver import conformed_trips_sql, silver_sql
    return silver_sql(conformed_trips_sql(current_table="replaced"))


APPLIED_SILVER_SQL = f"WITH {_latest_versions_sql()} {_applied_silver_sql()}"


def _reprocessed_month_sql(year: int, month: int) -> str:
    from ridelake.plans.silver import SILVER_TRIPS_SQL
    return f"""
WITH {_latest_versions_sql()},
     applied AS ({_applied_silver_sql()}),
     base AS ({SILVER_TRIPS_SQL})
SELECT * FROM applied WHERE year = {year} AND month = {month}
UNION ALL
SELECT * FROM base WHERE NOT (year = {year} AND month = {month})"""


REPROCESSED_MARCH_2023_SQL = _reprocessed_month_sql(2023, 3)


def _change_report_sql() -> str:
    from ridelake.plans.silver import conformed_current_sql
    return f"""
WITH {_latest_versions_sql()},
     original AS ({conformed_current_sql(
         "(SELECT * FROM trip_records WHERE source_file IN (SELECT source_file FROM latest))",
         ", source_file")}),
     last AS ({conformed_current_sql("newest", ", source_file")}),
     kept AS (SELECT source_file, count(*) AS n
              FROM (SELECT * FROM original INTERSECT SELECT * FROM last) t GROUP BY 1),
     withdrawn AS (SELECT source_file, count(*) AS n
                   FROM (SELECT * FROM original EXCEPT SELECT * FROM last) t GROUP BY 1),
     added AS (SELECT source_file, count(*) AS n
               FROM (SELECT * FROM last EXCEPT SELECT * FROM original) t GROUP BY 1)
SELECT l.source_file, CAST(l.versions AS BIGINT) AS versions, l.latest_delivered_at,
       CAST(coalesce(k.n, 0) AS BIGINT) AS kept_rows,
       CAST(coalesce(w.n, 0) AS BIGINT) AS withdrawn_rows,
       CAST(coalesce(a.n, 0) AS BIGINT) AS added_rows
FROM latest l
LEFT JOIN kept k ON k.source_file = l.source_file
LEFT JOIN withdrawn w ON w.source_file = l.source_file
LEFT JOIN added a ON a.source_file = l.source_file"""


CHANGE_REPORT_SQL = _change_report_sql()
