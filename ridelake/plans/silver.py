"""The silver trip table: every delivered row conformed, repeats merged, calendar parts added.

Deduplication compares all 18 contract columns after conforming, NULL equal to NULL, so rows that
differed only in dropped columns (the delivery file name, the store-and-forward flag, an always-NULL
fee) merge, as do the same trip delivered by both exporters. Spark plans ``dropDuplicates`` as a
hash aggregate with a map-side partial step, so a row repeated many times is collapsed inside each
task before the one shuffle, and a hot group of copies never lands whole in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.contract import (
    DROPOFF,
    PICKUP,
    SILVER_COLUMN_NAMES,
    TRIP_COLUMN_NAMES,
)
from ridelake.operators.conform import conform, union_by_name

# Rows that one task merges and writes to one file. They take close to a kilobyte each while it does.
ROWS_PER_PIECE = 250_000
# How many values each calendar part has at most, to number partitions one after the other.
CALENDAR_SIZES = {"year": 1, "month": 12, "day": 31}


def conform_current(df: DataFrame) -> DataFrame:
    """Current-format rows in contract form; ``Airport_fee`` fills ``airport_fee``."""
    return conform(df)


def conform_legacy(df: DataFrame) -> DataFrame:
    """Older-format rows in contract form; text tips parse, absent fees are NULL."""
    return conform(df)


def add_calendar_parts(df: DataFrame, ts: str = PICKUP) -> DataFrame:
    """Append year, month and day of the pickup's wall-clock value."""
    return df.withColumns({
        "year": F.year(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
    })


def clean(conformed: DataFrame) -> DataFrame:
    """Drop rows without a pickup, merge repeats and add calendar parts."""
    return add_calendar_parts(
        conformed.where(F.col(PICKUP).isNotNull()).dropDuplicates(TRIP_COLUMN_NAMES)
    ).select(*SILVER_COLUMN_NAMES)


def clean_by(conformed: DataFrame, partition_by: list[str],
             rows_per_piece: int = ROWS_PER_PIECE) -> DataFrame:
    """``clean`` for rows that are written by partition: one shuffle merges repeats and lays them out.

    Copies of a row share its pickup, so they are in one partition anyway. A partition with more rows
    than ``rows_per_piece`` is cut by its trips' times and zones, and each piece becomes one file. Pieces
    are numbered and dealt out in turn, so that no task gets many more than another.
    """
    rows = add_calendar_parts(conformed.where(F.col(PICKUP).isNotNull()))
    total, largest = rows.groupBy(*partition_by).count().agg(F.sum("count"), F.max("count")).head()
    pieces = max(1, math.ceil((largest or 0) / rows_per_piece))
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil((total or 0) / rows_per_piece))
    number = F.lit(0).cast("long")
    for part in partition_by:
        number = number * CALENDAR_SIZES[part] + F.col(part)
    cut = F.pmod(F.hash(PICKUP, DROPOFF, "pulocationid", "dolocationid"), F.lit(pieces))
    task = F.pmod(number * pieces + cut, F.lit(tasks)).cast("int")
    merged = (rows.select(*TRIP_COLUMN_NAMES, task.alias("__task")).repartitionById(tasks, "__task")
              .dropDuplicates([*TRIP_COLUMN_NAMES, "__task"]))
    # In the order of the folders, so that the writer needn't sort the wider rows made of these, and then of
    # time: equal pickup times lie together and take less room in the files.
    return (add_calendar_parts(merged).select(*SILVER_COLUMN_NAMES)
            .sortWithinPartitions(*partition_by, PICKUP))


def silver_trips(current: DataFrame, legacy: DataFrame | None = None) -> DataFrame:
    """Silver rows from the raw current-format rows and, optionally, the older format."""
    frames = [conform_current(current)]
    if legacy is not None:
        frames.append(conform_legacy(legacy))
    return clean(union_by_name(frames))


# DuckDB SQL computing the conformed rows from views named trip_records and trip_records_legacy;
# it states the conforming rules independently of Spark and serves as the expected answer in tests.
def conformed_current_sql(table: str = "trip_records", extra: str = "") -> str:
    """Current-format rows of ``table`` conformed; ``extra`` appends columns."""
    return f"""
SELECT CAST(VendorID AS BIGINT) AS vendorid, CAST(PULocationID AS BIGINT) AS pulocationid,
       CAST(DOLocationID AS BIGINT) AS dolocationid, CAST(payment_type AS BIGINT) AS payment_type,
       CAST(tpep_pickup_datetime AS TIMESTAMP) AS tpep_pickup_datetime,
       CAST(tpep_dropoff_datetime AS TIMESTAMP) AS tpep_dropoff_datetime,
       CAST(passenger_count AS DOUBLE) AS passenger_count, CAST(trip_distance AS DOUBLE) AS trip_distance,
       CAST(RatecodeID AS DOUBLE) AS ratecodeid, CAST(fare_amount AS DOUBLE) AS fare_amount,
       CAST(extra AS DOUBLE) AS extra, CAST(mta_tax AS DOUBLE) AS mta_tax,
       CAST(tip_amount AS DOUBLE) AS tip_amount, CAST(tolls_amount AS DOUBLE) AS tolls_amount,
       CAST(improvement_surcharge AS DOUBLE) AS improvement_surcharge,
       CAST(total_amount AS DOUBLE) AS total_amount,
       CAST(congestion_surcharge AS DOUBLE) AS congestion_surcharge,
       CAST(Airport_fee AS DOUBLE) AS airport_fee{extra}
FROM {table}"""


def conformed_legacy_sql(table: str = "trip_records_legacy", extra: str = "") -> str:
    """Older-format rows of ``table`` conformed; text tips parse only when they spell a number."""
    return rf"""
SELECT CAST(VENDORID AS BIGINT) AS vendorid, CAST(PULOCATIONID AS BIGINT) AS pulocationid,
       CAST(DOLOCATIONID AS BIGINT) AS dolocationid, CAST(PAYMENT_TYPE AS BIGINT) AS payment_type,
       CAST(TPEP_PICKUP_DATETIME AS TIMESTAMP) AS tpep_pickup_datetime,
       CAST(TPEP_DROPOFF_DATETIME AS TIMESTAMP) AS tpep_dropoff_datetime,
       CAST(PASSENGER_COUNT AS DOUBLE) AS passenger_count, CAST(TRIP_DISTANCE AS DOUBLE) AS trip_distance,
       CAST(RATECODEID AS DOUBLE) AS ratecodeid, CAST(FARE_AMOUNT AS DOUBLE) AS fare_amount,
       CAST(EXTRA AS DOUBLE) AS extra, CAST(MTA_TAX AS DOUBLE) AS mta_tax,
       CASE WHEN regexp_full_match(regexp_replace(TIP_AMOUNT, '^\s+|\s+$', '', 'g'),
                                   '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(regexp_replace(TIP_AMOUNT, '^\s+|\s+$', '', 'g') AS DOUBLE)
       END AS tip_amount,
       CAST(TOLLS_AMOUNT AS DOUBLE) AS tolls_amount,
       CAST(IMPROVEMENT_SURCHARGE AS DOUBLE) AS improvement_surcharge,
       CAST(TOTAL_AMOUNT AS DOUBLE) AS total_amount,
       CAST(NULL AS DOUBLE) AS congestion_surcharge, CAST(NULL AS DOUBLE) AS airport_fee{extra}
FROM {table}"""


def conformed_trips_sql(current_extra: str = "", legacy_extra: str = "",
                        current_table: str = "trip_records") -> str:
    """Both formats conformed and appended; ``*_extra`` append columns to each branch."""
    return (conformed_current_sql(current_table, current_extra) + "\nUNION ALL\n"
            + conformed_legacy_sql(extra=legacy_extra))


def silver_sql(conformed: str) -> str:
    """Silver rows from conformed rows: distinct, with a pickup, plus calendar parts."""
    return f"""
SELECT *, CAST(year(tpep_pickup_datetime) AS INTEGER) AS year,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS month,
       CAST(day(tpep_pickup_datetime) AS INTEGER) AS day
FROM (SELECT DISTINCT * FROM ({conformed}) c WHERE tpep_pickup_datetime IS NOT NULL) d
"""


CONFORMED_TRIPS_SQL = conformed_trips_sql()

SILVER_TRIPS_SQL = silver_sql(CONFORMED_TRIPS_SQL)
CONFORMED_CURRENT_SQL = conformed_current_sql()
CONFORMED_LEGACY_SQL = conformed_legacy_sql()


def with_silver(sql: str) -> str:
    """Prefix DuckDB SQL over a relation named ``silver`` with the silver definition."""
    body = sql.lstrip()
    if body[:5].upper() == "WITH ":
        return f"WITH silver AS ({SILVER_TRIPS_SQL}), {body[5:]}"
    return f"WITH silver AS ({SILVER_TRIPS_SQL}) {body}"
