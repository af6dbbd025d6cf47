"""Trips that silver probably holds twice, as two records of one trip that differ by seconds or cents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.contract import DROPOFF, PICKUP, TRIP_COLUMN_NAMES

# Trips of one zone pair that begin in one slot are compared in one task.
SLOT_SECONDS = 3600


def near_repeats(silver: DataFrame, pickup_seconds: int = 60, dropoff_seconds: int = 60,
                 cents: int = 50) -> DataFrame:
    """Trips with others between the same zones at nearly the same times for nearly the same total.

    Trips are ordered by pickup within their zones and hour, and each sees only those around it, so no
    pairs are joined. Those near an hour's border are shown to the neighbouring hour as guests. Limits
    are inclusive; a NULL zone, time or total matches nothing.
    """
    slot, reach = SLOT_SECONDS * 1_000_000, pickup_seconds * 1_000_000
    compared = ["pulocationid", "dolocationid", PICKUP, DROPOFF, "total_amount"]
    trips = silver.select(*TRIP_COLUMN_NAMES).dropna(subset=compared).where(~F.isnan("total_amount"))
    begun = F.unix_micros(PICKUP)
    slots = F.sequence(F.floor((begun - reach) / slot), F.floor((begun + reach) / slot))
    shown = (trips.withColumn("begun", begun).withColumn("ended", F.unix_micros(DROPOFF))
             .withColumn("cents", F.round(F.col("total_amount") * 100).cast("bigint"))
             .withColumn("slot", F.explode(slots)))
    around = (Window.partitionBy("pulocationid", "dolocationid", "slot").orderBy("begun")
              .rangeBetween(-reach, reach))
    others = F.filter("others", lambda o: (F.abs(o["ended"] - F.col("ended")) <= dropoff_seconds * 1_000_000)
                      & (F.abs(o["cents"] - F.col("cents")) <= cents))
    return (shown.withColumn("others", F.collect_list(F.struct("ended", "cents")).over(around))
            .where(F.col("slot") == F.floor(F.col("begun") / slot))
            .withColumn("near_repeats", (F.size(others) - 1).cast("bigint"))
            .where("near_repeats > 0").select(*TRIP_COLUMN_NAMES, "near_repeats"))


# Over a relation named ``silver`` (see ``ridelake.plans.silver.with_silver``): compares all pairs.
NEAR_REPEATS_SQL = f"""
WITH numbered AS (SELECT *, row_number() OVER () AS n, CAST(round(total_amount * 100) AS BIGINT) AS cents FROM silver)
SELECT {", ".join("a." + c for c in TRIP_COLUMN_NAMES)}, CAST(count(*) AS BIGINT) AS near_repeats
FROM numbered a JOIN numbered b ON a.pulocationid = b.pulocationid AND a.dolocationid = b.dolocationid
 AND a.n <> b.n AND abs(a.cents - b.cents) <= 50
 AND abs(epoch_us(a.tpep_pickup_datetime) - epoch_us(b.tpep_pickup_datetime)) <= 60000000
 AND abs(epoch_us(a.tpep_dropoff_datetime) - epoch_us(b.tpep_dropoff_datetime)) <= 60000000
GROUP BY ALL"""
