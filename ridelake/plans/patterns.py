"""Combinations of trip attributes that occur often among refunds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.contract import PICKUP

ATTRIBUTES = ["vendorid", "payment_type", "ratecodeid", "pulocationid", "dolocationid", "hour"]


def _part(kept: Column, name: str, place: int) -> Column:
    return F.when(kept.bitwiseAND(1 << place) != 0, F.col(name)).alias(name)


def refund_patterns(silver: DataFrame, least_share: float = 0.01) -> DataFrame:
    """Attribute values that at least a share of all refunds have together, and how much likelier they
    make a refund.

    A pattern leaves attributes open (NULL) or gives them a value. Trips are counted by all six
    attributes first; then each of the 63 choices of attributes adds these counts up. For each choice, at
    most ``1 / least_share`` patterns can be frequent, so the frequent ones are few whatever the number
    of trips and are broadcast to count all trips that fit them.
    """
    refund = (F.col("total_amount") < 0).cast("int")
    counts = (silver.withColumn("hour", F.hour(PICKUP)).groupBy(*ATTRIBUTES)
              .agg(F.count(F.lit(1)).alias("trips"), F.coalesce(F.sum(refund), F.lit(0)).alias("refunds"))
              .checkpoint())
    every = counts.agg(F.sum("trips").alias("all_trips"), F.sum("refunds").alias("all_refunds"))
    filled = sum((F.when(F.col(a).isNotNull(), 1 << i).otherwise(0) for i, a in enumerate(ATTRIBUTES)), F.lit(0))

    def by_choice(rows: DataFrame, choices: Column) -> DataFrame:
        """The rows once for each choice of attributes that they have values for."""
        chosen = rows.withColumn("filled", filled).withColumn("kept", F.explode(choices))
        return chosen.where(F.col("kept").bitwiseAND(F.col("filled")) == F.col("kept")).select(
            "kept", *[_part(F.col("kept"), a, i) for i, a in enumerate(ATTRIBUTES)], "trips", "refunds")

    frequent = (by_choice(counts.where("refunds > 0"), F.sequence(F.lit(1), F.lit((1 << len(ATTRIBUTES)) - 1)))
                .groupBy("kept", *ATTRIBUTES).agg(F.sum("refunds").alias("refunds"))
                .crossJoin(F.broadcast(every)).where(F.col("refunds") >= least_share * F.col("all_refunds"))
                .checkpoint())
    used = [r["kept"] for r in frequent.select("kept").distinct().orderBy("kept").collect()]
    choices = F.array(*map(F.lit, used)) if used else F.array().cast("array<int>")
    wanted = frequent.select(F.col("kept").alias("_kept"), *[F.col(a).alias(f"_{a}") for a in ATTRIBUTES])
    same = [F.col("kept") == F.col("_kept"), *[F.col(a).eqNullSafe(F.col(f"_{a}")) for a in ATTRIBUTES]]
    fitting = (by_choice(counts, choices).join(F.broadcast(wanted), same, "left_semi")
               .groupBy("kept", *ATTRIBUTES).agg(F.sum("trips").alias("trips")))
    fitting = fitting.toDF("_kept", *[f"_{a}" for a in ATTRIBUTES], "trips")
    lift = (F.col("refunds") / F.col("trips")) / (F.col("all_refunds") / F.col("all_trips"))
    return frequent.join(fitting, same).select(*ATTRIBUTES, "refunds", "trips", lift.alias("lift"))


def _refund_patterns_sql() -> str:
    columns = ", ".join(ATTRIBUTES)
    open_or_given = " AND ".join(
        f"(grouping({a}) = 1 OR {a} IS NOT NULL)" for a in ATTRIBUTES)
    return f"""
WITH trips AS (SELECT *, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour FROM silver),
     totals AS (SELECT count(*) AS n, count(*) FILTER (total_amount < 0) AS refunds FROM trips)
SELECT {columns}, CAST(count(*) FILTER (total_amount < 0) AS BIGINT) AS refunds,
       CAST(count(*) AS BIGINT) AS trips,
       (count(*) FILTER (total_amount < 0) / count(*)) / (SELECT refunds / n FROM totals) AS lift
FROM trips GROUP BY CUBE ({columns})
HAVING {open_or_given} AND grouping({columns}) < {(1 << len(ATTRIBUTES)) - 1}
   AND count(*) FILTER (total_amount < 0) > 0
   AND count(*) FILTER (total_amount < 0) >= 0.01 * (SELECT refunds FROM totals)"""


# Over a relation named ``silver`` (see ``ridelake.plans.silver.with_silver``).
REFUND_PATTERNS_SQL = _refund_patterns_sql()
