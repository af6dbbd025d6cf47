"""A tip model for card trips: learn from most trips, score the held-out rest.

Features are the pickup and dropoff zones and the pickup hour (one-hot), trip distance and fare.
Trips are split by a hash of the trip itself, so the split is reproducible and every trip lands
on the same side on every run. Training is Spark ML's distributed linear regression solved by the
normal equations (one pass over the training trips); scoring is a per-row transform inside the
same plan.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.contract import PICKUP
from ridelake.plans.exploration import row_fingerprint

CARD = 1
FEATURES = ["pickup_location_id", "dropoff_location_id", "hour", "trip_distance", "fare_amount"]


def card_trips(flat: DataFrame, complete: bool = True) -> DataFrame:
    """Card-paid trips with a tip and, if ``complete``, every feature present."""
    rows = flat.where((F.col("payment_type") == CARD) & F.col("tip_amount").isNotNull())
    for c in FEATURES if complete else ():
        rows = rows.where(F.col(c).isNotNull())
    return rows


def split(rows: DataFrame, holdout_share: float = 0.2, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """(train, held-out) by a seeded hash of each trip's columns."""
    cols = [c for c in rows.columns]
    u = F.pmod(F.xxhash64(F.lit(seed), row_fingerprint(cols)), F.lit(10_000)) / F.lit(10_000.0)
    tagged = rows.withColumn("__u", u)
    return (tagged.where(F.col("__u") >= holdout_share).drop("__u"),
            tagged.where(F.col("__u") < holdout_share).drop("__u"))


def pipeline() -> Pipeline:
    encode = OneHotEncoder(inputCols=["__pu", "__do", "__hour"],
                           outputCols=["__pu_vec", "__do_vec", "__hour_vec"],
                           handleInvalid="keep")
    assemble = VectorAssembler(
        inputCols=["__pu_vec", "__do_vec", "__hour_vec", "__distance", "__fare"],
        outputCol="__features")
    # The normal-equation solver fits in one pass over the data (a few hundred features give a
    # small Gram matrix, summed with a tree aggregate), instead of one pass per iteration.
    model = LinearRegression(featuresCol="__features", labelCol="tip_amount",
                             predictionCol="predicted_tip", regParam=0.01,
                             elasticNetParam=0.0, solver="normal")
    return Pipeline(stages=[encode, assemble, model])


def _prepared(rows: DataFrame) -> DataFrame:
    """Numeric features; a missing one counts as 0, which is no zone's number."""
    names = ["__pu", "__do", "__hour", "__distance", "__fare"]
    return rows.withColumns({name: F.coalesce(F.col(c).cast("double"), F.lit(0.0))
                             for name, c in zip(names, FEATURES, strict=True)})


def fit_and_score(flat: DataFrame, holdout_share: float = 0.2, seed: int = 7,
                  complete: bool = True) -> DataFrame:
    """Fit on the training share of card trips and return the held-out trips with predictions.

    Card trips are checkpointed, as encoding, fitting and scoring each read them. Unless
    ``complete``, trips with a missing feature are scored as well.
    """
    train, held_out = split(card_trips(flat, complete).select(
        PICKUP, *FEATURES, "tip_amount").checkpoint(), holdout_share, seed)
    model = pipeline().fit(_prepared(train))
    scored = model.transform(_prepared(held_out))
    return scored.select(PICKUP, *FEATURES, "tip_amount", "predicted_tip",
                         (F.col("predicted_tip") - F.col("tip_amount")).alias("error"))


def holdout_metrics(scored: DataFrame) -> DataFrame:
    """Held-out rows, RMSE of the model, RMSE of predicting the mean, and R squared."""
    mean_tip = F.avg("tip_amount")
    stats = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
        F.stddev_pop("tip_amount").alias("baseline_rmse"),
        mean_tip.alias("mean_tip"))
    return stats.withColumn("r2", 1 - (F.col("rmse") * F.col("rmse")) /
                            (F.col("baseline_rmse") * F.col("baseline_rmse")))


def zone_pair_error(scored: DataFrame) -> DataFrame:
    """Held-out trips and mean absolute tip error of each zone pair; no zone is a value too."""
    return scored.groupBy("pickup_location_id", "dropoff_location_id").agg(
        F.count(F.lit(1)).alias("trips"), F.avg(F.abs("error")).alias("mean_abs_error"))
