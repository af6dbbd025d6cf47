"""Stationary rank of a weighted directed graph (damped random walk), by distributed power
iteration over an edge DataFrame.

Edges are normalized once by their source's outgoing weight and checkpointed. Each iteration is
one join of the rank vector with the edges and one aggregation by destination; the mass of nodes
without outgoing edges (dangling) is spread evenly, and the teleport share is added. Ranks are
checkpointed every iteration, so lineage stays one step long and a lost executor recomputes one
step only. Iteration stops when the L1 change falls below the tolerance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class NotConverged(RuntimeError):
    """The ranks have not settled within the allowed number of steps."""


def stationary_rank(edges: DataFrame, nodes: DataFrame, damping: float = 0.85,
                    tolerance: float = 1e-13, max_iterations: int = 500) -> DataFrame:
    """Ranks summing to 1 with rank(v) = (1-d)/N + d * (sum_u rank(u) w(u,v)/out(u) + D/N).

    ``edges`` has columns src, dst, weight (positive); ``nodes`` has column id and must hold
    every src and dst. Needs a checkpoint folder on the session.
    """
    n = nodes.count()
    if n == 0:
        return nodes.select("id", F.lit(None).cast("double").alias("rank"))
    out = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    norm = (edges.join(out, "src")
            .select("src", "dst", (F.col("weight") / F.col("out_weight")).alias("p"))
            .checkpoint())
    dangling = nodes.join(out.select(F.col("src").alias("id")), "id", "left_anti") \
                    .withColumn("is_dangling", F.lit(True)).checkpoint()
    base = nodes.join(dangling, "id", "left").select(
        "id", F.coalesce("is_dangling", F.lit(False)).alias("is_dangling")).checkpoint()
    rank = base.withColumn("rank", F.lit(1.0 / n)).checkpoint()
    teleport = (1.0 - damping) / n
    for _ in range(max_iterations):
        dangling_mass = rank.where("is_dangling").agg(F.sum("rank")).collect()[0][0] or 0.0
        contrib = (rank.join(norm, rank["id"] == norm["src"])
                   .groupBy("dst").agg(F.sum(F.col("rank") * F.col("p")).alias("c")))
        new = (base.join(contrib, base["id"] == contrib["dst"], "left")
               .select("id", "is_dangling",
                       (F.lit(teleport) + F.lit(damping) *
                        (F.coalesce("c", F.lit(0.0)) + F.lit(dangling_mass / n))).alias("rank"))
               .checkpoint())
        change = (new.alias("a").join(rank.alias("b"), "id")
                  .agg(F.sum(F.abs(F.col("a.rank") - F.col("b.rank")))).collect()[0][0])
        rank = new
        if change is not None and change < tolerance:
            return rank.select("id", "rank")
    raise NotConverged(f"ranks still changed by {change} after {max_iterations} steps")
