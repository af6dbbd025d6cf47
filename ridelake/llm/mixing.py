"""Mixing sources to target weights by repeating or thinning out their documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.shared import broadcast_if_small, n_words, named, restored

MOST_REPEATS = 3


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1),
                   most: int = MOST_REPEATS) -> DataFrame:
    """Each source's size and its share of all words: (source, source_size, target).

    ``sizes`` has source and size. Sources in code-point order, null last, take the weights in turn.
    No target exceeds ``most`` times its source's size; what a capped source can't take is shared
    out again by weight. Ordered by size per weight, the capped sources come first, so running sums
    give the level at which the rest share in one pass over one row per source.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_room = Window.orderBy("room", F.col("source").isNull(), "source")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    after = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    listed = F.array(*[F.lit(float(w)) for w in weights])
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    shared = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("weight", F.get(listed, turn))
              .withColumn("cap", F.lit(float(most)) * F.col("source_size"))
              .withColumn("room", F.col("cap") / F.col("weight"))
              .withColumn("total", F.sum("source_size").over(Window.partitionBy()))
              .withColumn("level", (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                          / F.sum("weight").over(after))
              # The first source that isn't capped sets the level of all after it.
              .withColumn("level", F.first(F.when(F.col("level") <= F.col("room"), F.col("level")),
                                           ignorenulls=True)
                          .over(by_room.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    return shared.select("source", "source_size", F.coalesce(
        F.least("cap", F.col("level") * F.col("weight")), "cap").alias("target"))


def repeats(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = MOST_REPEATS,
            seed: int = 1) -> DataFrame:
    """``docs`` with size, source_size, target and copies: how often the mix takes each document.

    A source's rate is its target over its size. Every document is taken floor(rate) times, and once
    more if a number drawn from its id, text length and the seed lies below the rate's fraction, so
    reruns agree and nothing depends on how rows are spread. ``docs`` needs doc_id, source and text;
    other columns pass through, but for those
    that bear a new name. A null source is a source of its own.
    Documents without words have size 0; a source whose documents all have none has target 0 and
    isn't taken. Equal rows get equal results.

    Word counts are aggregated first; the rates, a row per source, then go to the documents, so no
    text is shuffled unless there are too many sources to broadcast.
    """
    given, docs = docs, named(docs, "doc_id", "source", "text")
    targets = (source_targets(docs.select("source", n_words().alias("size")), weights, most)
               .withColumnRenamed("source", "_source").checkpoint())
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = F.pmod(F.xxhash64("doc_id", F.length("text"), F.lit(seed)), F.lit(1 << 40)) / (1 << 40)
    extra = (draw < rate - F.floor(rate)).cast("long")
    counted = (docs.join(broadcast_if_small(targets), docs["source"].eqNullSafe(targets["_source"]))
               .select(*[docs[c] for c in docs.columns], n_words(), "source_size", "target",
                       F.floor(rate) + extra))
    return restored(counted, given, "size", "source_size", "target", "copies")


def mixed(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = MOST_REPEATS,
          seed: int = 1) -> DataFrame:
    """The mix itself: every document's row as often as ``repeats`` says, in its own columns."""
    plain = named(docs, "doc_id", "source", "text")
    return (repeats(plain, weights, most, seed).where("copies > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
            .select(*plain.columns).toDF(*docs.columns))
