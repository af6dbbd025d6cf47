"""Sharding documents by a k-d tree over their metadata."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.shared import named

#: A row's place along a dimension has 10 bits for its value and 16 for a hash that splits ties.
VALUE_BITS, TIE_BITS, STEP_BITS = 10, 16, 13
#: Rows are numbered in this many parts at once, or in more of about ``PART_ROWS`` rows each.
SLOT_PARTS, PART_ROWS = 1024, 1_000_000


def kd_tree_shards(docs: DataFrame, shards: int, categories: Sequence[str] = ("source", "lang"),
                   measures: Sequence[str] = ("n_chars",)) -> DataFrame:
    """Puts documents into ``shards`` shards of nearly equal bytes that are close in metadata.

    A node that is to hold k shards is split along its widest dimension, at the place that leaves
    k // 2 shards' part of its bytes below. Widths are ranges scaled to 0-1. A category's place is a hash,
    so equal values lie together; a measure's is its logarithm. Ties, such as one source with a
    third of all rows, are ordered by a hash of the document, so a split can go through them.

    Returns doc_id, size (UTF-8 bytes of the text plus 1; null counts as empty), text_crc32, shard
    (from 0) and slot (gapless from 0 in each shard). Null metadata is a value of its own. Equal
    rows may lie in different slots, which are then interchangeable. An empty table gives no rows.
    A single text larger than a shard's part makes its shard larger; with very few rows, shards can
    stay empty.

    Only ids, sizes and places are kept. Each level takes one aggregation for the ranges and two for
    the weighted quantile, over fixed numbers of intervals for each node; what is broadcast has a
    row for each node, and nodes never outnumber shards.
    """
    docs = named(docs, "doc_id", "text", *categories, *measures)
    top = F.lit((1 << VALUE_BITS) - 1)
    places = [F.pmod(F.xxhash64(F.lit(c), docs[c]), top + 1) for c in categories]
    places += [F.least(F.floor(F.log2(F.greatest(F.coalesce(docs[c], F.lit(0)), F.lit(0)) + 1)
                               * (1 << VALUE_BITS) / 40), top) for c in measures]
    dims = [f"place_{i}" for i in range(len(places))]
    text = F.coalesce(docs["text"], F.lit(""))
    rows = docs.select(
        docs["doc_id"], (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        *[p.cast("int").alias(d) for p, d in zip(places, dims, strict=True)]).withColumn(
        "tie", F.pmod(F.xxhash64("doc_id", "text_crc32", "size"), F.lit(1 << TIE_BITS)).cast("int")
    ).checkpoint()

    # A node is the first of its shards and their number.
    nodes = rows.withColumns({"shard": F.lit(0), "parts": F.lit(shards)})
    parts = shards
    while parts > 1:
        nodes = _split(nodes, dims)
        parts = (parts + 1) // 2
    slot_parts = max(SLOT_PARTS, rows.count() // PART_ROWS)
    return _numbered(nodes.select("doc_id", "size", "text_crc32", "shard"), max(1, slot_parts // shards))


def _split(nodes: DataFrame, dims: list[str]) -> DataFrame:
    """Splits every node of two or more shards; the result has the same columns."""
    node = ["shard", "parts"]
    widths = [F.struct((F.max(d) - F.min(d)).alias("width"), F.lit(-i).alias("dim"))
              for i, d in enumerate(dims)]
    widest = F.greatest(*widths) if len(widths) > 1 else widths[0]
    chosen = (nodes.where("parts > 1").groupBy(*node)
              .agg((-widest["dim"]).alias("dim"), F.sum("size").alias("bytes"))
              .select("shard", "dim", (F.col("bytes") * F.floor(F.col("parts") / 2)
                                       / F.col("parts")).alias("below")).checkpoint())
    place = F.get(F.array(*dims), F.col("dim")) * (1 << TIE_BITS) + F.col("tie")
    placed = nodes.join(F.broadcast(chosen), "shard", "left").withColumn("place", place)
    # The quantile is found among coarse intervals first, then within the one that holds it.
    low_bits = VALUE_BITS + TIE_BITS - STEP_BITS
    coarse = _crossing(placed.where("dim is not null"), F.shiftright("place", low_bits))
    inside = (placed.drop("below").join(F.broadcast(coarse), "shard")
              .where(F.shiftright("place", low_bits) == F.col("step")))
    fine = _crossing(inside, F.col("place")).select("shard", F.col("step").alias("cut"))
    above = F.coalesce(F.col("place") > F.col("cut"), F.lit(False))
    half = F.floor(F.col("parts") / 2).cast("int")
    return (placed.join(F.broadcast(fine.checkpoint()), "shard", "left")
            .select("doc_id", "size", "text_crc32", *dims, "tie",
                    F.when(above, F.col("shard") + half).otherwise(F.col("shard")).alias("shard"),
                    F.when(F.col("parts") == 1, 1).when(above, F.col("parts") - half)
                    .otherwise(half).alias("parts")))


def _crossing(rows: DataFrame, step) -> DataFrame:
    """For each node, the interval in which its running size comes closest to ``below`` from under.

    Returns shard, step and below, the bytes still wanted within that interval.
    """
    order = Window.partitionBy("shard").orderBy("step")
    sums = (rows.groupBy("shard", step.alias("step"))
            .agg(F.sum("size").alias("size"), F.first("below").alias("below"))
            .withColumn("before", F.sum("size").over(order) - F.col("size")))
    return (sums.where("before <= below").groupBy("shard")
            .agg(F.max_by(F.struct("step", (F.col("below") - F.col("before")).alias("below")),
                          "step").alias("at")).select("shard", "at.step", "at.below").checkpoint())


def _numbered(rows: DataFrame, parts: int) -> DataFrame:
    """Adds slot: a gapless number within the shard, from part counts and places within a part."""
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(parts)))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("shard", "part").agg(F.count("*").alias("n"))
              .withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0)))
              .select("shard", "part", "start"))
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")
    return (rows.withColumn("place", F.row_number().over(within) - 1)
            .join(F.broadcast(starts), ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("start") + F.col("place")).alias("slot")))
