"""How many near-duplicates a corpus holds at several similarity thresholds."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.near_duplicates import near_duplicates
from ridelake.llm.shared import named


def threshold_profile(docs: DataFrame, percents: Sequence[int] = (50, 60, 70, 80, 90),
                      miss: float = 0.01) -> DataFrame:
    """Groups of two or more documents, and documents left after deduplication, at each threshold.

    ``docs`` needs doc_id (integer, unique) and text; other columns are ignored. Returns threshold (a
    share), groups and kept_documents: one for each group and every document in none. Null and blank
    texts are in no group. An empty table gives zeros. A pair just at a threshold is missed with a chance
    of ``miss``, which the choice of a threshold can bear and which halves the work at low ones.

    Thresholds are taken in ascending order. What resembles nothing at one resembles nothing at a higher
    one, so each goes over only the documents that the one before it grouped.
    """
    docs = named(docs, "doc_id", "text").select("doc_id", "text")
    every, profile = docs.agg(F.count(F.lit(1)).alias("every")), []
    for percent in sorted(percents):
        grouped = near_duplicates(docs, percent, miss=miss, band_rows=3).select("doc_id", "component_id")
        sizes = grouped.groupBy("component_id").agg(F.count(F.lit(1)).alias("members")).where("members > 1").checkpoint()
        counts = sizes.agg(F.count(F.lit(1)).alias("groups"), F.coalesce(F.sum("members"), F.lit(0)).alias("members"))
        profile.append(counts.crossJoin(every).select(
            F.lit(percent / 100).alias("threshold"), "groups",
            (F.col("every") - F.col("members") + F.col("groups")).alias("kept_documents")))
        members = grouped.join(sizes, "component_id", "left_semi").select("doc_id")
        docs = docs.join(members, "doc_id", "left_semi").checkpoint()
    return reduce(DataFrame.unionAll, profile)
