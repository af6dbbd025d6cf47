"""Helpers that several corpus jobs share: session settings, document columns, checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.session import checkpoint_root

#: The words of a text, as a pattern of Java and RE2 expressions.
WORD = r"[^\x20\x09-\x0D]+"
#: A side of a join is broadcast up to this many rows; they must be a few fixed-width columns.
BROADCAST_ROWS = 500_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A delivered table, with a shared checkpoint folder set on the session."""
    checkpoint_root(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def n_words(text: str = "text"):
    """Words of the whole text; 0 for a null one."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def broadcast_if_small(side: DataFrame) -> DataFrame:
    """Marks a checkpointed narrow table for broadcast if its row count allows it.

    A larger one is joined with a shuffle.
    """
    return F.broadcast(side) if side.count() <= BROADCAST_ROWS else side


def named(docs: DataFrame, *wanted: str) -> DataFrame:
    """The same rows with all columns but the wanted ones renamed, so that no name can clash.

    A wanted name matches its own spelling first, then any case.
    """
    at = {}
    for name in wanted:
        same = [i for i, own in enumerate(docs.columns) if own == name]
        same += [i for i, own in enumerate(docs.columns) if own.lower() == name.lower()]
        if same:
            at[same[0]] = name
    return docs.toDF(*[at.get(i, f"other_{i}") for i in range(len(docs.columns))])


def restored(result: DataFrame, docs: DataFrame, *added: str) -> DataFrame:
    """Gives the first columns of ``result`` the names of ``docs``; the added ones follow.

    A column of ``docs`` that bears the name of an added one makes way for it.
    """
    taken = {name.lower() for name in added}
    by_place = result.toDF(*[f"column_{i}" for i in range(len(result.columns))])
    names = [*docs.columns, *added]
    return by_place.select(*[F.col(f"column_{i}").alias(name) for i, name in enumerate(names)
                             if i >= len(docs.columns) or name.lower() not in taken])
