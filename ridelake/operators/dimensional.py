"""Dimension building and surrogate-key lookups.

Every surrogate key is a pure function of its natural key, so the star fact can carry keys computed
inline (no join at all). The lookup joins here serve callers that supply their own dimension
tables: small dimensions are broadcast only after their row count is checked against a bound; any
other dimension is joined with a shuffle, where adaptive execution can split a skewed key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.expressions import surrogate_key

# Dimensions up to this many rows are broadcast to every task. A row of key plus 64-character
# hash key is about 100 bytes, so the bound keeps a broadcast under about 50 MB.
BROADCAST_ROW_LIMIT = 500_000


def has_at_most(df: DataFrame, rows: int) -> bool:
    """True when ``df`` has at most ``rows`` rows; reads no more than rows + 1 of them."""
    return df.limit(rows + 1).count() <= rows


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when its row count is proven small; a larger one is shuffled."""
    return F.broadcast(df) if has_at_most(df, rows) else df


def distinct_values(df: DataFrame, col: str, alias: str | None = None) -> DataFrame:
    """Distinct values of one column, NULL included."""
    return df.select(F.col(col).alias(alias or col)).distinct()


def distinct_over_roles(df: DataFrame, cols: list[str], alias: str) -> DataFrame:
    """Distinct values found in any of ``cols``, NULL included, from one scan."""
    return df.select(F.explode(F.array(*[F.col(c) for c in cols])).alias(alias)).distinct()


def lookup(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, dim_value: str,
           alias: str, broadcast_row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Left-join ``dim`` on equality and append its ``dim_value`` as ``alias``.

    A NULL or unmatched key gives NULL. The dimension must be unique on its key, so the fact keeps
    its row count.
    """
    role = dim.select(F.col(dim_key).alias(f"__{alias}_key"), F.col(dim_value).alias(alias))
    if has_at_most(role, broadcast_row_limit):
        role = F.broadcast(role)
    joined = fact.join(role, fact[fact_key] == role[f"__{alias}_key"], "left")
    return joined.drop(f"__{alias}_key")


def keyed(df: DataFrame, col: str, key_name: str) -> DataFrame:
    """Append the surrogate key of ``col``."""
    return df.withColumn(key_name, surrogate_key(col))
