"""Z-order clustering: lay rows out so that min/max ranges of several keys narrow together.

Each key maps to a 16-bit integer that preserves its order; the bits of all keys are interleaved
into one z-value. Rows are then range-partitioned on (partition columns, z-value) and sorted inside
each output file, so each file covers a small box of the key space and filters on any one key skip
most files. A deterministic hash of the whole row breaks ties in the range partitioning, which
splits a hot z-value (one key holding a large share of rows) over several files instead of sending
it to one task, and keeps the layout identical when a task is retried.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_BITS = 16
CODE_BITS = 60


def hex_prefix_rank(c: Column | str, bits: int = KEY_BITS) -> Column:
    """Order-preserving integer of a lower-case hex string from its leading digits; NULL is 0.

    Hex keys such as SHA-256 digests are uniform, so their leading digits already split the key
    space into even buckets.
    """
    col = F.col(c) if isinstance(c, str) else c
    digits = math.ceil(bits / 4)
    v = F.conv(F.substring(col, 1, digits), 16, 10).cast("long")
    return F.coalesce(F.shiftright(v, digits * 4 - bits), F.lit(0).cast("long"))


def key_code(c: Column | str) -> Column:
    """The first 15 digits of a hex key as a number in the same order; NULL is 0."""
    return hex_prefix_rank(c, CODE_BITS)


def code_rank(c: Column | str, bits: int = KEY_BITS) -> Column:
    """``hex_prefix_rank`` of the key that a ``key_code`` stands for."""
    return F.shiftright(c, CODE_BITS - bits)


def interleave_bits(parts: list[Column], bits: int = KEY_BITS) -> Column:
    """Interleave the low ``bits`` bits of each part into one long (Morton code)."""
    n = len(parts)
    if n * bits > 63:
        raise ValueError("too many key bits for one long")
    terms = []
    for b in range(bits):
        for i, p in enumerate(parts):
            bit = F.shiftright(p, b).bitwiseAND(F.lit(1))
            terms.append(F.shiftleft(bit, b * n + i))
    return reduce(lambda a, t: a.bitwiseOR(t), terms)


def zorder_value(keys: list[str], rank=hex_prefix_rank, bits: int = KEY_BITS) -> Column:
    return interleave_bits([rank(k, bits) for k in keys], bits)


def clustered(df: DataFrame, keys: list[str], partition_cols: list[str], files: int,
              rank=hex_prefix_rank) -> DataFrame:
    """Rows of ``df`` range-partitioned into ``files`` tasks on (partition columns, z-value) and
    sorted by z-value inside each task; no row is added, lost or changed."""
    # Both values are derived again after the shuffle, so that it doesn't carry them.
    order = {"__zorder": zorder_value(keys, rank),
             "__zorder_tie": F.xxhash64(*[F.col(c) for c in df.columns])}
    laid = (df.repartitionByRange(max(1, files), *partition_cols, *order.values())
              .withColumns(order).sortWithinPartitions(*partition_cols, *order))
    return laid.drop(*order)


def files_for(rows: int, rows_per_file: int) -> int:
    return max(1, math.ceil(rows / rows_per_file))
