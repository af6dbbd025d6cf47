"""Conform DataFrames of drifting schemas to one ordered contract.

A delivered file may spell names in any case, store numbers in narrower or wider types, keep a
number as text, lack columns or carry extra ones. ``conform`` maps all of that to the contract in a
single projection, so Catalyst prunes the scan to the contract columns and the work stays in codegen.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from ridelake.contract import TRIP_COLUMNS
from ridelake.functions.expressions import convert_exact


class DuplicateColumnError(ValueError):
    """Two input column names are equal after lower-casing."""


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def lower_case_clashes(names: list[str]) -> list[str]:
    """Lower-cased names that more than one input column maps to."""
    seen: dict[str, int] = {}
    for n in names:
        seen[n.lower()] = seen.get(n.lower(), 0) + 1
    return sorted(n for n, k in seen.items() if k > 1)


def normalize_names(df: DataFrame) -> DataFrame:
    """Lower-case every column name."""
    clashes = lower_case_clashes(df.columns)
    if clashes:
        raise DuplicateColumnError(f"columns clash after lower-casing: {clashes}")
    return df.toDF(*[c.lower() for c in df.columns])


def conform(df: DataFrame, contract: list[tuple[str, DataType]] = TRIP_COLUMNS,
            keep: list[str] = ()) -> DataFrame:
    """Select the contract columns in order, converted exactly; absent ones become typed NULLs.

    Names compare lower-cased. Input columns outside the contract are dropped, except those named
    in ``keep`` (matched exactly), which are appended unchanged.
    """
    by_lower: dict[str, list] = {}
    for field in df.schema.fields:
        by_lower.setdefault(field.name.lower(), []).append(field)
    cols = []
    for name, target in contract:
        fields = by_lower.get(name, [])
        if len(fields) > 1:
            raise DuplicateColumnError(
                f"columns {[f.name for f in fields]} all map to contract column {name}")
        if fields:
            f = fields[0]
            cols.append(convert_exact(F.col(quote(f.name)), f.dataType, target).alias(name))
        else:
            cols.append(F.lit(None).cast(target).alias(name))
    cols.extend(F.col(quote(k)) for k in keep)
    return df.select(*cols)


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Append conformed inputs by column name, keeping repeats."""
    if not frames:
        raise ValueError("nothing to append")
    return reduce(lambda a, b: a.unionByName(b), frames)
