"""Column expressions: exact conversions, surrogate keys, calendar parts and report helpers.

Everything here is a built-in Spark expression, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

# Text that spells a plain decimal number, optionally signed and with an exponent.
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# 2**63 as a double: the first value past the bigint range.
_LONG_LIMIT = 9.223372036854775807e18


def trim_space(c: Column) -> Column:
    """Text without leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _number_text(c: Column) -> Column:
    """The trimmed text when it spells a number, else NULL."""
    t = trim_space(c)
    return F.when(t.rlike(NUMBER_TEXT), t)


def _integral_double_to_long(d: Column) -> Column:
    """A double that is finite, whole and inside the bigint range, as bigint; else NULL."""
    ok = ~F.isnan(d) & (F.abs(d) < F.lit(_LONG_LIMIT)) & (d == F.rint(d))
    return F.when(ok, d.cast(LongType()))


def to_long_exact(c: Column, source: DataType) -> Column:
    """Convert to bigint only when the value converts exactly; otherwise NULL."""
    if isinstance(source, IntegralType):
        return c.cast(LongType())
    if isinstance(source, (DoubleType, FloatType)):
        return _integral_double_to_long(c.cast(DoubleType()))
    if isinstance(source, DecimalType):
        return F.when(c == F.floor(c), c.try_cast(LongType()))
    if isinstance(source, StringType):
        dec = _number_text(c).try_cast(DecimalType(38, 18))
        whole = F.when(dec == F.floor(dec), dec.try_cast(LongType()))
        return F.coalesce(trim_space(c).try_cast(LongType()), whole)
    return F.lit(None).cast(LongType())


def to_double_exact(c: Column, source: DataType) -> Column:
    """Convert to double: numbers widen, text that spells a number parses, anything else is NULL."""
    if isinstance(source, (IntegralType, DoubleType, FloatType, DecimalType)):
        return c.cast(DoubleType())
    if isinstance(source, StringType):
        return _number_text(c).try_cast(DoubleType())
    return F.lit(None).cast(DoubleType())


def to_timestamp_wallclock(c: Column, source: DataType) -> Column:
    """Convert to timestamp keeping the wall-clock value (read in the session time zone)."""
    if isinstance(source, (TimestampType, TimestampNTZType, DateType)):
        return c.cast(TimestampType())
    if isinstance(source, StringType):
        return trim_space(c).try_cast(TimestampType())
    return F.lit(None).cast(TimestampType())


def convert_exact(c: Column, source: DataType, target: DataType) -> Column:
    """Convert a column of type ``source`` to ``target`` by the contract's exact rules."""
    if isinstance(target, LongType):
        return to_long_exact(c, source)
    if isinstance(target, DoubleType):
        return to_double_exact(c, source)
    if isinstance(target, TimestampType):
        return to_timestamp_wallclock(c, source)
    if isinstance(target, BooleanType) and isinstance(source, BooleanType):
        return c
    return c.try_cast(target)


def surrogate_key(c: Column | str) -> Column:
    """Lower-case hex SHA-256 of the value's text form; NULL stays NULL.

    Integers hash their plain decimal text; timestamps hash ``yyyy-MM-dd HH:mm:ss`` followed by
    the fraction without trailing zeros, read in the session time zone (UTC in every job).
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.sha2(col.cast("string"), 256)


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Minutes between two timestamps from whole epoch seconds; may be negative; NULL if either is."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return (F.unix_timestamp(e) - F.unix_timestamp(s)) / F.lit(60.0)


def round2(c: Column) -> Column:
    """Round to two decimals, halves away from zero."""
    return F.round(c, 2)


def safe_divide(a: Column, b: Column) -> Column:
    """a / b, NULL when b is zero or NULL."""
    return F.try_divide(a, F.nullif(b, F.lit(0)))


def passenger_status(c: Column | str) -> Column:
    """Quality label of a passenger count: 'NULL', 'ZERO' or 'VALIDOS' (any other value)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isNull(), "NULL").when(col == 0, "ZERO").otherwise("VALIDOS")
