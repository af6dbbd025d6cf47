"""Landed Parquet files: listing, footer schemas, rejection, drift-tolerant reading and copying.

The input is a landing listing shaped like Spark's ``binaryFile`` source: one row per file with
``path``, ``length`` and ``content`` (and usually ``modification_time``). Files drift: months
differ in name case, integer widths, text-typed numbers and missing columns, and some files are
empty, truncated or not Parquet at all.

Work is spread over executors file by file. Reading (``read_landed``) is one pass over the bytes:
a ``mapInArrow`` task opens each file, rejects it with a reason (unreadable, or two names equal
after lower-casing) or reads it in full under its own schema, and emits its contract columns in
typed variants (``tip_amount__string``, ``passenger_count__bigint`` ...); conforming the variants
to the trip contract is then one Spark projection, so the exact conversion rules are shared with
the delivered-table path. A separate footer pass reports each file's declared columns for schema
drift reports. Bytes never pass through the driver.
"""

from __future__ import annotations

import hashlib
import io
import os
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

from ridelake.contract import TRIP_COLUMN_NAMES, TRIP_COLUMNS
from ridelake.functions.expressions import convert_exact

# Executors may not have this package installed; ship the per-file helpers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNREADABLE = "unreadable"
DUPLICATE_COLUMN = "duplicate_column"

# Whole files travel through Arrow batches in the landing passes; a few files per batch keeps
# executor memory bounded by file size rather than by partition size.
FILES_PER_ARROW_BATCH = 4

FOOTER_SCHEMA = "path string, position int, name string, spark_type string, error string"


ARROW_BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def arrow_batches_of_few_files(spark):
    """Small Arrow batches while an eager step runs, then the session's own setting again."""
    previous = spark.conf.get(ARROW_BATCH_CONF, None)
    spark.conf.set(ARROW_BATCH_CONF, str(FILES_PER_ARROW_BATCH))
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(ARROW_BATCH_CONF)
        else:
            spark.conf.set(ARROW_BATCH_CONF, previous)


def list_parquet_files(listing: DataFrame) -> DataFrame:
    """Files whose path ends with ``.parquet`` (case-sensitive), at any depth; content unread."""
    return listing.where(F.col("path").endswith(".parquet")).select("path", "length")


def arrow_to_spark_type(t: pa.DataType, physical: str | None = None) -> str | None:
    """The Spark SQL type name a Parquet column of Arrow type ``t`` reads as."""
    if pa.types.is_dictionary(t):
        return arrow_to_spark_type(t.value_type)
    if physical == "INT96":
        return "timestamp"
    if pa.types.is_int8(t):
        return "tinyint"
    if pa.types.is_int16(t) or pa.types.is_uint8(t):
        return "smallint"
    if pa.types.is_int32(t) or pa.types.is_uint16(t):
        return "int"
    if pa.types.is_int64(t) or pa.types.is_uint32(t):
        return "bigint"
    if pa.types.is_uint64(t):
        return "decimal(20,0)"
    if pa.types.is_float16(t) or pa.types.is_float32(t):
        return "float"
    if pa.types.is_float64(t):
        return "double"
    if pa.types.is_string(t) or pa.types.is_large_string(t):
        return "string"
    if pa.types.is_binary(t) or pa.types.is_large_binary(t):
        return "binary"
    if pa.types.is_boolean(t):
        return "boolean"
    if pa.types.is_timestamp(t):
        return "timestamp" if t.tz is not None else "timestamp_ntz"
    if pa.types.is_date(t):
        return "date"
    if pa.types.is_decimal(t):
        return f"decimal({t.precision},{t.scale})"
    return None


# Arrow types that carry each Spark type in the decode pass's output.
_ARROW_FOR = {
    "tinyint": pa.int8(), "smallint": pa.int16(), "int": pa.int32(), "bigint": pa.int64(),
    "float": pa.float32(), "double": pa.float64(), "string": pa.string(),
    "boolean": pa.bool_(), "timestamp_ntz": pa.timestamp("us"),
    "timestamp": pa.timestamp("us", tz="UTC"), "date": pa.date32(), "binary": pa.binary(),
}


def _footer_rows(path: str, content: bytes) -> list[tuple]:
    try:
        pf = pq.ParquetFile(io.BytesIO(content))
        schema = pf.schema_arrow
        physical = {pf.schema.column(i).name: pf.schema.column(i).physical_type
                    for i in range(len(pf.schema))}
    except Exception:
        return [(path, None, None, None, UNREADABLE)]
    return [(path, i + 1, f.name, arrow_to_spark_type(f.type, physical.get(f.name)), None)
            for i, f in enumerate(schema)]


def _footer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out_schema = pa.schema([("path", pa.string()), ("position", pa.int32()),
                            ("name", pa.string()), ("spark_type", pa.string()),
                            ("error", pa.string())])
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content").to_pylist()
        rows = []
        for p, c in zip(paths, contents):
            rows.extend(_footer_rows(p, c or b""))
        if rows:
            cols = list(zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(cols[i], type=out_schema.field(i).type) for i in range(5)],
                schema=out_schema)


def footer_columns(listing: DataFrame) -> DataFrame:
    """One row per column of each listed file, as its footer declares; unreadable files give
    one row with ``error`` set and no column."""
    files = listing.where(F.col("path").endswith(".parquet")).select("path", "content")
    return files.mapInArrow(_footer_batches, FOOTER_SCHEMA)


def landed_file_schemas(footers: DataFrame) -> DataFrame:
    """Columns (path, position, name, spark_type) of every file whose footer can be read."""
    return (footers.where(F.col("error").isNull())
            .select("path", "position", "name", "spark_type"))


# Spark types a contract column is carried in by the decode pass. Every file's column lands in the
# variant of its own type; decimals and unsigned 64-bit integers travel as their exact text.
VARIANT_TYPES = ["tinyint", "smallint", "int", "bigint", "float", "double", "string", "boolean",
                 "timestamp_ntz", "timestamp", "date"]


def _variant_name(column: str, spark_type: str) -> str:
    return f"{column}__{spark_type}"


def _variant_of(spark_type: str | None) -> str | None:
    if spark_type is None:
        return None
    if spark_type in VARIANT_TYPES:
        return spark_type
    if spark_type.startswith("decimal("):
        return "string"
    return None


def _decoder():
    variants = [(c, t) for c in TRIP_COLUMN_NAMES for t in VARIANT_TYPES]
    names = [_variant_name(c, t) for c, t in variants]
    types = [_ARROW_FOR[t] for _, t in variants]
    out_schema = pa.schema([*zip(names, types), ("path", pa.string()), ("error", pa.string())])
    position = {v: i for i, v in enumerate(variants)}

    def status(path: str, error: str) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.nulls(1, t) for t in types] + [pa.array([path]), pa.array([error])],
            schema=out_schema)

    def decode_file(path: str, content: bytes) -> Iterator[pa.RecordBatch]:
        """The file's rows, a batch for each row group, or one row with the reason against it."""
        try:
            pf = pq.ParquetFile(io.BytesIO(content))
            fields = list(pf.schema_arrow)
            physical = {pf.schema.column(i).name: pf.schema.column(i).physical_type
                        for i in range(len(pf.schema))}
            for i in range(pf.num_row_groups):  # every column must be readable, also unused ones
                pf.read_row_group(i)
        except Exception:
            yield status(path, UNREADABLE)
            return
        lower = [f.name.lower() for f in fields]
        if len(set(lower)) != len(lower):
            yield status(path, DUPLICATE_COLUMN)
            return
        wanted = {f.name.lower(): f for f in fields if f.name.lower() in TRIP_COLUMN_NAMES}
        for i in range(pf.num_row_groups):
            table = pf.read_row_group(i, columns=[f.name for f in wanted.values()])
            n = pf.metadata.row_group(i).num_rows
            if not n:
                continue
            arrays = [None] * len(variants)
            for col, field in wanted.items():
                variant = _variant_of(arrow_to_spark_type(field.type, physical.get(field.name)))
                if variant is None:
                    continue
                at = position[(col, variant)]
                arr = table.column(field.name).combine_chunks()
                if pa.types.is_dictionary(arr.type):
                    arr = arr.dictionary_decode()
                arrays[at] = arr.cast(types[at], safe=not pa.types.is_timestamp(arr.type))
            arrays = [a if a is not None else pa.nulls(n, t) for a, t in zip(arrays, types)]
            arrays += [pa.array([path] * n, pa.string()), pa.nulls(n, pa.string())]
            yield pa.RecordBatch.from_arrays(arrays, schema=out_schema)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p, c in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                yield from decode_file(p, c or b"")

    ddl = ", ".join([f"`{n}` {t}" for n, (_, t) in zip(names, variants)]
                    + ["path string", "error string"])
    return decode, ddl


def _conform_variants(decoded: DataFrame) -> DataFrame:
    """One projection: each contract column is the exact conversion of whichever variant holds
    the file's value (the others are NULL for that file)."""
    cols = []
    for name, target in TRIP_COLUMNS:
        options = [convert_exact(F.col(f"`{_variant_name(name, t)}`"),
                                 _parse_datatype_string(t), target) for t in VARIANT_TYPES]
        cols.append(F.coalesce(*options).alias(name))
    return decoded.select(*cols, "path")


class NoReadableFile(RuntimeError):
    """No listed Parquet file could be loaded."""


def read_landed(listing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Conformed rows of every accepted landed file (with ``path``) and the rejected files.

    One pass over the file bytes: each listed Parquet file is opened in a task, rejected with
    its reason or decoded whole, and its contract columns emitted in typed variants. The output
    is checkpointed (a reliable checkpoint in the cluster's checkpoint folder), so rows and
    rejections come from the same read and a lost executor does not re-decode files already
    read.
    """
    from ridelake.session import checkpoint_root
    spark = listing.sparkSession
    checkpoint_root(spark)
    files = listing.where(F.col("path").endswith(".parquet")).select("path", "content")
    decode, ddl = _decoder()
    with arrow_batches_of_few_files(spark):
        decoded = files.mapInArrow(decode, ddl).checkpoint()
    rejected = (decoded.where(F.col("error").isNotNull())
                .select("path", F.col("error").alias("reason")))
    rows = _conform_variants(decoded.where(F.col("error").isNull()))
    return rows, rejected


def require_accepted(listing: DataFrame, rejected: DataFrame) -> None:
    """Fail when no listed Parquet file is accepted."""
    listed = listing.where(F.col("path").endswith(".parquet")).select("path")
    if listed.join(rejected.select("path"), "path", "left_anti").limit(1).count() == 0:
        raise NoReadableFile("no landed Parquet file could be loaded")


# ----- landing copies ---------------------------------------------------------------------

MONTH_FILE = "yellow_tripdata_{y:04d}-{m:02d}"


def month_of_file(months: list[tuple[int, int]]):
    """(year, month) of the first requested month whose file-name prefix the path's last
    segment starts with, for files ending in ``.parquet`` (both case-sensitive)."""
    name = F.element_at(F.split(F.col("path"), "/"), -1)
    y = F.lit(None).cast("int")
    m = F.lit(None).cast("int")
    for yy, mm in months:
        hit = name.startswith(MONTH_FILE.format(y=yy, m=mm)) & name.endswith(".parquet")
        y = F.when(hit, F.lit(yy)).otherwise(y)
        m = F.when(hit, F.lit(mm)).otherwise(m)
    return name, y, m


class MissingMonth(RuntimeError):
    """A requested month has no delivered file."""


def _copier(target_root: str):
    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs as pafs
        filesystem, base = pafs.FileSystem.from_uri(
            target_root if "://" in target_root else "file://" + os.path.abspath(target_root))
        for batch in batches:
            out = {"source_path": [], "target_path": [], "length": [], "sha256": []}
            for src, tgt, data in zip(batch.column("path").to_pylist(),
                                      batch.column("target_path").to_pylist(),
                                      batch.column("content").to_pylist()):
                data = data or b""
                full = f"{base.rstrip('/')}/{tgt}"
                filesystem.create_dir(full.rsplit("/", 1)[0], recursive=True)
                # Write beside the target, then move it into place: a retried or speculative
                # task never leaves a half-written copy under the final name.
                staging = f"{full}.{uuid.uuid4().hex}.tmp"
                with filesystem.open_output_stream(staging) as f:
                    f.write(data)
                filesystem.move(staging, full)
                out["source_path"].append(src)
                out["target_path"].append(tgt)
                out["length"].append(len(data))
                out["sha256"].append(hashlib.sha256(data).hexdigest())
            yield pa.RecordBatch.from_pydict(
                out, schema=pa.schema([("source_path", pa.string()), ("target_path", pa.string()),
                                       ("length", pa.int64()), ("sha256", pa.string())]))
    return copy


def land_files(listing: DataFrame, months: list[tuple[int, int]], target_root: str) -> DataFrame:
    """Copy each requested month's files, byte for byte, to ``yellow_taxi/YYYY/MM/<name>`` under
    ``target_root`` and return the ledger (year, month, source_path, target_path, length, sha256).

    Files are matched by name alone, so zero-byte and damaged files are copied unopened. A
    requested month with no file fails the job before anything is written. Each copy is an
    overwrite of a path derived from the file's own name, so rerunning the job, or retrying a
    task, gives the same files.
    """
    name, y, m = month_of_file(months)
    matched = listing.select("path", "content", name.alias("__name"), y.alias("year"),
                             m.alias("month")).where(F.col("year").isNotNull())
    found = {(r["year"], r["month"]) for r in matched.select("year", "month").distinct().collect()}
    missing = [f"{yy:04d}-{mm:02d}" for yy, mm in months if (yy, mm) not in found]
    if missing:
        raise MissingMonth(f"no delivered file for month(s): {', '.join(missing)}")
    targets = matched.withColumn("target_path", F.format_string(
        "yellow_taxi/%04d/%02d/%s", F.col("year"), F.col("month"), F.col("__name")))
    ledger = targets.select("path", "target_path", "content").mapInArrow(
        _copier(target_root),
        "source_path string, target_path string, length bigint, sha256 string")
    return (ledger.join(targets.select(F.col("path").alias("source_path"), "year", "month"),
                        "source_path")
            .select("year", "month", "source_path", "target_path", "length", "sha256"))
