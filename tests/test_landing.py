"""Landed files against a brute-force reading of every file with pyarrow on the test process."""

from __future__ import annotations

import hashlib
import io
import os
import re

import pyarrow.parquet as pq
import pytest

from ridelake.contract import TRIP_COLUMNS
from ridelake.plans.silver import clean
from ridelake.sources import landing

NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _listing(source_dir):
    return pq.read_table(os.path.join(source_dir, "raw_files.parquet")).to_pylist()


def _exact(value, target):
    """The contract's conversion of one value, written plainly in Python."""
    if value is None:
        return None
    if isinstance(value, str):
        text = value.strip(" ")
        if not NUMBER.match(text):
            return None
        value = float(text)
    if target == "bigint":
        if isinstance(value, float):
            if value != value or abs(value) >= 2 ** 63 or value != int(value):
                return None
            return int(value)
        return int(value)
    if target == "double":
        return float(value)
    return value


def brute_force(source_dir):
    rows, rejected = [], {}
    for f in _listing(source_dir):
        if not f["path"].endswith(".parquet"):
            continue
        try:
            table = pq.ParquetFile(io.BytesIO(f["content"] or b"")).read()
        except Exception:
            rejected[f["path"]] = "unreadable"
            continue
        lower = [n.lower() for n in table.column_names]
        if len(set(lower)) != len(lower):
            rejected[f["path"]] = "duplicate_column"
            continue
        by_lower = dict(zip(lower, table.column_names))
        data = table.to_pylist()
        for r in data:
            out = []
            for name, t in TRIP_COLUMNS:
                v = r.get(by_lower[name]) if name in by_lower else None
                out.append(_exact(v, t.simpleString()))
            out.append(f["path"])
            rows.append(tuple(out))
    return rows, rejected


@pytest.fixture(params=["sf0.001", "odd"])
def landing_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def test_landing_copies_bytes_and_fails_on_a_missing_month(spark, scratch_dir, landing_dir):
    listing = spark.read.parquet(os.path.join(landing_dir, "raw_files.parquet"))
    ledger = landing.land_files(listing, [(2023, 1), (2023, 5)], scratch_dir).collect()
    assert ledger
    for r in ledger:
        data = open(os.path.join(scratch_dir, r["target_path"]), "rb").read()
        assert hashlib.sha256(data).hexdigest() == r["sha256"] and len(data) == r["length"]
        assert r["target_path"].startswith(f"yellow_taxi/{r['year']:04d}/{r['month']:02d}/")
    with pytest.raises(landing.MissingMonth):
        landing.land_files(listing, [(2023, 1), (1999, 12)], scratch_dir)


def test_landing_twice_replaces_copies_with_the_same_bytes(spark, scratch_dir):
    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    listing = spark.read.parquet(os.path.join(small, "raw_files.parquet"))
    first = sorted(tuple(r) for r in landing.land_files(listing, [(2023, 2)], scratch_dir).collect())
    second = sorted(tuple(r) for r in landing.land_files(listing, [(2023, 2)], scratch_dir).collect())
    assert first == second
    landed = [os.path.join(dp, f) for dp, _, files in os.walk(scratch_dir) for f in files]
    assert len(landed) == len(first)
    assert not [f for f in landed if f.endswith(".tmp")]


def _damaged(names: list[str]) -> bytes:
    """A made-up trip file whose last column's pages are overwritten with zeros."""
    import pyarrow as pa

    buffer = io.BytesIO()
    columns = [pa.array([f"{i}-{j}" for j in range(500)]) for i in range(len(names))]
    pq.write_table(pa.Table.from_arrays(columns, names), buffer, use_dictionary=False)
    column = pq.ParquetFile(buffer).metadata.row_group(0).column(len(names) - 1)
    data = bytearray(buffer.getvalue())
    start = column.data_page_offset
    data[start:start + column.total_compressed_size] = bytes(column.total_compressed_size)
    return bytes(data)
