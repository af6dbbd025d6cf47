"""Comparison helpers: Spark results against DuckDB reference SQL or expected rows."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pandas as pd

TRIP_TABLES = ["trip_records", "trip_records_legacy", "trip_redeliveries", "raw_files"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TRIP_TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


class DuckResult:
    """Rows and column names of a DuckDB query, values as DuckDB returns them."""

    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns = columns
        self.rows = rows

    def __getitem__(self, names: list[str]) -> "DuckResult":
        idx = [self.columns.index(n) for n in names]
        return DuckResult(list(names), [tuple(r[i] for i in idx) for r in self.rows])


def duck_rows(source_dir: str, sql: str) -> DuckResult:
    cur = duck(source_dir).execute(sql)
    columns = [d[0] for d in cur.description]
    return DuckResult(columns, cur.fetchall())


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(df) -> list[tuple]:
    if isinstance(df, DuckResult):
        return [tuple(_norm(v) for v in r) for r in df.rows]
    if isinstance(df, pd.DataFrame):
        return [tuple(_norm(v) for v in r) for r in df.astype(object).itertuples(index=False)]
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, 0.0, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((1, float(v), ""))
        else:
            out.append((2, 0.0, str(v)))
    return tuple(out)


def same_values(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def assert_same_rows(actual, expected, ordered: bool = False, tol: float = 1e-9,
                     rounded_tol: float = 0.0100001, rounded: tuple[int, ...] = ()) -> None:
    """Rows equal as multisets (or in order); floats within ``tol``; columns listed in
    ``rounded`` may differ by one cent where a half-cent tie lands differently."""
    a, e = rows_of(actual), rows_of(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_key), sorted(e, key=_key)
    for ra, re in zip(a, e):
        assert len(ra) == len(re)
        for i, (x, y) in enumerate(zip(ra, re)):
            if i in rounded and x is not None and y is not None:
                assert abs(float(x) - float(y)) <= rounded_tol, (ra, re)
            else:
                assert same_values(x, y, tol), (i, ra, re)
