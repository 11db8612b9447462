"""Helpers that compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd

_CONNECTIONS: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with every Parquet table of the folder as a view."""
    con = _CONNECTIONS.get(tables_dir)
    if con is None:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
            name = os.path.basename(path)[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        _CONNECTIONS[tables_dir] = con
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value
    if hasattr(value, "tolist") and getattr(value, "ndim", 0):
        return tuple(_norm(v) for v in value.tolist())
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        try:
            return _norm(value.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return dt.datetime(value.year, value.month, value.day)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (v is None, str(type(v)), round(v, 4) if isinstance(v, float) else (v if v is not None else 0))
        for v in row
    )


def rows_of(records, columns) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in records]
    return sorted(out, key=_sort_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, rows_of([r.asDict() for r in df.collect()], cols)


def duck_rows(tables_dir: str, sql: str, columns) -> list[tuple]:
    frame = duck(tables_dir).execute(sql).fetchdf()
    frame = frame.astype(object).where(frame.notna(), None)
    return rows_of(frame.to_dict("records"), columns)


def assert_same(df, tables_dir: str, sql: str) -> None:
    cols, got = spark_rows(df)
    want = duck_rows(tables_dir, sql, cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert _close(g, w), f"{g} != {w}"
