"""Comparing Spark results with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

RAW_TABLES = (
    "sf_racks",
    "sf_crimes",
    "chi_racks",
    "chi_crime_lines",
    "score_requests",
    "sf_rack_counts",
    "chi_rack_counts",
)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    rows = rel.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.5f}"))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, repr(v)))
    return out


def _close(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, data_dir: str, sql: str, tol: float = 1e-9):
    """The Spark result and the SQL result hold the same rows, any order."""
    got_cols = spark_df.columns
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want_cols, want_raw = duckdb_rows(data_dir, sql)
    assert [c.lower() for c in got_cols] == [c.lower() for c in want_cols], (got_cols, want_cols)
    want = [tuple(_norm(v) for v in r) for r in want_raw]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got_s = sorted(got, key=_sort_key)
    want_s = sorted(want, key=_sort_key)
    for g, w in zip(got_s, want_s):
        assert _close(g, w, tol), f"row differs:\n spark {g}\n sql   {w}"
