"""Comparing a Spark result with rows from DuckDB or plain Python."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("invoice_lines", "workbook_files", "retention_policies")


def data_dir(scale: str) -> str:
    """Folder of one scale (e.g. 'sf0.01') under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(sql: str, folder: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "is_integer") and not isinstance(v, (int, float)):
        return float(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(type(v).__name__ in ("int", "float")), v if not isinstance(v, tuple) else str(v)) for v in row)


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(cols_a, rows_a, cols_b, rows_b, *, key=None, rel=1e-9, abs_=1e-9):
    """Equal column names and equal row multisets, floats within tolerance."""
    assert list(cols_a) == list(cols_b), f"columns differ: {cols_a} vs {cols_b}"
    a = [tuple(_norm(v) for v in r) for r in rows_a]
    b = [tuple(_norm(v) for v in r) for r in rows_b]
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    idx = [list(cols_a).index(k) for k in key] if key else list(range(len(cols_a)))

    def sort(r):
        return _key([r[i] for i in idx])

    a.sort(key=sort)
    b.sort(key=sort)
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols_a, ra, rb):
            assert _close(x, y, rel, abs_), f"column {c}: {x!r} vs {y!r}\n{ra}\n{rb}"


def assert_matches_sql(df, sql: str, folder: str, **kw):
    rows = [tuple(r) for r in df.collect()]
    cols, expected = duck_rows(sql, folder)
    assert_same_rows(df.columns, rows, cols, expected, **kw)
