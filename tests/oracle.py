"""Running plain SQL in DuckDB and comparing results with Spark's."""

from __future__ import annotations

import datetime as _dt
import math
import os

import duckdb

TABLES = ["trade_history", "listing_loads", "splits", "api_pages", "lots", "quote_requests"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, _dt.datetime):
        # Spark hands back naive local times; the tests run with TZ=UTC.
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", v)
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if hasattr(v, "as_integer_ratio") and not isinstance(v, bool) and not isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("num", float(v))
    return ("v", v)


def _sort_key(row):
    return tuple((x is None, repr(x)) for x in row)


def _close(a, b) -> bool:
    if a == b:
        return True
    if a[0] == "num" and b[0] == "num":
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-6)
    if a[0] == "list" and b[0] == "list" and len(a[1]) == len(b[1]):
        return all(_close(x, y) for x, y in zip(a[1], b[1]))
    return False


def rows_equal(spark_rows, duck_rows) -> tuple[bool, str]:
    """Compare two results as multisets of rows (numbers within a small tolerance)."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_sort_key)
    if len(left) != len(right):
        return False, f"row counts differ: spark {len(left)}, duckdb {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            return False, f"row {i} differs:\n spark  {a}\n duckdb {b}"
    return True, ""
