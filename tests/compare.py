"""Helpers to compare a Spark result with DuckDB SQL as multisets of rows."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("user_visit_action", "action_log", "product_info", "city_info")


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.01``, ``odd``...) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the folder's tables as views."""
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(records) -> list[tuple]:
    """Records (tuples of Python values) as normalized, sorted tuples."""
    rows = [tuple(_norm(v) for v in row) for row in records]
    return sorted(rows, key=lambda r: tuple((x is None, repr(x)) for x in r))


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    return a == b


def diff_rows(got: list[tuple], want: list[tuple], rel: float = 0.0) -> str | None:
    """None when equal as multisets, else a short description."""
    if len(got) != len(want):
        return f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        if len(g) != len(w) or not all(_close(a, b, rel) for a, b in zip(g, w)):
            return f"first difference: {g} != {w}"
    return None


def spark_rows(df) -> list[tuple]:
    """Rows of a Spark DataFrame, normalized and sorted."""
    return rows_of(tuple(r) for r in df.collect())


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and normalized, sorted rows of DuckDB SQL."""
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return columns, rows_of(result.fetchall())
