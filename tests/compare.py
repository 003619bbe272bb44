"""Helpers comparing a Spark result with a DuckDB statement of the same result."""

from __future__ import annotations

import math
import os
from datetime import date, datetime
from decimal import Decimal

import duckdb

from costgrid.schemas import OPTIONAL_DDL, ROLES


def data_dir(sf: str) -> str:
    """Folder of one scale of the test tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck_rows(sql: str, directory: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for role in (*ROLES, *OPTIONAL_DDL):
        path = os.path.join(directory, f"{role}.parquet")
        if role in OPTIONAL_DDL and not os.path.exists(path):
            continue
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        con.execute(f"CREATE VIEW {role} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = [c for c in rel.columns]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else str(v)))
                 for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, date) and isinstance(b, date):
        return a == b
    return a == b


def assert_same_rows(spark_df, sql: str, directory: str, rel: float = 1e-9,
                     ordered: bool = False) -> int:
    """Assert the Spark DataFrame and the DuckDB statement return the same rows."""
    cols, expected = duck_rows(sql, directory)
    assert list(spark_df.columns) == cols, f"columns differ: {spark_df.columns} vs {cols}"
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(expected), f"row counts differ: spark {len(got)} vs duckdb {len(expected)}"
    if not ordered:
        got.sort(key=_sort_key)
        expected.sort(key=_sort_key)
    for i, (g, e) in enumerate(zip(got, expected)):
        if not all(_close(a, b, rel) for a, b in zip(g, e)):
            raise AssertionError(f"row {i} differs:\n spark  {g}\n duckdb {e}")
    return len(got)
