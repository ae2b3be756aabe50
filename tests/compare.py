"""Run a SQL statement of a result in DuckDB and compare it with a Spark result."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("meals", "meal_updates", "order_lines", "stock", "user_segments", "landing_lines")


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        elif not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, (int, Decimal)):
        return (2, Decimal(v).normalize() + 0)
    if isinstance(v, float):
        if math.isnan(v):
            return (3, "nan")
        return (3, round(v, 6))
    if isinstance(v, dt.datetime):
        return (4, v.isoformat())
    if isinstance(v, dt.date):
        return (5, v.isoformat())
    return (6, str(v))


def _key(row):
    return tuple(_norm(v) for v in row)


def assert_same_rows(spark_df, sql: str, data_dir: str, float_tol: float = 1e-6):
    cols, expected = duckdb_rows(sql, data_dir)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    g = sorted(got, key=_key)
    e = sorted(expected, key=_key)
    for a, b in zip(g, e):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (a, b)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=float_tol, abs_tol=float_tol), (a, b)
            else:
                assert _norm(x) == _norm(y), (a, b)
