"""Comparing Spark results with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from ridelens.sources.schemas import TABLE_SCHEMAS


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table under ``root`` as a view of its own name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def sql_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    cur = duckdb_over(root).execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def assert_same(spark_df, sql: str, root: str, places: int = 6) -> int:
    """Assert the Spark DataFrame and the SQL return the same rows, in any order."""
    names, expected = sql_rows(root, sql)
    assert spark_df.columns == names, (spark_df.columns, names)
    got = [tuple(r) for r in spark_df.collect()]
    a = sorted((tuple(_norm(x, places) for x in r) for r in got), key=_key)
    b = sorted((tuple(_norm(x, places) for x in r) for r in expected), key=_key)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)} expected"
    for x, y in zip(a, b):
        assert x == y, f"{x} != {y}"
    return len(a)
