"""Compare a Spark result with a DuckDB statement over the same source tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def normalize(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, float)):
        f = float(value)
        if math.isnan(f):
            return None
        return float(f"{f:.9g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def as_bag(rows) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in rows)


def assert_same_rows(df, tables_dir: str, sql: str) -> int:
    """The Spark rows equal the SQL rows as a multiset; returns the row count."""
    expected = as_bag(duckdb_rows(tables_dir, sql))
    actual = as_bag(tuple(r) for r in df.collect())
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected, e.g. {list(extra)[:3]}"
    )
    return sum(actual.values())


def assert_same_but_for_rounding(df, column: str, tables_dir: str, sql: str) -> int:
    """As :func:`assert_same_rows`, with a ratio near zero compared to nine decimals instead of nine digits."""
    sql = f"SELECT * REPLACE (round({column}, 9) + 0 AS {column}) FROM ({sql})"
    return assert_same_rows(df.selectExpr(*[f"round({c}, 9) + 0 AS {c}" if c == column else c for c in df.columns]), tables_dir, sql)
