"""Comparison helpers for tests: DuckDB over the raw tables and order-insensitive row equality."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_over(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(source_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def plain(value):
    """A comparable form of a value from Spark or DuckDB."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        return ("f", "nan") if math.isnan(value) else ("f", round(value, 6))
    if isinstance(value, dict):
        return ("s", tuple(plain(v) for v in value.values()))
    if hasattr(value, "asDict"):
        return ("s", tuple(plain(v) for v in value))
    if isinstance(value, (list, tuple)):
        return ("l", tuple(plain(v) for v in value))
    return ("v", value)


def as_multiset(rows):
    return sorted((tuple(plain(v) for v in r) for r in rows), key=repr)


def as_list(rows):
    return [tuple(plain(v) for v in r) for r in rows]


def assert_same_rows(spark_rows, duck_rows, ordered: bool = False):
    got = as_list(spark_rows) if ordered else as_multiset(spark_rows)
    want = as_list(duck_rows) if ordered else as_multiset(duck_rows)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"{a!r} != {b!r}"
