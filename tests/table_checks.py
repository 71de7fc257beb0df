"""Helpers for tests over table folders: DuckDB views, and row-for-row comparison.

TEST_DATA_DIR must name the folder that holds the ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` table folders.
"""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math
import os

import duckdb

from gatehouse.sources.tables import TABLES

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def table_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table of ``folder`` as a view under its own name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (decimal.Decimal, dt.datetime, dt.date, str, bool, int)) or value is None:
        return value
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def rows_of_spark(df) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in row) for row in df.collect())


def rows_of_sql(con, sql: str):
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    return names, collections.Counter(tuple(_norm(v) for v in row) for row in result.fetchall())


def assert_same_rows(df, con, sql: str) -> None:
    names, expected = rows_of_sql(con, sql)
    assert df.columns == names
    got = rows_of_spark(df)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
