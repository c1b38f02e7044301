"""Helpers shared by the tests: data folders, DuckDB views and row comparison."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

RAW_TABLES = [
    "green_tripdata", "yellow_tripdata", "fhv_tripdata", "taxi_zone_lookup",
    "trip_csv_lines", "file_arrivals", "fhv_fares",
]


def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd, from ``TEST_DATA_DIR``."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(data_folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw tables of ``data_folder`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in RAW_TABLES:
        path = os.path.join(data_folder, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(data_folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(data_folder)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.9g}")
    if isinstance(value, Decimal):
        return value.normalize() if value != 0 else Decimal(0)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(actual_rows, expected_rows, context: str = "") -> None:
    """Order-insensitive comparison of two row lists, with a readable diff."""
    a, e = normalized(actual_rows), normalized(expected_rows)
    if a == e:
        return
    missing = list((e - a).elements())[:5]
    extra = list((a - e).elements())[:5]
    raise AssertionError(
        f"{context}: {sum(a.values())} rows vs {sum(e.values())} expected\n"
        f"missing (first 5): {missing}\nunexpected (first 5): {extra}")


def assert_matches_sql(df, data_folder: str, sql: str, context: str = "") -> None:
    """The Spark frame holds exactly the rows (and column names) of the SQL."""
    names, expected = duck_rows(data_folder, sql)
    assert [c.lower() for c in df.columns] == [n.lower() for n in names], (df.columns, names)
    actual = [tuple(r) for r in df.collect()]
    assert_same_rows(actual, expected, context)


def plan_text(df) -> str:
    """The formatted physical plan of ``df`` as printed by ``explain``."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()
