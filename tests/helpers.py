"""Comparing DataFrames with DuckDB answers, as unordered multisets of rows."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("taps", "tap_lines", "stations", "festival_lines", "runners")


def norm(v, digits: int = 6):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in df.collect()]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(norm(v) for v in r) for r in cur.fetchall()]


def assert_same_rows(df, tables_dir: str, sql: str) -> None:
    cols, expected = duckdb_rows(tables_dir, sql)
    assert df.columns == cols
    got = Counter(rows_of(df))
    want = Counter(expected)
    assert got == want, (list((got - want).elements())[:5], list((want - got).elements())[:5])
