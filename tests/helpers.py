"""Helpers for tests: DuckDB views over the raw tables, result comparison, tiny sources."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from starloom.sources.raw import RAW_SCHEMAS, RAW_TABLES, Sources


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{base_dir}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, (float, decimal.Decimal)):
        return float(v)
    return v


def _rounded(row):
    """The row with nine significant digits, so rows equal but for rounding sort alike."""
    return tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in row)


def _key(row):
    return tuple((x is None, str(type(x)), x) for x in _rounded(row))


def rows_of(df: DataFrame) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)


def assert_same(df: DataFrame, con, sql: str) -> None:
    cols, expected = sql_rows(con, sql)
    assert df.columns == cols
    got = rows_of(df)
    assert len(got) == len(expected)
    for mine, theirs in zip(got, expected, strict=True):
        for a, b in zip(mine, theirs, strict=True):
            assert a == (pytest.approx(b, rel=1e-9, abs=1e-12) if isinstance(b, float) else b), (mine, theirs)


def tiny_sources(spark: SparkSession, **tables: list[tuple]) -> Sources:
    """Sources built from hand-written rows; tables not given are empty."""
    frames = {
        t: spark.createDataFrame(tables.get(t, []), RAW_SCHEMAS[t]) for t in RAW_TABLES
    }
    return Sources(**frames)


TS = dt.datetime(2000, 1, 1, 12, 0, 0)


def base_tables() -> dict[str, list[tuple]]:
    """A small valid shop, made up for the tests: one country, two cities, two stores."""
    return {
        "countries": [(1, "Aland", TS), (2, "Borduria", TS)],
        "cities": [(10, "Riverton", 1, TS), (11, "Riverton", 2, TS), (12, "Hillview", 1, TS)],
        "languages": [(100, "English             ", TS), (101, "Dutch               ", TS)],
        "films": [
            (1000, "Alpha", "d", 2000, 100, None, 3, decimal.Decimal("1.00"), 90,
             decimal.Decimal("9.99"), "PG", "Trailers", TS),
            (1001, "Beta", None, None, 100, 101, 4, decimal.Decimal("2.00"), 100,
             decimal.Decimal("9.99"), "PG-13", "Trailers,Commentaries", TS),
            (1002, "Alpha", "d", 2001, 101, 999, 5, decimal.Decimal("3.00"), 110,
             decimal.Decimal("9.99"), "R", "Trailers", TS),
        ],
        "stores": [(1, 501, 201, TS), (2, 502, 202, TS)],
        "staff": [
            (501, "Mia", "Stone", 201, None, 1, True, "mia", TS),
            (502, "Ola", "Berg", 202, "o@x", 2, True, "ola", TS),
        ],
        "addresses": [
            (201, "1 Main St", None, "North", 10, "00501", "555", TS),
            (202, "2 Main St", "", "North", 11, "", "+1 555", TS),
            (301, "3 Side St", None, "East", 12, None, "556", TS),
            (302, "4 Side St", None, "West", 11, "12345", "557", TS),
        ],
        "customers": [
            (7001, 1, " Ana", "Lee", None, 301, 1, TS, TS),
            (7002, 2, "BOB", "Ray", "b@x", 302, 0, TS, TS),
        ],
        "inventory": [(9001, 1000, 1, TS), (9002, 1001, 2, TS), (9003, 1002, 2, TS)],
        "rentals": [
            (8001, TS, 9001, 7001, None, 501, TS),
            (8002, TS, 9002, 7002, TS, 502, TS),
            (8003, TS, 9003, 7001, TS, 502, TS),
        ],
        "payments": [],
    }


def payment(pid, cust, rental, amount, when, arrived=None, staff=501):
    amt = None if amount is None else decimal.Decimal(str(amount))
    return (pid, cust, staff, rental, amt, when, arrived or when or TS)
