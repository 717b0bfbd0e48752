"""Result comparison between Spark jobs and DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["station_feed", "later_station_feed", "person_feed", "employee_counts", "company_industries",
          "job_skills", "skills", "holiday_calendar", "station_districts", "forecast_requests"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits: int = 9):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    return v


def rows_of(values, digits: int = 9):
    return sorted((tuple(norm(x, digits) for x in r) for r in values), key=repr)


def spark_rows(df, digits: int = 9):
    return rows_of([tuple(r) for r in df.collect()], digits)


def sql_rows(con, sql: str, digits: int = 9):
    return rows_of(con.execute(sql).fetchall(), digits)


def assert_same(df, con, sql: str, digits: int = 9):
    got = spark_rows(df, digits)
    want = sql_rows(con, sql, digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if got != want:
        diffs = [(a, b) for a, b in zip(got, want) if a != b][:5]
        raise AssertionError(f"first differences (spark, sql): {diffs}")
