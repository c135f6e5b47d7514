"""Shared test helpers: DuckDB over table folders and order-free row comparison."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = ["formulations", "batches", "vaccines", "patients", "ehr", "patient_phones", "centers",
          "center_phones", "providers", "provider_schedules", "works_at", "appointments", "vial_transfers"]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def sql_rows(base: str, sql: str) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in duck(base).sql(sql).fetchall())


def assert_same(got: Counter, expected: Counter) -> None:
    only_got, only_exp = got - expected, expected - got
    assert not only_got and not only_exp, (
        f"{sum(only_got.values())} rows only in the job, e.g. {list(only_got)[:3]}; "
        f"{sum(only_exp.values())} only expected, e.g. {list(only_exp)[:3]}")
