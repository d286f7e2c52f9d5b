"""Helpers to compare a Spark result with a DuckDB result as a multiset of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("retail_transactions", "covid_deaths", "covid_vaccinations", "property_sales", "orders", "lineitem", "events")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm_value(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.10g}")
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def norm_rows(rows) -> list[tuple]:
    out = [tuple(norm_value(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(spark_df, con, sql: str) -> None:
    rel = con.sql(sql)
    expected_cols = [c.lower() for c in rel.columns]
    got_cols = [c.lower() for c in spark_df.columns]
    assert got_cols == expected_cols, f"columns differ: {got_cols} vs {expected_cols}"
    expected = norm_rows(rel.fetchall())
    got = norm_rows(spark_df.collect())
    assert len(got) == len(expected), f"row counts differ: {len(got)} vs {len(expected)}"
    for a, b in zip(got, expected):
        assert a == b, f"first differing row: {a} vs {b}"
