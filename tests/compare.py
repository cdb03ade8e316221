"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "order_lines export_lines marketplace_orders gateway_pages webhook_deliveries data_sources "
    "return_claims image_scores tenant_writes interventions model_runs scenario_rows"
).split()


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits=9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return round(float(v), digits)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def spark_rows(df, digits=9):
    return sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=_key)


def sql_rows(con, sql, digits=9):
    rel = con.sql(sql)
    return list(rel.columns), sorted((tuple(_norm(v, digits) for v in r) for r in rel.fetchall()), key=_key)


def assert_same(df, con, sql, digits=9, check_columns=True):
    cols, expected = sql_rows(con, sql, digits)
    if check_columns:
        assert df.columns == cols, (df.columns, cols)
    got = spark_rows(df.select(*cols) if not check_columns else df, digits)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert g == e, (g, e)
