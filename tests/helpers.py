"""Comparison helpers: normalise Spark and DuckDB rows to comparable text."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

from matchmart.plans.staging import STAGING_TABLES


def norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else repr(v)
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f")
    if isinstance(v, datetime.datetime):
        return v.date().isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return str(v)


def norm_rows(rows, cols, ordered=False):
    out = [tuple(norm_value(r[c]) for c in cols) for r in rows]
    return out if ordered else sorted(out, key=lambda t: tuple((x is not None, x or "") for x in t))


def duckdb_on(folder: str):
    con = duckdb.connect()
    for t in STAGING_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def duck_rows(con, sql: str):
    return con.sql(sql).to_arrow_table().to_pylist()


def assert_same(df, con, sql, ordered=False):
    cols = df.columns
    got = norm_rows([r.asDict() for r in df.collect()], cols, ordered)
    exp = norm_rows(duck_rows(con, sql), cols, ordered)
    assert len(got) == len(exp), (len(got), len(exp))
    assert got == exp
