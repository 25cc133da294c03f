"""Helpers that run reference SQL in DuckDB and compare it with a Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "pos_lines", "stock_snapshots", "stock_moves", "rotation_facts", "load_ledger", "unit_dumps",
    "store_master", "item_master", "product_lines", "kit_parts", "doc_types", "job_rules", "categories", "criteria",
    "customers",
)


def duck(folder: str, sql: str):
    """Run ``sql`` over the folder's tables registered as views; returns a list of dict rows."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 4)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df):
    """Spark DataFrame to normalized dict rows."""
    return [{k: _norm(v) for k, v in r.asDict().items()} for r in df.collect()]


def assert_same(spark_df, expected_rows, columns=None):
    """Assert the Spark result equals the expected rows as a multiset, column by column."""
    got = rows_of(spark_df)
    columns = columns or list(spark_df.columns)
    g = Counter(tuple(r[c] for c in columns) for r in got)
    e = Counter(tuple(_norm(r[c]) for c in columns) for r in expected_rows)
    missing = list((e - g).elements())[:5]
    extra = list((g - e).elements())[:5]
    assert not missing and not extra, (
        f"{len(got)} rows vs {sum(e.values())} expected\ncolumns {columns}\n"
        f"expected but missing: {missing}\nunexpected: {extra}"
    )
