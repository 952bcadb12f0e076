"""Shared helpers: run reference SQL in DuckDB and compare results as multisets."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb

TABLES = ["listings", "listing_changes", "users", "ratings", "lookups"]


def duck_rows(sql: str, base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    rows = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    con.close()
    return rows, cols


def norm(v):
    if hasattr(v, "asDict"):
        return norm(v.asDict(recursive=True))
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def same_rows(df, sql: str, base_dir: str):
    """(equal?, rows only Spark has, rows only DuckDB has) for the DataFrame's columns."""
    rows = df.collect()
    cols = df.columns
    drows, dcols = duck_rows(sql, base_dir)
    a = Counter(tuple(norm(r[c]) for c in cols) for r in rows)
    idx = [dcols.index(c) for c in cols]
    b = Counter(tuple(norm(r[i]) for i in idx) for r in drows)
    return a == b, a - b, b - a
