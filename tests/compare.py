"""Helpers for comparing a Spark result with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb

from lakeacl.sources.tables import SCHEMAS, table_path


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, float) and v.is_integer():
        return int(v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(x) for x in row) for row in df.collect())


def duck_rows(sql: str, folder: str) -> Counter:
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for name in SCHEMAS:
        con.execute(f"create view {name} as select * from read_parquet('{table_path(folder, name)}')")
    return Counter(tuple(_norm(x) for x in row) for row in con.execute(sql).fetchall())


def diff(left: Counter, right: Counter, limit: int = 5) -> str:
    only_l = list((left - right).elements())[:limit]
    only_r = list((right - left).elements())[:limit]
    return f"spark-only {sum((left - right).values())}: {only_l}\nsql-only {sum((right - left).values())}: {only_r}"
