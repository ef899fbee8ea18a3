"""Row-set comparison of a Spark DataFrame with a DuckDB query over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ("product_meta", "load_manifest", "category_sources")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, 6) + 0.0
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(x) for x in row) for row in df.collect())


def duck_rows(con, sql: str) -> Counter:
    rel = con.sql(sql)
    return Counter(tuple(_norm(x) for x in row) for row in rel.fetchall())


def diff(df, con, sql: str, limit: int = 5) -> str:
    """'' when the row multisets agree, else a short description of the difference."""
    a, b = spark_rows(df), duck_rows(con, sql)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (f"spark {sum(a.values())} rows, sql {sum(b.values())} rows\n"
            f"only in spark: {only_a}\nonly in sql: {only_b}")
