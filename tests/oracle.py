"""Compare a Spark query's rows with its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame

from ratewise.reference_sql import reference_sql

TABLES = ["catalog_lines", "rating_lines", "product_ratings", "rating_log", "history_lists",
          "product_recs", "product_vectors", "user_vectors"]


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, 6)
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.timestamp()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df: DataFrame):
    return df.columns, [tuple(r) for r in df.collect()]


def compare(df: DataFrame, tables_dir: str, name: str, sql: str | None = None) -> str | None:
    """``None`` when the Spark rows equal the SQL rows as multisets, else a short description."""
    sql = sql or reference_sql()[name]
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(tables_dir, sql)
    if list(s_cols) != list(d_cols):
        return f"columns differ: spark {s_cols} vs sql {d_cols}"
    a = sorted((tuple(_norm(x) for x in r) for r in s_rows), key=repr)
    b = sorted((tuple(_norm(x) for x in r) for r in d_rows), key=repr)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    only_s = [r for r in a if r not in sb][:3]
    only_d = [r for r in b if r not in sa][:3]
    return f"rows differ: spark {len(a)} vs sql {len(b)}; only spark {only_s}; only sql {only_d}"
