"""Row-multiset comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("bid_log", "bid_log_incoming", "topic_model", "topic_weights")


def _norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalise(rows, columns):
    out = [tuple(_norm(r[c]) for c in columns) for r in rows]
    return sorted(out, key=repr)


def duckdb_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()], cols


def spark_rows(df):
    return [r.asDict(recursive=True) for r in df.collect()], df.columns
