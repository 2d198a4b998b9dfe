"""Comparing a Spark result with DuckDB SQL over the same tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

TABLES = ("releases", "commits", "tags", "published", "declared_flavors", "artifacts", "create_requests",
          "patch_requests", "delete_requests", "catalog_files")


def duck(folder: str | Path):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{Path(folder) / (t + '.parquet')}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating, float, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if pd.isna(v) if not isinstance(v, (str, bytes)) else False:
        return None
    return v


def rows_of_spark(df, drop=()) -> Counter:
    cols = [c for c in df.columns if c not in drop]
    return Counter(tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def rows_of_sql(con, sql: str, columns, drop=()) -> Counter:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    data = res.fetchall()
    idx = {n: i for i, n in enumerate(names)}
    cols = [c for c in columns if c not in drop]
    missing = [c for c in cols if c not in idx]
    if missing:
        raise AssertionError(f"SQL lacks columns {missing}; has {names}")
    return Counter(tuple(_norm(r[idx[c]]) for c in cols) for r in data)


def diff(spark_rows: Counter, sql_rows: Counter, limit: int = 5) -> str:
    extra = list((spark_rows - sql_rows).elements())[:limit]
    missing = list((sql_rows - spark_rows).elements())[:limit]
    return (f"spark={sum(spark_rows.values())} sql={sum(sql_rows.values())}\n"
            f"only in spark: {extra}\nonly in sql: {missing}")
