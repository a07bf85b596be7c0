"""Multiset comparison of a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["service_entries", "time_entries", "api_responses", "members", "projects", "workspaces", "tags"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df, columns):
    return [tuple(_norm(r[c], 9) for c in columns) for r in df.collect()]


def duck_rows(con, sql, columns):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(row[i], 9) for i in idx) for row in cur.fetchall()]


def _split(row):
    exact = tuple(v for v in row if not isinstance(v, float))
    floats = tuple(v for v in row if isinstance(v, float))
    return exact, floats


def _close(a, b) -> bool:
    return len(a) == len(b) and all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) for x, y in zip(a, b))


def diff(df, con, sql) -> str | None:
    """None when equal as multisets (top-level floats within 1e-9); otherwise a short description."""
    columns = df.columns
    a, b = spark_rows(df, columns), duck_rows(con, sql, columns)
    if len(a) != len(b):
        return f"{len(a)} vs {len(b)} rows; only spark: {list(Counter(a) - Counter(b))[:2]}; " \
               f"only sql: {list(Counter(b) - Counter(a))[:2]}"
    ga, gb = {}, {}
    for rows, g in ((a, ga), (b, gb)):
        for r in rows:
            e, f = _split(r)
            g.setdefault(e, []).append(f)
    for e in set(ga) | set(gb):
        fa, fb = sorted(ga.get(e, [])), sorted(gb.get(e, []))
        if len(fa) != len(fb) or not all(_close(x, y) for x, y in zip(fa, fb)):
            return f"rows differ at {e}: spark {fa[:3]} vs sql {fb[:3]}"
    return None
