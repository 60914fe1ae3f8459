"""Compare a job's DataFrame with its reference SQL run on DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import importlib
import math
import os
from collections import Counter

import duckdb

PLAN_MODULES = ["custodia.plans.audit_queries", "custodia.plans.person_queries",
                "custodia.plans.person_writes", "custodia.plans.governance_queries",
                "custodia.plans.disclosure"]

TABLES = ["audit_records", "audit_archive", "principals", "person", "person_history",
          "person_changes", "data_assets", "owner_registry", "asset_grants", "grant_allowlist"]


def jobs_with_sql() -> dict:
    """name -> (job function, reference SQL) for every job that has a ``<NAME>_SQL``."""
    out = {}
    for m in PLAN_MODULES:
        mod = importlib.import_module(m)
        for attr in dir(mod):
            if attr.endswith("_SQL") and attr.isupper():
                name = attr[:-4].lower()
                fn = getattr(mod, name, None)
                if callable(fn):
                    out[name] = (fn, getattr(mod, attr))
    return out


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], Counter]:
    rows = df.collect()
    return list(df.columns), Counter(tuple(_norm(v) for v in r) for r in rows)


def sql_rows(con, sql: str) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(_norm(v) for v in r) for r in cur.fetchall())


def compare(df, con, sql: str) -> str | None:
    """None when equal as multisets with the same columns; otherwise a short report."""
    scols, srows = spark_rows(df)
    dcols, drows = sql_rows(con, sql)
    if scols != dcols:
        return f"columns differ: {scols} vs {dcols}"
    if srows != drows:
        extra = list((srows - drows).items())[:3]
        missing = list((drows - srows).items())[:3]
        return (f"rows differ: spark {sum(srows.values())} vs sql {sum(drows.values())}; "
                f"only in spark {extra}; only in sql {missing}")
    return None
