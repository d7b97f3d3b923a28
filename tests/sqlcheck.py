"""Compare a Spark job's result with expected-result SQL run by DuckDB."""

from __future__ import annotations

import datetime
import decimal
import os

import duckdb
from pyspark.sql import Row

TABLES = ["user_behavior", "sensor_readings", "sensor_feed", "word_lines", "order_events",
          "receipt_events", "marketing_events", "ad_clicks", "login_events"]


def _norm(v):
    if isinstance(v, Row):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else round(float(v), 6)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def compare(df, tables_dir: str, sql: str):
    """Return None when equal as multisets, else a short description."""
    cols, want = duckdb_rows(tables_dir, sql)
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        return f"columns differ: spark {df.columns} sql {cols}"
    got = sorted((_norm(r) for r in df.collect()), key=_key)
    want = sorted((_norm(r) for r in want), key=_key)
    if got == want:
        return None
    gs, ws = set(got), set(want)
    extra = [r for r in got if r not in ws][:3]
    missing = [r for r in want if r not in gs][:3]
    return f"rows spark={len(got)} sql={len(want)}; extra {extra}; missing {missing}"
