"""Compare a Spark query with a SQL statement run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "product_feed", "raw_products", "clean_products", "quarantine_products", "sensor_messages",
    "sensor_readings", "sensor_readings_invalid", "sensor_events", "sensors", "equipment",
    "maintenance_history", "failure_history",
]


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, decimal.Decimal)):
        return float(v) if isinstance(v, decimal.Decimal) else v
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return list(df.columns), [tuple(r) for r in rows]


def assert_same(df, sql: str, data_dir: str, ordered: bool = False) -> None:
    s_cols, s_rows = spark_rows(df)
    o_cols, o_rows = run_sql(sql, data_dir)
    assert s_cols == o_cols, (s_cols, o_cols)
    s = [tuple(_norm(v) for v in r) for r in s_rows]
    o = [tuple(_norm(v) for v in r) for r in o_rows]
    assert len(s) == len(o), f"{len(s)} rows from Spark, {len(o)} from SQL"
    if not ordered:
        s, o = sorted(s, key=_key), sorted(o, key=_key)
    for i, (a, b) in enumerate(zip(s, o)):
        assert _close(a, b), f"row {i}: spark {a} != sql {b}"
