"""Helpers to compare a Spark result with DuckDB rows as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "eats_order_details",
    "eats_restaurant_names",
    "trips_data",
    "data_exports",
    "upload_lines",
    "stop_words",
    "exchange_rates",
]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_df, data_dir: str, sql: str, limit: int = 5) -> str | None:
    """None when equal as multisets (floats to 6 places), else a short report."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(data_dir, sql)
    if s_cols != d_cols:
        return f"columns differ: spark {s_cols} vs duckdb {d_cols}"
    a, b = normalise(s_rows), normalise(d_rows)
    if a == b:
        return None
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_s = list((ca - cb).elements())[:limit]
    only_d = list((cb - ca).elements())[:limit]
    return f"rows differ ({len(a)} vs {len(b)}): only spark {only_s} | only duckdb {only_d}"
