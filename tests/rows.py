"""Comparing query results as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _value(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (dt.date, dt.time)):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if hasattr(v, "item"):
        return _value(v.item())
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def normalised(rows) -> Counter:
    return Counter(tuple(_value(v) for v in row) for row in rows)


def difference(left, right, limit: int = 5) -> str:
    """Empty when equal as multisets, else a short description of the difference."""
    a, b = normalised(left), normalised(right)
    if a == b:
        return ""
    only_a, only_b = a - b, b - a
    return (
        f"{sum(a.values())} vs {sum(b.values())} rows; only left {sum(only_a.values())}: {list(only_a)[:limit]}; "
        f"only right {sum(only_b.values())}: {list(only_b)[:limit]}"
    )


def duckdb_rows(folder: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    import os

    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return columns, result.fetchall()
