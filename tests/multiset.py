"""Compare query results as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("plan_rows", "pool_rows", "cutoff_rows", "rank_sheets", "score_pages",
          "school_listings", "applicants")


def normalise(v):
    if isinstance(v, bool) or v is None or isinstance(v, (int, str)):
        return v
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(normalise(x) for x in v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(normalise(x) for x in row) for row in df.collect())


def duckdb_connection(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def duckdb_rows(con, sql: str) -> Counter:
    return Counter(tuple(normalise(x) for x in row) for row in con.execute(sql).fetchall())


def difference(got: Counter, want: Counter, limit: int = 5) -> str:
    extra = list((got - want).items())[:limit]
    missing = list((want - got).items())[:limit]
    return (f"rows: got {sum(got.values())}, want {sum(want.values())}; "
            f"unexpected {extra}; missing {missing}")
