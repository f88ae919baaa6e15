"""Compare a Spark result with SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["product_reviews", "product_meta", "rec_requests", "token_lines", "embeddings"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_rows, duck_rows, digits: int = 9):
    a = sorted((tuple(_norm(x, digits) for x in r) for r in spark_rows), key=repr)
    b = sorted((tuple(_norm(x, digits) for x in r) for r in duck_rows), key=repr)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
