"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["topic_messages", "api_responses", "profile_store", "web_requests", "picture_files",
          "predict_requests", "vector_lines", "word_queries", "documents", "benchmark", "labels"]


def data_root(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist(), digits)
    return v


def rows_of(records, digits: int = 6) -> list[tuple]:
    out = [tuple(norm(x, digits) for x in r) for r in records]
    return sorted(out, key=repr)


def assert_same(df, sql: str, root: str, digits: int = 6) -> int:
    con = duck(root)
    res = con.execute(sql)
    duck_cols = [d[0] for d in res.description]
    expected = rows_of(res.fetchall(), digits)
    assert [c.lower() for c in df.columns] == [c.lower() for c in duck_cols], (df.columns, duck_cols)
    actual = rows_of(df.collect(), digits)
    if actual != expected:
        missing = [r for r in expected if r not in set(actual)][:3]
        extra = [r for r in actual if r not in set(expected)][:3]
        raise AssertionError(f"{len(actual)} vs {len(expected)} rows; missing {missing}; extra {extra}")
    return len(actual)
