"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import json
import math
import os

import duckdb


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    if isinstance(v, dict):
        return json.dumps({k: _plain(x) for k, x in v.items()}, sort_keys=True)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _plain(v):
    """Nested values inside an object, made JSON-comparable."""
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=True)
    if isinstance(v, dict):
        return {k: _plain(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)):
        return [_plain(x) for x in v]
    if isinstance(v, (dt.datetime, dt.date)):
        return _norm(v)
    return v


def rows_of(records) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def assert_same(spark_df, base_dir: str, sql: str):
    cols = spark_df.columns
    got = rows_of(spark_df.collect())
    con = duck(base_dir)
    res = con.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in cols)} FROM ({sql})").fetchall()
    want = rows_of(res)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    assert got == want, _first_diff(got, want)


def _first_diff(got, want):
    for a, b in zip(got, want):
        if a != b:
            return f"first difference: spark={a!r} duckdb={b!r}"
    return "differ"
