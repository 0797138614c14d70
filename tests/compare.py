"""Compare a Spark result with DuckDB running the job's reference SQL."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb

def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path).removesuffix(".parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if value == 0:
            return 0.0
        return float(f"{value:.9g}")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_canon(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _canon(v)) for k, v in value.items()))
    return value


def canon_rows(rows) -> Counter:
    return Counter(tuple(_canon(v) for v in row) for row in rows)


def spark_rows(df):
    out = []
    for row in df.collect():
        out.append(tuple(v.asDict() if hasattr(v, "asDict") else v for v in row))
    return out


def assert_same_rows(df, sql: str, root: str, ordered: bool = False) -> int:
    """Spark rows equal the SQL's rows as a multiset (and in order if asked)."""
    got = spark_rows(df)
    con = duck(root)
    want = [tuple(r) for r in con.execute(sql).fetchall()]
    assert list(df.columns) == [d[0] for d in con.execute(sql).description]
    g, w = canon_rows(got), canon_rows(want)
    if g != w:
        missing = list((w - g).elements())[:5]
        extra = list((g - w).elements())[:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)}; missing {missing}; extra {extra}")
    if ordered:
        assert [tuple(_canon(v) for v in r) for r in got] == [tuple(_canon(v) for v in r) for r in want]
    return len(got)
