"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math
import os

import duckdb

FLOAT_DIGITS = 6


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, FLOAT_DIGITS) + 0.0)
    if isinstance(v, bool):
        return (3, v)
    if isinstance(v, int):
        return (2, float(v))
    if isinstance(v, (list, tuple)):
        return (4, tuple(_norm(x) for x in v))
    return (5, str(v))


def normalise(rows):
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def duckdb_rows(base_dir: str, sql: str, columns: list[str]):
    con = duckdb.connect()
    for f in os.listdir(base_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(base_dir, f)}')")
    rel = con.sql(sql)
    cols = [c for c in rel.columns]
    order = [cols.index(c) for c in columns]
    return [tuple(r[i] for i in order) for r in rel.fetchall()]


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(df, base_dir: str, sql: str):
    got = normalise(spark_rows(df))
    want = normalise(duckdb_rows(base_dir, sql, df.columns))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"first difference:\n spark  {a}\n duckdb {b}"
