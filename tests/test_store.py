"""Stored fact table: full replacement and per-year upserts. Rows are made up."""

from __future__ import annotations

import os
import tempfile

from examlens.schema import fact_schema
from examlens.sources import store


def rows(year, n, tag):
    return [(f"{tag}{i}", "META", "P", "1", "M", "UNI", 1.0, 2.0, 3.0, 4.0, 5.0, 150.0, year) for i in range(n)]


def files_under(path):
    out = {}
    for root, _dirs, files in os.walk(path):
        for f in files:
            if f.endswith(".parquet"):
                full = os.path.join(root, f)
                out[os.path.relpath(full, path)] = os.path.getmtime(full)
    return out


def table_rows(spark, path):
    return sorted((tuple(r) for r in store.read_fact_table(spark, path).collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_upsert_replaces_only_new_years(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="examlens-store-"), "facts")
    store.write_fact_table(spark.createDataFrame(rows(2020, 3, "a") + rows(2021, 2, "b") + rows(None, 1, "n"), fact_schema()), path)
    before = files_under(path)
    new = spark.createDataFrame(rows(2021, 4, "c") + rows(None, 2, "m"), fact_schema())
    store.upsert_years(new, path)
    after = files_under(path)
    kept = {k: v for k, v in before.items() if k.startswith("year=2020")}
    assert kept and all(after.get(k) == v for k, v in kept.items())
    got = table_rows(spark, path)
    assert sorted(r[0] for r in got) == sorted([f"a{i}" for i in range(3)] + [f"c{i}" for i in range(4)] + ["m0", "m1"])
    store.upsert_years(new, path)
    assert table_rows(spark, path) == got


def test_full_replace(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="examlens-store-"), "facts")
    store.write_fact_table(spark.createDataFrame(rows(2020, 3, "a"), fact_schema()), path)
    store.write_fact_table(spark.createDataFrame(rows(2022, 1, "z"), fact_schema()), path)
    assert [r[0] for r in table_rows(spark, path)] == ["z0"]
