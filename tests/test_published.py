"""Table sets are published whole or not at all. Rows are made up."""

from __future__ import annotations

import os
import tempfile

import pytest

from examlens.operators import dimensions, trends
from examlens.plans.refresh import refresh_dashboard_tables
from examlens.schema import fact_schema
from examlens.sources.published import PublishedTables


@pytest.fixture
def tables(spark):
    return PublishedTables(spark, os.path.join(tempfile.mkdtemp(prefix="examlens-sets-"), "dashboard"))


def facts(spark, *years):
    rows = [(f"S{y}-{i}", "META", "DERECHO", "1", "TOWN", f"UNI {i % 2}", 1.0, 2.0, None, 4.0, 5.0, 100.0 + i, y)
            for y, n in years for i in range(n)]
    return spark.createDataFrame(rows, fact_schema())


@pytest.fixture
def geography(spark):
    return (spark.createDataFrame([("META", "Llanos")], "department string, region string"),
            spark.createDataFrame([("Llanos", "META")], "scope string, department string"))


def test_refresh_replaces_years_and_keeps_the_folders_of_others(spark, tables, geography):
    first = refresh_dashboard_tables(tables, facts(spark, (2020, 40), (2021, 50)), facts(spark, (2021, 35), (None, 2)), *geography)
    counts = dict(map(tuple, first.collect()))
    assert len(counts) == 11 and counts["fact_table"] == 77 and counts["exam_years"] == 3 and counts["institution_list"] == 2
    folder = {r.part: r.path for r in tables.current().where("table_name = 'fact_table'").collect()}
    again = refresh_dashboard_tables(tables, None, facts(spark, (2021, 35), (None, 2)), *geography)
    assert dict(map(tuple, again.collect())) == counts
    now = {r.part: r.path for r in tables.current().where("table_name = 'fact_table'").collect()}
    assert now["2020"] == folder["2020"] and now["2021"] != folder["2021"]
    stored = tables.read("institution_yearly_stats")
    assert sorted(stored.collect(), key=str) == sorted(trends.institution_yearly_stats(tables.read("fact_table")).collect(), key=str)
    assert tables.read("fact_table", ["2020"]).count() == 40


def test_a_refresh_that_dies_leaves_the_old_set(spark, tables, geography, monkeypatch):
    refresh_dashboard_tables(tables, None, facts(spark, (2020, 40)), *geography)
    before = tables.current().collect()

    def fail(*_):
        raise OSError("disk lost")

    monkeypatch.setattr(dimensions, "institution_profiles", fail)
    with pytest.raises(OSError):
        refresh_dashboard_tables(tables, None, facts(spark, (2020, 3), (2021, 4)), *geography)
    assert tables.current().collect() == before and tables.read("fact_table").count() == 40


def test_a_marker_that_was_cut_off_does_not_count(spark, tables):
    tables.publish([("a", None, "x", 1)])
    with open(os.path.join(tables.root, "published", "000000001"), "w"):
        pass
    assert [r.path for r in tables.current().collect()] == ["x"]
    tables.publish([("a", None, "y", 1)])
    assert [r.path for r in tables.current().collect()] == ["y"]


def test_of_two_jobs_one_publishes(spark, tables):
    other = PublishedTables(spark, tables.root)
    assert tables.current() is None and other.current() is None
    tables.publish([("a", None, "x", 1)])
    with pytest.raises(RuntimeError):
        other.publish([("a", None, "z", 1)])
    assert [r.path for r in other.current().collect()] == ["x"]


def test_nothing_to_store(spark, tables, geography):
    counts = dict(map(tuple, refresh_dashboard_tables(tables, None, facts(spark), *geography).collect()))
    assert len(counts) == 11 and counts["fact_table"] == 0 and counts["institution_yearly_stats"] == 0
    assert tables.read("fact_table").count() == 0
