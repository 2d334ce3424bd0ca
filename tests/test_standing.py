"""Position ranges, percentiles, changes of means, clean facts, program forecasts. Rows are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from examlens.operators.changes import mean_change_breakdown
from examlens.operators.curation import curate
from examlens.operators.forecast import program_score_forecast
from examlens.operators.standing import league_position_ranges, student_percentiles
from examlens.operators.trends import institution_yearly_stats
from examlens.plans import jobs
from examlens.schema import FACT_COLUMNS, fact_schema
from examlens.sources.tables import Tables


def scores(spark, rows):
    """Rows of institution, program, year and global score."""
    return spark.createDataFrame(
        [(None, None, p, None, None, i, None, None, None, None, None, s, y) for i, p, y, s in rows], fact_schema())


@pytest.fixture(scope="module")
def students():
    rnd = random.Random(5)
    return [(f"U{rnd.randrange(8)}", f"P{rnd.randrange(5)}", y, float(rnd.randrange(100, 200) + 5 * (y % 3)))
            for y in range(2015, 2021) for _ in range(500)]


def test_position_ranges_ignore_constants(spark, students):
    def ranges(rows):
        got = league_position_ranges(scores(spark, rows)).where("metric = 'score_global'").collect()
        return {(r.year, r.institution): (r.best_position, r.worst_position) for r in got}

    plain = ranges(students + [("FAR AHEAD", "P0", 2020, 299.0 + i % 2) for i in range(40)])
    assert plain[2020, "FAR AHEAD"] == (1, 1)
    assert min(best for (y, i), (best, _) in plain.items() if y == 2020 and i != "FAR AHEAD") == 2
    assert all(best <= worst for best, worst in plain.values()) and any(best < worst for best, worst in plain.values())
    assert ranges(students) == ranges([(i, p, y, s + 50) for i, p, y, s in students])


def test_percentiles_count_scores_below(spark):
    rows = [("A", "law", 2020, 10.0), ("B", " LAW ", 2020, 20.0), ("B", None, 2020, 20.0), ("B", "ART", 2020, 30.0),
            ("B", "ART", 2020, None), ("A", "ART", 2021, 5.0), ("A", "ART", None, 5.0)]
    got = {(r.program, r.year, r.score_global): (r.pct_global, r.program_pct_global) for r in student_percentiles(scores(spark, rows)).collect()}
    assert got == {("law", 2020, 10.0): (0, 0), (" LAW ", 2020, 20.0): (25, 50), (None, 2020, 20.0): (25, None),
                   ("ART", 2020, 30.0): (75, 0), ("ART", 2020, None): (None, None), ("ART", 2021, 5.0): (0, 0)}


def test_effects_add_up_to_the_change(spark, sf0001):
    facts = Tables(spark, sf0001).exam_scores
    means = {(r.institution, r.metric, r.year): r["mean"] for r in institution_yearly_stats(facts).collect()}
    total = F.sum(F.col("score_effect") + F.col("mix_effect")).alias("change")
    changes = mean_change_breakdown(facts).groupBy("institution", "metric", "year").agg(total).collect()
    assert len(changes) > 50
    for r in changes:
        assert r.change == pytest.approx(means[r.institution, r.metric, r.year] - means[r.institution, r.metric, r.year - 1], abs=1e-7)


def test_clean_facts_ignore_case_and_spaces(spark, sf0001):
    t = Tables(spark, sf0001)
    shouted = t.exam_scores.withColumns({c: F.concat(F.lit(" "), F.lower(c), F.lit("\t")) for c in ("department", "program")})
    plain, changed = (curate(f, t.recode_rules, t.department_regions) for f in (t.exam_scores, shouted))
    assert plain.count() and not plain.exceptAll(changed).count() and not changed.exceptAll(plain).count()


def test_clean_facts_count_repeated_students_once(spark):
    def row(student, institution, department=" capital "):
        return (student, department, "Law", None, None, institution, None, None, None, None, None, 1.0, 2020)

    facts = spark.createDataFrame(
        [row("1", "UNI A"), row("1", "Uni  A "), row("1", "UNI A", "  "), row("2", "UNI A"), row(None, "B"), row(None, "B")], fact_schema())
    rules = spark.createDataFrame([], "rule_order int, when_institution string, when_municipality string, set_column string, set_value string")
    regions = spark.createDataFrame([("CAPITAL", "Centre")], "department string, region string")
    clean = curate(facts, rules, regions)
    assert clean.columns == [*FACT_COLUMNS, "region"]
    got = sorted((r.student_id or "", r.institution, r.department or "", r.region or "") for r in clean.collect())
    assert got == [("", "B", "CAPITAL", "Centre")] * 2 + [
        ("1", "UNI A", "", ""), ("1", "UNI A", "CAPITAL", "Centre"), ("2", "UNI A", "CAPITAL", "Centre")]


def test_program_forecast_sees_earlier_years_only(spark, students):
    def told(rows, year):
        found = program_score_forecast(scores(spark, rows)).where(F.col("target_year") == year).collect()
        return {(r.institution, r.program): (round(r.forecast, 6), r.history, round(r.previous_mean, 6)) for r in found}

    changed = [(i, p, y, s if y < 2020 else 0.0) for i, p, y, s in students]
    assert told(students, 2020) == told(changed, 2020) == told([r for r in students if r[2] < 2020], 2020)
    assert told(students, 2021) != told(changed, 2021)


def test_program_forecast_beats_last_years_mean(spark, sf001):
    tested = jobs.program_score_forecast(spark, sf001)
    assert not tested.where("forecast IS NULL OR forecast NOT BETWEEN 0 AND 300").count()
    r = tested.where("actual IS NOT NULL").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.expr("abs(forecast - actual) * n")).alias("error"),
        F.sum(F.expr("abs(previous_mean - actual) * n")).alias("naive")).first()
    assert r.rows >= 100 and r.error <= 0.9 * r.naive
