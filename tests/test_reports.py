"""Institution reports, year previews, adjusted rankings and backtests. Rows are made up."""

from __future__ import annotations

import os
import random
import tempfile

from examlens.operators import forecast, programs, rankings, reports, trends
from examlens.operators.dimensions import institution_profiles
from examlens.schema import fact_schema
from examlens.sources import spreadsheets, store
from examlens.sources.tables import Tables
from pyspark.sql import functions as F


def test_reports_agree_with_the_single_tables(spark, sf0001):
    t = Tables(spark, sf0001)
    got = {(r.institution, r.metric, r.year): r for r in reports.institution_reports(t.exam_scores, t.department_regions).collect()}

    def by(df, *keys):
        return {tuple(r[k] for k in keys): r for r in df.collect()}

    own = by(trends.institution_yearly_stats(t.exam_scores).where("institution IS NOT NULL AND year IS NOT NULL"), "institution", "metric", "year")
    region = by(trends.region_yearly_stats(t.exam_scores, t.department_regions), "region", "metric", "year")
    nation = by(trends.national_yearly_stats(t.exam_scores), "metric", "year")
    home = by(institution_profiles(t.exam_scores, t.department_regions), "institution")
    place = by(rankings.rank_institutions_all_years(t.exam_scores), "institution", "metric", "year")
    best = by(programs.program_means(t.exam_scores).where("position = 1"), "institution", "metric")

    def close(a, b):
        return a is b or (a is not None and b is not None and abs(a - b) < 1e-9)

    assert got.keys() == own.keys() and place
    for key, r in got.items():
        name, metric, year = key
        assert r.n == own[key].n and r.region == home[(name,)].region
        assert close(r.mean, own[key].mean) and close(r.ci_low, own[key].ci_low) and close(r.ci_high, own[key].ci_high)
        assert close(r.region_mean, region[(r.region, metric, year)].mean if (r.region, metric, year) in region else None)
        assert close(r.national_mean, nation[(metric, year)].mean)
        assert r.position == (place[key].position if key in place else None)
        assert r.top_program == (best[(name, metric)].program if (name, metric) in best else None)


def test_spreadsheets_keep_every_sign(spark):
    names = ['UNI "A"; SEDE', " Ñandú ", "a/b=c%20", "x,y", "it's", '"', "\\", "tab\there", "UNI"]
    rows = spark.createDataFrame(
        [(n, y, None if y == 2 else "" if y == 3 else n, 0.1 + y) for n in names for y in (1, 2, 3)],
        "name string, year int, note string, mean double")
    path = os.path.join(tempfile.mkdtemp(prefix="examlens-sheets-"), "reports")
    spreadsheets.write_reports(rows, path, "name", "year")
    files = [os.path.join(root, f) for root, _, found in os.walk(path) for f in found if f.endswith(".csv")]
    assert len(files) == len(names)
    for file in files:
        with open(file, encoding="utf-8") as f:
            assert f.readline() == "name;year;note;mean\n"
    assert sorted(map(repr, spreadsheets.read_reports(spark, path, rows.schema).collect())) == sorted(map(repr, rows.collect()))


def scores(spark, rows):
    """Rows of institution, program, year and global score."""
    return spark.createDataFrame(
        [(None, None, p, None, None, i, None, None, None, None, None, s, y) for i, p, y, s in rows], fact_schema())


def test_compare_years_counts_both_sides(spark):
    stored = scores(spark, [("A", "P", 2020, 1.0), ("A", "P", 2020, 2.0), (None, "P", None, None)])
    new = scores(spark, [("A", "P", 2020, 4.0), (None, "P", None, 5.0), ("B", "P", 2020, None)])
    assert {tuple(r) for r in store.compare_years(stored, new).collect()} == {
        (2020, "A", 2, 1, 1.5, 4.0), (None, None, 1, 1, None, 5.0), (2020, "B", 0, 1, None, None)}


def test_adjusted_ranking_ignores_constants_and_spelling_of_programs(spark):
    rnd = random.Random(2)
    rows = [(f"U{i % 5}", f"P{rnd.randrange(4)}", 2020, float(rnd.randrange(300))) for i in range(400)]
    rows += [("U0", "ONLY HERE", 2020, 300.0)] * 50

    def gaps(changed):
        got = rankings.program_adjusted_league_table(scores(spark, changed)).where("metric = 'score_global'").collect()
        return {r.institution: (r.position, r.n, round(r.gap, 9)) for r in got}

    plain = gaps(rows)
    assert len(plain) == 5 and plain["U0"][1] == sum(i == "U0" and p != "ONLY HERE" for i, p, _, _ in rows)
    assert plain == gaps([(i, f" {p.lower()}\t", y, s + 7) for i, p, y, s in rows])


def test_backtest_sees_earlier_years_only(spark):
    rnd = random.Random(4)
    rows = [(f"U{i}", "P", y, float(rnd.randrange(300))) for i in range(6) for y in range(2010, 2020) if rnd.random() < 0.9 for _ in range(3)]
    tested = {(r.institution, r.year): r for r in forecast.forecast_backtest(scores(spark, rows)).collect()}
    assert len(tested) > 20
    for year in (2014, 2018):
        past = scores(spark, [r for r in rows if r[2] < year])
        told = {r.institution: r for r in forecast.forecast_next_year_mean(past).where(F.col("forecast_year") == year).collect()}
        own = {i: r for (i, y), r in tested.items() if y == year}
        assert own and own.keys() <= told.keys()
        assert all(abs(r.forecast - told[i].forecast) < 1e-6 and r.years_used == told[i].years_used for i, r in own.items())
    changed = {(r.institution, r.year): r.forecast for r in forecast.forecast_backtest(
        scores(spark, [(i, p, y, s if y < 2017 else 0.0) for i, p, y, s in rows])).collect()}
    assert all(changed[k] == r.forecast for k, r in tested.items() if k[1] <= 2017)
