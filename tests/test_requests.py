"""Request validation and bulk answers on made-up requests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from examlens.operators import matching, programs, rankings, trends
from examlens.plans import requests as R
from examlens.sources.tables import Tables

T0 = dt.datetime(2024, 5, 1, 10, 30)
COLS = "request_id long, requested_at timestamp, view string, metric string, institution string, peer string, year int, search string, scope string, highlight string"


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return Tables(spark, sf001)


@pytest.fixture(scope="module")
def known(tables):
    top = tables.exam_scores.groupBy("institution").count().where("institution is not null").orderBy(F.desc("count")).limit(2).collect()
    return top[0].institution, top[1].institution


@pytest.fixture(scope="module")
def reqs(spark, known):
    i, p = known
    rows = [
        (1, T0, "map", "score_global", i, None, None, None, None, None),
        (2, T0, "trend", "punt_global", i, None, None, None, None, None),
        (3, T0, "trend", "score_global", "NOBODY", None, None, None, None, None),
        (4, T0, "programs", "score_global", i, "NOBODY", None, None, None, None),
        (5, T0, "institution_ranking", "score_global", None, None, 1990, None, None, None),
        (6, T0, "program_ranking", "score_global", None, None, None, "x", "Narnia", None),
        (7, T0, "institution_ranking", "score_global", None, None, None, None, None, "("),
        (8, T0, "trend", "score_reading", i, p, None, None, None, "("),
        (8, T0, "trend", "score_reading", i, p, None, None, None, "("),
        (9, T0, "programs", "score_global", i, p, None, None, None, None),
        (10, T0, "programs", "score_english", i, None, None, None, None, None),
        (11, T0, "institution_ranking", "score_global", None, None, None, None, None, "ROBLEDAL"),
        (12, T0, "program_ranking", "score_global", None, None, 2021, "%", "Litoral", "ALTO."),
        (13, T0, "trend", "score_global", f" {i}", None, None, None, None, None),
    ]
    return rows


def test_validation_reasons(spark, tables, reqs):
    df = spark.createDataFrame(reqs, COLS)
    got = {r.request_id: (r.status, r.reason) for r in R.request_validation(df, tables.exam_scores, tables.scope_departments).collect()}
    assert got == {
        1: ("rejected", "bad_view"),
        2: ("rejected", "bad_metric"),
        3: ("rejected", "unknown_institution"),
        4: ("rejected", "unknown_peer"),
        5: ("rejected", "no_data_year"),
        6: ("rejected", "unknown_scope"),
        7: ("rejected", "bad_highlight"),
        8: ("ok", None),
        9: ("ok", None),
        10: ("ok", None),
        11: ("ok", None),
        12: ("ok", None),
        13: ("rejected", "unknown_institution"),
    }


def rows_of(df, drop=()):
    rows = [tuple(v for k, v in r.asDict().items() if k not in drop) for r in df.collect()]
    return sorted(rows, key=lambda t: tuple((v is None, str(v)) for v in t))


def test_bulk_answers_equal_single_answers(spark, tables, reqs, known):
    i, p = known
    df = spark.createDataFrame(reqs, COLS)
    f, regions, scopes = tables.exam_scores, tables.department_regions, tables.scope_departments
    tr = R.trends_for_requests(df, f, regions, scopes)
    assert rows_of(tr.where("request_id = 8"), ("request_id",)) == rows_of(trends.cohort_trend(f, regions, "score_reading", i, p))
    k = R.kpis_for_requests(df, f, regions, scopes).where("request_id = 8").drop("request_id").collect()[0]
    single = trends.cohort_trend(f, regions, "score_reading", i, p)
    assert tuple(k)[:3] == tuple(trends.trend_kpis(single).collect()[0])
    assert tuple(k)[3:] == tuple(trends.trend_envelope(single).collect()[0])
    top = R.top_programs_for_requests(df, f, scopes).where("request_id = 10")
    assert rows_of(top, ("request_id",)) == rows_of(programs.top_programs(f, "score_english", i))
    cmp = R.compare_programs_for_requests(df, f, scopes).where("request_id = 9")
    assert rows_of(cmp, ("request_id",)) == rows_of(matching.compare_programs(f, "score_global", i, p))
    rk = R.rankings_for_requests(df, f, scopes).where("request_id = 11")
    assert rows_of(rk, ("request_id",)) == rows_of(rankings.rank_institutions(f, "score_global", None, "ROBLEDAL"))
    pr = R.program_rankings_for_requests(df, f, scopes).where("request_id = 12")
    assert rows_of(pr, ("request_id",)) == rows_of(rankings.rank_programs(f, scopes, "score_global", "%", 2021, "Litoral", "ALTO."))
    long = R.comparison_long_for_requests(df, f, scopes).where("request_id = 9")
    assert rows_of(long, ("request_id",)) == rows_of(matching.comparison_long_single(f, "score_global", i, p))
