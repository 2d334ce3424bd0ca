"""Approximate aggregates stay within their stated error bounds."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

from examlens.operators import approx
from examlens.schema import SCORE_COLUMNS
from examlens.sources.tables import Tables


def rank_ok(sorted_vals, v, q, slack_frac):
    n = len(sorted_vals)
    lo, hi = bisect_left(sorted_vals, v) + 1, bisect_right(sorted_vals, v)
    if lo > hi:
        return False
    target = math.ceil(q * n)
    slack = max(1, math.ceil(slack_frac * n))
    return lo - slack <= target <= hi + slack


def test_quartiles_and_deciles(spark, sf001):
    facts = Tables(spark, sf001).exam_scores
    data = defaultdict(list)
    national = defaultdict(list)
    for r in facts.select("institution", "year", *SCORE_COLUMNS).collect():
        if r.year is None:
            continue
        for m in SCORE_COLUMNS:
            if r[m] is not None:
                national[(r.year, m)].append(r[m])
        if r.institution is not None and r.score_global is not None:
            data[(r.institution, r.year)].append(r.score_global)
    for v in list(data.values()) + list(national.values()):
        v.sort()
    q = approx.approx_institution_quantiles(facts).collect()
    assert len(q) == len(data)
    for r in q:
        vals = data[(r.institution, r.year)]
        assert r.scores == len(vals)
        for p, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert rank_ok(vals, v, p, 0.01), (r, p)
    d = approx.approx_score_percentiles_national(facts).collect()
    assert len(d) == 9 * len(national)
    for r in d:
        assert rank_ok(national[(r.year, r.metric)], r.value, r.percentile / 100, 0.005)


def test_popular_programs_count_every_taker(spark):
    # Made up for the test.
    takers = [(2020, " Derecho "), (2020, "DERECHO"), (2020, "Medicina"), (2020, "Arte"), (2020, None), (None, "Arte"), (2021, "Arte")]
    got = approx.approx_popular_programs(spark.createDataFrame(takers, "year int, program string"), k=2)
    assert sorted(tuple(r) for r in got.collect()) == [(2020, 1, "DERECHO", 2), (2020, 2, "ARTE", 1), (2021, 1, "ARTE", 1)]


def test_distinct_students_and_popular_programs(spark, sf001):
    facts = Tables(spark, sf001).exam_scores
    exact = {(r.institution, r.year): (r.rows, r.students) for r in facts.groupBy("institution", "year").agg(
        {"*": "count", "student_id": "approx_count_distinct"}).selectExpr("institution", "year", "`count(1)` as rows", "0 as students").collect()}
    ids = defaultdict(set)
    for r in facts.select("institution", "year", "student_id").collect():
        if r.student_id is not None:
            ids[(r.institution, r.year)].add(r.student_id)
    got = approx.approx_distinct_students(facts).collect()
    assert len(got) == len(exact)
    for r in got:
        want = len(ids[(r.institution, r.year)])
        assert r.rows == exact[(r.institution, r.year)][0]
        assert abs(r.students - want) <= max(1, math.ceil(0.05 * want))
    pop = approx.approx_popular_programs(facts).collect()
    per_year = defaultdict(list)
    for r in pop:
        per_year[r.year].append(r)
    assert all(len(v) <= 20 for v in per_year.values())
    assert all([x.position for x in v] == list(range(1, len(v) + 1)) for v in per_year.values())
