"""League-table thresholds, ties, highlights and searches on made-up rows."""

from __future__ import annotations

import pytest

from examlens.operators import programs, rankings
from examlens.schema import fact_schema


def rows_for(inst, program, n, score, year=2021, dept="META"):
    return [(f"{inst}-{program}-{i}", dept, program, "1", "M", inst, score, score, score, score, score, score, year)
            for i in range(n)]


@pytest.fixture(scope="module")
def facts(spark):
    rows = []
    rows += rows_for("ALFA", "DERECHO", 31, 150.4)
    rows += rows_for("BETA", "DERECHO", 31, 149.6)
    rows += rows_for("GAMMA", "DERECHO", 30, 200.0)
    rows += rows_for("DELTA", "DERECHO", 31, None)
    rows += rows_for("ÉPSILON", "PSICOLOGÍA", 21, 120.0)
    rows += rows_for("ÉPSILON", "A_B 100%", 21, 130.0)
    rows += rows_for("ZETA", "PSICOLOGIA", 20, 190.0)
    rows += rows_for("ZETA", "MEDICINA", 11, 100.0)
    rows += rows_for("ZETA", "ODONTOLOGIA", 10, 300.0)
    rows += rows_for("ALFA", "DERECHO", 5, 100.0, year=2020)
    return spark.createDataFrame(rows, fact_schema())


def test_thresholds_ties_and_nulls(facts):
    got = rankings.rank_institutions(facts, "score_global", 2021, None).collect()
    order = [(r.position, r.institution, r.mean, r.n) for r in got]
    # ZETA: (20*190 + 11*100 + 10*300) / 41 = 192.7; ALFA 150.4 and BETA 149.6 both round to 150.
    assert order == [
        (1, "ZETA", 193.0, 41), (2, "ALFA", 150.0, 31), (3, "BETA", 150.0, 31),
        (4, "ÉPSILON", 125.0, 42), (5, "DELTA", None, 31),
    ]
    names = [r.institution for r in got]
    assert "GAMMA" not in names  # exactly 30 rows
    assert names[-1] == "DELTA"  # only NULL scores: mean NULL, ranked last
    tie = [r for r in got if r.institution in ("ALFA", "BETA")]
    assert [r.mean for r in tie] == [150.0, 150.0] and tie[0].institution == "ALFA"
    assert got[0].label == f"#1 - {got[0].institution}"


def test_highlight_below_cut(facts):
    got = rankings.rank_institutions(facts, "score_global", 2021, "delta", k=1).collect()
    assert [r.position for r in got] == [1, 5]
    assert got[1].highlighted and got[1].institution == "DELTA"


def test_latest_year_default(facts):
    got = rankings.rank_institutions(facts).collect()
    assert {r.year for r in got} == {2021}


def test_program_search_and_threshold(spark, facts):
    scopes = spark.createDataFrame([("Llano", "META")], "scope string, department string")
    got = rankings.rank_programs(facts, scopes, "score_global", "psicolog", 2021).collect()
    assert [(r.program, r.institution) for r in got] == [("PSICOLOGÍA", "ÉPSILON")]
    lit = rankings.rank_programs(facts, scopes, "score_global", "_B 100%", 2021, scope="Llano").collect()
    assert [r.program for r in lit] == ["A_B 100%"]
    none = rankings.rank_programs(facts, scopes, "score_global", "", 2021, scope="Nowhere").collect()
    assert none == []


def test_top_programs_threshold(facts):
    got = programs.top_programs(facts, "score_global", "ZETA").collect()
    assert [(r.position, r.program, r.title) for r in got] == [(1, "PSICOLOGIA", "Psicologia"), (2, "MEDICINA", "Medicina")]
