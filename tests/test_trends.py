"""Cohort trends, KPIs and envelopes on a small made-up fact table with
hand-checked expected values."""

from __future__ import annotations

import pytest

from examlens.operators import trends
from examlens.schema import fact_schema

DEPTS = {"A": "ATLANTICO", "B": "BOLIVAR", "C": "ANTIOQUIA", "D": "NOWHERE"}
SCORES = {
    ("A", 2021): [140, 160, None, 150],
    ("A", 2022): [170, 180],
    ("B", 2021): [100, 120],
    ("B", 2022): [130],
    ("C", 2021): [200, 220],
    ("D", 2021): [150, 151],
}


@pytest.fixture(scope="module")
def facts(spark):
    rows = []
    for (inst, year), values in SCORES.items():
        for v in values:
            s = float(v) if v is not None else None
            rows.append((f"{inst}{len(rows)}", DEPTS[inst], "P", "1", "M", inst, s, s, s, s, s, s, year))
    return spark.createDataFrame(rows, fact_schema())


@pytest.fixture(scope="module")
def regions(spark):
    return spark.createDataFrame(
        [("ATLANTICO", "Caribe"), ("BOLIVAR", "Caribe"), ("ANTIOQUIA", "Andina")], "department string, region string"
    )


EXPECTED = {
    ("primary", 2021): (4, 150, 10, 5, 140.2, 159.8),
    ("primary", 2022): (2, 175, 7.0711, 5, 165.2, 184.8),
    ("national", 2021): (10, 154.5556, 36.7665, 11.6266, 131.7674, 177.3437),
    ("national", 2022): (3, 160, 26.4575, 15.2753, 130.0605, 189.9395),
    ("region", 2021): (6, 134, 24.0832, 9.8319, 114.7294, 153.2706),
    ("region", 2022): (3, 160, 26.4575, 15.2753, 130.0605, 189.9395),
    ("peer", 2021): (2, 110, 14.1421, 10, 90.4, 129.6),
    ("peer", 2022): (1, 130, None, None, None, None),
}


def r4(x):
    return None if x is None else round(x, 4)


def test_trend_with_peer_in_same_region(facts, regions):
    t = trends.cohort_trend(facts, regions, "score_global", "A", "B")
    got = {(r.role, r.year): (r.n, r4(r.mean), r4(r.sd), r4(r.se), r4(r.ci_low), r4(r.ci_high)) for r in t.collect()}
    assert got == EXPECTED
    labels = {r.role: r.label for r in t.collect()}
    assert labels == {"primary": "A", "national": "Nacional", "region": "Región Caribe", "peer": "B"}
    env = trends.trend_envelope(t).collect()[0]
    assert (env.low, env.high) == (90, 190)


@pytest.mark.parametrize("inst,peer", [("A", "C"), ("A", "D"), ("D", None)])
def test_no_region_cohort(facts, regions, inst, peer):
    t = trends.cohort_trend(facts, regions, "score_global", inst, peer)
    assert "region" not in {r.role for r in t.collect()}


@pytest.mark.parametrize(
    "inst,want", [("A", (162.0, 6, 20.0)), ("B", (120.0, 3, None)), ("D", (150.0, 2, 2.0)), ("ZZ", (None, None, None))]
)
def test_kpis(facts, regions, inst, want):
    k = trends.trend_kpis(trends.cohort_trend(facts, regions, "score_global", inst)).collect()
    assert len(k) == 1
    assert (k[0].mean_score, k[0].students, k[0].ci_width) == want


def test_empty_envelope(facts, regions):
    t = trends.cohort_trend(facts, regions, "score_global", "A").where("false")
    env = trends.trend_envelope(t).collect()[0]
    assert (env.low, env.high) == (120, 180)
