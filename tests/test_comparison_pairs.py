"""Comparing all pairs of institutions gives what comparing each pair gives."""

from __future__ import annotations

from itertools import permutations

from examlens.operators import matching
from examlens.plans import defaults
from examlens.sources.tables import Tables


def test_all_pairs_equal_single_comparisons(spark, sf001):
    facts = Tables(spark, sf001).exam_scores
    names = [defaults.INSTITUTION, defaults.TREND_PEER]
    institutions = spark.createDataFrame([(n,) for n in names], "institution string")
    got = {tuple(r) for r in matching.compare_programs_all_pairs(facts, institutions, "score_global").collect()}
    want = {
        (a, b, *r)
        for a, b in permutations(names, 2)
        for r in matching.compare_programs(facts, "score_global", a, b).collect()
    }
    assert want and got == want
