"""Repeated rows are found without grouping all rows whole. Rows are made up."""

from __future__ import annotations

from examlens.operators import quality
from examlens.schema import FACT_COLUMNS, fact_schema


def test_only_rows_that_may_repeat_are_compared_whole(spark):
    def row(student, score):
        return (student, None, "LAW", None, None, "UNI A", None, None, None, None, float("nan"), score, 2020)

    rows = [row(str(i), 100.0) for i in range(500)] + [row("7", 100.0), row("x", 0.0), row("x", -0.0), row(None, 1.0), row(None, 1.0), row("8", 99.0)]
    facts = spark.createDataFrame(rows, fact_schema())
    assert quality._sharing(facts, FACT_COLUMNS).count() == 6
    got = {(r.student_id, r.score_global, r.copies) for r in quality.duplicate_rows_report(facts).collect()}
    assert got == {("7", 100.0, 2), ("x", 0.0, 2), (None, 1.0, 2)}
    assert [tuple(r) for r in quality.student_id_conflicts(facts).collect()] == [("8", 2, 2)]
