"""Every job that has reference SQL returns the same rows as DuckDB."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from examlens.plans import jobs
from examlens.plans.oracle import ORACLE_SQL


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same_rows(df, sf001, ORACLE_SQL[name])
