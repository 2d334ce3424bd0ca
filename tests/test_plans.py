"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import re

from examlens.operators import programs, rankings, trends
from examlens.plans import defaults
from examlens.sources.tables import Tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df) -> str:
    """The adaptive plan after running the query (reused exchanges resolved)."""
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def scans(text: str, table: str) -> int:
    return len(re.findall(rf"FileScan parquet [^\n]*{table}\.parquet", text)) or text.count(f"{table}.parquet")


def test_year_and_columns_reach_the_scan(spark, sf001):
    facts = Tables(spark, sf001).exam_scores
    p = plan(rankings.rank_institutions(facts, "score_global", 2021, "X"))
    assert "EqualTo(year,2021)" in p
    read = re.search(r"ReadSchema: struct<([^>]*)>", p).group(1)
    assert sorted(c.split(":")[0] for c in read.split(",")) == ["institution", "score_global", "year"]


def test_only_the_wanted_score_is_read(spark, sf001):
    from examlens.operators import matching

    t = Tables(spark, sf001)
    facts = t.exam_scores
    institutions = facts.select("institution").distinct()
    for df in (
        rankings.institution_rank_history(facts, "score_global"),
        trends.cohort_base(facts, ["score_global"]),
        matching.program_means(facts, metrics=["score_global"]).join(institutions, "institution", "left_semi"),
    ):
        read = " ".join(re.findall(r"ReadSchema: struct<([^>]*)>", plan(df)))
        assert set(re.findall(r"score_\w+", read)) == {"score_global"}


def test_institution_filter_pushed(spark, sf001):
    facts = Tables(spark, sf001).exam_scores
    p = plan(programs.top_programs(facts, "score_global", defaults.INSTITUTION))
    assert "EqualTo(institution," in p
    assert "TakeOrderedAndProject" in p


def test_trend_scans_fact_once_per_dimension(spark, sf001):
    t = Tables(spark, sf001)
    p = final_plan(trends.cohort_trend(t.exam_scores, t.department_regions, "score_global", defaults.INSTITUTION, defaults.TREND_PEER))
    # One scan feeds every cohort's statistics, one the institution profiles.
    assert len(re.findall(r"FileScan parquet [^\n]*exam_scores\.parquet", p)) <= 2
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p


def test_partial_aggregation_before_shuffle(spark, sf001):
    facts = Tables(spark, sf001).exam_scores
    p = plan(rankings.rank_institutions_all_years(facts))
    assert "HashAggregate" in p and "partial_avg" in p


def test_only_similar_names_become_rows(spark, sf001):
    from examlens.operators import matching

    facts = Tables(spark, sf001).exam_scores
    p = final_plan(matching.program_name_similarity_pairs(facts))
    # Blocks of names meet, not names, and distances are taken where they do.
    assert "left_block" in p and "ArrowEvalPython" not in p
    assert set(re.findall(r"(?:SortMerge|BroadcastHash)Join \[(\w+)#", p)) <= {"left_block", "right_block", "right_page"}


def test_scope_rankings_aggregate_before_fan_out(spark, sf001):
    t = Tables(spark, sf001)
    p = plan(rankings.rank_programs_all_scopes(t.exam_scores, t.scope_departments))
    scan_at = p.index("exam_scores.parquet")
    partial = p.rfind("partial_sum", 0, scan_at)
    assert partial != -1


def test_global_numbering_spans_partitions(spark):
    from pyspark.sql import functions as F

    from examlens.operators.dimensions import number_rows

    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).cast("string").alias("k")).repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = number_rows(df, [F.col("k")]).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted((r.position, r.k) for r in got) == list(enumerate(sorted(r.k for r in got), start=1))
