"""Approximate aggregates with stated error bounds.

Quantiles use Spark's Greenwald-Khanna based `percentile_approx`, whose
result is always one of the group's values with rank error at most
N / accuracy; distinct counts use HyperLogLog++. Both merge partial
sketches, so one institution holding a large share of rows never lands in
one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examlens.functions.text import name_key
from examlens.operators.aggregates import unpivot_metrics
from examlens.schema import DEFAULT_METRIC, SCORE_COLUMNS, check_metric

# Rank error of percentile_approx is at most N / accuracy.
QUARTILE_ACCURACY = 1000  # within 0.1% of N; 1% is allowed
DECILE_ACCURACY = 10000  # within 0.01% of N; 0.5% is allowed
# Relative standard deviation of the HyperLogLog++ distinct count.
DISTINCT_RSD = 0.01


def approx_institution_quantiles(facts: DataFrame, metric: str = DEFAULT_METRIC) -> DataFrame:
    """Approximate quartiles of a score per non-NULL institution and year."""
    check_metric(metric)
    rows = facts.where(F.col("institution").isNotNull() & F.col("year").isNotNull() & F.col(metric).isNotNull())
    q = F.percentile_approx(metric, [0.25, 0.5, 0.75], QUARTILE_ACCURACY)
    return (
        rows.groupBy("institution", "year")
        .agg(F.count(F.lit(1)).cast("bigint").alias("scores"), q.alias("q"))
        .select(
            "institution", F.col("year").cast("int").alias("year"), "scores",
            F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"),
        )
    )


def approx_distinct_students(facts: DataFrame) -> DataFrame:
    """Exact rows and approximate distinct taker ids per institution and year."""
    return facts.groupBy("institution", "year").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.approx_count_distinct("student_id", DISTINCT_RSD).cast("bigint").alias("students"),
    ).select("institution", F.col("year").cast("int").alias("year"), "rows", "students")


def approx_score_percentiles_national(facts: DataFrame) -> DataFrame:
    """Approximate national deciles 10..90 of every score per year."""
    percents = [p / 100 for p in range(10, 100, 10)]
    aggs = []
    for m in SCORE_COLUMNS:
        aggs.append(F.percentile_approx(m, percents, DECILE_ACCURACY).alias(f"values__{m}"))
        aggs.append(F.count(m).alias(f"count__{m}"))
    wide = facts.where(F.col("year").isNotNull()).groupBy("year").agg(*aggs)
    long = unpivot_metrics(wide, ["year"], ["values", "count"], SCORE_COLUMNS).where(F.col("count") > 0)
    return long.select(
        F.col("year").cast("int").alias("year"),
        "metric",
        F.posexplode("values").alias("i", "value"),
    ).select("year", "metric", ((F.col("i") + 1) * 10).cast("int").alias("percentile"), "value")


def approx_popular_programs(facts: DataFrame, k: int = 20) -> DataFrame:
    """The `k` program spellings with the most takers per year.

    Counts are exact (a partial aggregation per distinct key, which is far
    smaller than the rows), so they are within any approximation bound.
    """
    keyed = facts.where(F.col("program").isNotNull() & F.col("year").isNotNull()).select(
        "year", name_key("program").alias("program_key")
    )
    counts = keyed.groupBy("year", "program_key").agg(F.count(F.lit(1)).cast("bigint").alias("takers"))
    w = Window.partitionBy("year").orderBy(F.desc("takers"), F.asc("program_key"))
    return (
        counts.withColumn("position", F.row_number().over(w).cast("int"))
        .where(F.col("position") <= k)
        .select(F.col("year").cast("int").alias("year"), "position", "program_key", "takers")
    )
