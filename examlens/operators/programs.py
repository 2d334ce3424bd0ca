"""Program-level means: per institution (all years pooled) and per offering
(program and institution within one year)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examlens.functions.stats import round_half_away
from examlens.functions.text import name_key, title_case
from examlens.operators.aggregates import rounded_means
from examlens.schema import DEFAULT_METRIC, SCORE_COLUMNS, check_metric

PROGRAM_MIN_EXCLUSIVE = 10
OFFERING_MIN_EXCLUSIVE = 20
TOP_PROGRAMS = 10


def _program_order():
    return [F.desc_nulls_last("mean"), F.asc_nulls_last("program")]


def program_means(
    facts: DataFrame, more_than: int = PROGRAM_MIN_EXCLUSIVE, metrics: Sequence[str] = SCORE_COLUMNS
) -> DataFrame:
    """Rounded mean and rows of every (institution, program) with more than
    `more_than` rows, all years pooled, for each of `metrics`; `position` ranks
    programs within (institution, metric)."""
    means = rounded_means(facts, ["institution", "program"], more_than, metrics)
    w = Window.partitionBy("institution", "metric").orderBy(*_program_order())
    return means.select(
        "institution",
        "metric",
        "program",
        "mean",
        F.col("n").cast("bigint").alias("n"),
        F.row_number().over(w).cast("int").alias("position"),
    )


def top_programs_all_institutions(facts: DataFrame, k: int = TOP_PROGRAMS) -> DataFrame:
    """The `k` best programs of every institution for every metric."""
    return (
        program_means(facts)
        .where(F.col("position") <= k)
        .select("institution", "metric", "position", "program", title_case("program").alias("title"), "mean", "n")
    )


def institution_program_groups(facts: DataFrame, metric: str, institution: str, more_than: int) -> DataFrame:
    """One institution's (program, mean, n) groups over all years, n > more_than."""
    check_metric(metric)
    return (
        facts.where(F.col("institution") == F.lit(institution))
        .groupBy("program")
        .agg(F.avg(metric).alias("mean"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > more_than)
        .withColumn("mean", round_half_away(F.col("mean")))
    )


def top_programs(
    facts: DataFrame,
    metric: str,
    institution: str,
    more_than: int = PROGRAM_MIN_EXCLUSIVE,
    k: int = TOP_PROGRAMS,
) -> DataFrame:
    """An institution's `k` best programs by rounded mean, all years pooled.

    The institution filter reaches the Parquet scan; the top-k is a
    `TakeOrderedAndProject` over that institution's program groups.
    """
    groups = institution_program_groups(facts, metric, institution, more_than)
    top = groups.orderBy(*_program_order()).limit(k)
    w = Window.orderBy(*_program_order())
    return top.select(
        F.lit(institution).alias("institution"),
        F.row_number().over(w).cast("int").alias("position"),
        "program",
        title_case("program").alias("title"),
        "mean",
        F.col("n").cast("bigint").alias("n"),
    )


def offering_means(facts: DataFrame, more_than: int = OFFERING_MIN_EXCLUSIVE) -> DataFrame:
    """Rounded mean and rows of every (year, program, institution) offering
    with more than `more_than` rows, for all six metrics."""
    means = rounded_means(facts.where(F.col("year").isNotNull()), ["year", "program", "institution"], more_than)
    return means.select(
        F.col("year").cast("int").alias("year"), "metric", "program", "institution", "mean",
        F.col("n").cast("bigint").alias("n"),
    )


def program_national_stats(facts: DataFrame, metric: str = DEFAULT_METRIC) -> DataFrame:
    """Per normalised program name and year: rows, institutions offering it
    and the unrounded mean score."""
    check_metric(metric)
    keyed = facts.where(F.col("program").isNotNull() & F.col("year").isNotNull()).withColumn(
        "program_key", name_key("program")
    )
    return keyed.groupBy("program_key", "year").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.count_distinct("institution").cast("bigint").alias("institutions"),
        F.avg(metric).alias("mean"),
    ).select("program_key", F.col("year").cast("int").alias("year"), "n", "institutions", "mean")
