"""Interval and rounding expressions shared by the statistics jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Normal quantile for a two-sided 95% interval.
Z_95 = 1.96


def round_half_away(c: Column) -> Column:
    """Round to an integer, halves away from zero (150.5 -> 151)."""
    return F.round(c, 0)


def round_half_even(c: Column) -> Column:
    """Round to an integer, halves to even (162.5 -> 162)."""
    return F.bround(c, 0)


def with_interval(df: DataFrame, mean: str = "mean", sd: str = "sd", n: str = "n") -> DataFrame:
    """Add se = sd / sqrt(n) and the 95% bounds mean -/+ 1.96 se."""
    se = F.col(sd) / F.sqrt(F.col(n).cast("double"))
    return (
        df.withColumn("se", se)
        .withColumn("ci_low", F.col(mean) - F.lit(Z_95) * F.col("se"))
        .withColumn("ci_high", F.col(mean) + F.lit(Z_95) * F.col("se"))
    )


def all_or_null(value: Column, c: Column) -> Column:
    """`value` if no input of `c` in the group was NULL, else NULL (R's NA rule)."""
    return F.when(F.count(c) == F.count(F.lit(1)), value)
