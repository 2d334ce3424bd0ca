"""Grouped score statistics shared by trends, rankings and program views.

All six scores are aggregated in one pass (one scan, one shuffle with
partial aggregation) and only then unpivoted to one row per metric, so the
row count multiplies after the data has been reduced to groups, never
before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlens.functions.stats import round_half_away, with_interval
from examlens.schema import SCORE_COLUMNS


def _keys(keys: Sequence[str | Column]) -> list[Column]:
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def unpivot_metrics(df: DataFrame, keep: Sequence[str], fields: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """Turn wide `<field>__<metric>` columns into one row per metric."""
    structs = [
        F.struct(F.lit(m).alias("metric"), *[F.col(f"{f}__{m}").alias(f) for f in fields]) for m in metrics
    ]
    return df.select(*keep, F.inline(F.array(*structs)))


def metric_moments(
    df: DataFrame, keys: Sequence[str | Column], metrics: Sequence[str] = SCORE_COLUMNS
) -> DataFrame:
    """Per group and metric: mean and sample deviation of non-NULL scores,
    and `n`, the group's rows (NULL scores included), with the 95% interval."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for m in metrics:
        aggs.append(F.avg(m).alias(f"mean__{m}"))
        aggs.append(F.stddev_samp(m).alias(f"sd__{m}"))
    grouped = df.groupBy(*_keys(keys)).agg(*aggs)
    key_names = [c for c in grouped.columns if c != "n" and "__" not in c]
    long = unpivot_metrics(grouped, key_names + ["n"], ["mean", "sd"], metrics)
    return with_interval(long)


def rounded_means(
    df: DataFrame,
    keys: Sequence[str | Column],
    more_than: int,
    metrics: Sequence[str] = SCORE_COLUMNS,
) -> DataFrame:
    """Per group and metric: mean rounded halves away from zero and row count
    `n`, keeping groups with strictly more than `more_than` rows."""
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(m).alias(f"mean__{m}") for m in metrics]
    grouped = df.groupBy(*_keys(keys)).agg(*aggs).where(F.col("n") > more_than)
    key_names = [c for c in grouped.columns if c != "n" and "__" not in c]
    long = unpivot_metrics(grouped, key_names + ["n"], ["mean"], metrics)
    return long.withColumn("mean", round_half_away(F.col("mean")))


def metric_sums(df: DataFrame, keys: Sequence[str | Column], metrics: Sequence[str] = SCORE_COLUMNS) -> DataFrame:
    """Mergeable partial sums per group: rows, and per metric the sum and the
    count of non-NULL scores. Used to pre-aggregate before fanning groups out
    to several overlapping scopes."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for m in metrics:
        aggs.append(F.sum(m).alias(f"sum__{m}"))
        aggs.append(F.count(m).alias(f"cnt__{m}"))
    return df.groupBy(*_keys(keys)).agg(*aggs)
