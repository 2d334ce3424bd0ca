"""Why an institution's mean score changed from one year to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examlens.functions.text import name_key
from examlens.operators.aggregates import metric_sums, unpivot_metrics
from examlens.schema import SCORE_COLUMNS


def mean_change_breakdown(facts: DataFrame) -> DataFrame:
    """Each institution's change of mean since the year before, split by program.

    `score_effect` is what a program adds because its students scored
    differently, `mix_effect` what it adds because its part of the institution
    grew or shrank. Both together, summed over the programs, are the whole
    change. Programs are compared trimmed and upper-cased; rows without one are a
    program of their own.

    Students are aggregated once to sums per program and year. Each sum then
    serves two years, its own and the next, so no join is needed.
    """
    known = facts.where("institution IS NOT NULL AND year IS NOT NULL")
    keys = ["institution", F.col("year").cast("int").alias("year"), name_key("program").alias("program_key")]
    sums = unpivot_metrics(metric_sums(known, keys), ["institution", "year", "program_key"], ["sum", "cnt"], SCORE_COLUMNS)
    nothing = (F.lit(0).cast("bigint"), F.lit(0.0))
    sides = F.array(*[
        F.struct((F.col("year") + later).alias("year"), *[c.alias(name) for c, name in zip(before + now, ("n0", "sum0", "n1", "sum1"))])
        for later, before, now in ((0, nothing, (F.col("cnt"), F.col("sum"))), (1, (F.col("cnt"), F.col("sum")), nothing))
    ])
    cells = (
        sums.where("cnt > 0").select("institution", "metric", "program_key", F.inline(sides))
        .groupBy("institution", "metric", "year", "program_key").agg(*[F.sum(c).alias(c) for c in ("n0", "sum0", "n1", "sum1")])
    )
    whole = Window.partitionBy("institution", "metric", "year")
    cells = cells.withColumns({f"all_{c}": F.sum(c).over(whole) for c in ("n0", "sum0", "n1", "sum1")})
    shares = cells.where("all_n0 > 0 AND all_n1 > 0").withColumns({
        "previous_mean": F.expr("sum0 / nullif(n0, 0)"), "mean": F.expr("sum1 / nullif(n1, 0)"),
        "share0": F.expr("n0 / all_n0"), "share1": F.expr("n1 / all_n1"),
        "usual": F.expr("(all_sum0 / all_n0 + all_sum1 / all_n1) / 2"),
    })
    own = F.expr("(coalesce(previous_mean, mean) + coalesce(mean, previous_mean)) / 2")
    return shares.select(
        "institution", "metric", "year", "program_key", F.col("n0").alias("previous_n"), F.col("n1").alias("n"),
        "previous_mean", "mean",
        F.expr("coalesce((share0 + share1) / 2 * (mean - previous_mean), 0D)").alias("score_effect"),
        ((F.col("share1") - F.col("share0")) * (own - F.col("usual"))).alias("mix_effect"),
    )
