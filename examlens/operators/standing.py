"""Where institutions and students stand: position ranges and percentiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examlens.functions.stats import Z_95, round_half_away
from examlens.functions.text import name_key
from examlens.operators.aggregates import metric_moments
from examlens.operators.rankings import INSTITUTION_MIN_EXCLUSIVE
from examlens.schema import DEFAULT_METRIC, SCORE_COLUMNS
from examlens.sources.scratch import materialize
from examlens.sources.tables import spread


def _clearly_ahead(mean: Column, se: Column, other_mean: Column, other_se: Column) -> Column:
    """Whether a mean exceeds another by more than the 95% margin of their difference."""
    margin = F.lit(Z_95) * F.sqrt(se * se + other_se * other_se)
    return F.round(mean - other_mean, 6) > F.round(margin, 6)


def league_position_ranges(facts: DataFrame, more_than: int = INSTITUTION_MIN_EXCLUSIVE) -> DataFrame:
    """The best and worst league position that each ranked institution could hold.

    An institution can be behind those clearly ahead of it at best, and ahead
    of those it clearly beats at worst. `position` is the one published, which
    follows rounded means. Students are reduced to one row per institution, year
    and metric first; each of these rows is then compared with its year's others,
    so the work grows with the square of the number of institutions.
    """
    stats = metric_moments(facts.where("year IS NOT NULL"), ["year", "institution"]).where(F.col("n") > more_than)
    published = Window.partitionBy("year", "metric").orderBy(
        F.desc_nulls_last(round_half_away(F.col("mean"))), F.asc_nulls_last("institution"))
    ranked = materialize(stats.select(
        F.col("year").cast("int").alias("year"), "metric", F.row_number().over(published).cast("int").alias("position"),
        "institution", F.col("n").cast("bigint").alias("n"), "mean", "se"), "ranked_institutions")
    own = [F.col(c) for c in ("mean", "se")]
    rival = [F.col(c) for c in ("_mean", "_se")]
    rivals = ranked.select("year", "metric", F.col("mean").alias("_mean"), F.col("se").alias("_se"))
    return (
        spread(ranked).join(rivals, ["year", "metric"]).groupBy(*ranked.columns)
        .agg((1 + F.count_if(_clearly_ahead(*rival, *own))).cast("int").alias("best_position"),
             (F.count(F.lit(1)) - F.count_if(_clearly_ahead(*own, *rival))).cast("int").alias("worst_position"))
    )


def _shares_below(scores: DataFrame, groups: list[str]) -> DataFrame:
    """For each group and distinct `score`, the percentage `pct` of the group's
    scores below it. Equal scores are counted together before they are ordered."""
    counts = scores.where("score IS NOT NULL").groupBy(*groups, "score").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy(*groups)
    below = F.sum("n").over(group.orderBy("score").rowsBetween(Window.unboundedPreceding, -1))
    return counts.select(*groups, "score", (100 * F.coalesce(below, F.lit(0)) / F.sum("n").over(group)).alias("pct"))


def student_percentiles(facts: DataFrame) -> DataFrame:
    """Every student's national percentile in each score, and in the global score
    among students of the same program (compared trimmed and upper-cased).

    A percentile is the percentage of the year's scores below the student's own.
    Students are never sorted: scores lie on a scale of some hundred points, so a
    small table of the shares below each point is looked up for every row.
    """
    known = facts.where("year IS NOT NULL")
    entries = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("score")) for m in SCORE_COLUMNS])
    # Written tables have measured sizes, by which the planner decides on broadcasts.
    nation = materialize(_shares_below(known.select("year", F.inline(entries)), ["metric", "year"]), "score_shares")
    by_program = known.select("year", name_key("program").alias("_program"), F.col(DEFAULT_METRIC).alias("score"))
    program = materialize(_shares_below(by_program.where("_program IS NOT NULL"), ["year", "_program"]), "program_score_shares")

    rows = known.select("student_id", "institution", "program", "year", *SCORE_COLUMNS, name_key("program").alias("_program"))
    percentiles = []
    for metric in SCORE_COLUMNS:
        name = metric.replace("score_", "pct_")
        shares = nation.where(F.col("metric") == metric).select("year", F.col("score").alias(metric), F.col("pct").alias(name))
        rows = rows.join(shares, ["year", metric], "left")
        percentiles.append(name)
    shares = program.select("year", "_program", F.col("score").alias(DEFAULT_METRIC), F.col("pct").alias("program_pct_global"))
    return rows.join(shares, ["year", "_program", DEFAULT_METRIC], "left").select(
        "student_id", "institution", "program", F.col("year").cast("int").alias("year"), DEFAULT_METRIC,
        *percentiles, "program_pct_global")
