"""The yearly report of each institution beside its region, the nation and its rank."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examlens.functions.stats import round_half_away
from examlens.operators.programs import program_means
from examlens.operators.rankings import INSTITUTION_MIN_EXCLUSIVE, institution_order
from examlens.operators.trends import cohort_base, profiles_from_base, stats_from_base
from examlens.sources.scratch import materialize


def institution_reports(facts: DataFrame, regions: DataFrame) -> DataFrame:
    """One row per institution, metric and year with rows of the institution.

    `position` is the place in the year's league table, NULL for institutions
    too small to be ranked; `top_program` is the institution's best program of
    all years. The facts are read twice: once for the statistics of all
    cohorts, from which homes, regions and positions follow, once for programs.
    """
    base = materialize(cohort_base(facts.where("year IS NOT NULL")), "report_base")
    stats = materialize(stats_from_base(base, regions), "report_stats")
    own = stats.where("kind = 'institution'").withColumnRenamed("cohort", "institution")
    league = Window.partitionBy("year", "metric").orderBy(*institution_order())
    ranked = (
        own.where(F.col("n") > INSTITUTION_MIN_EXCLUSIVE).withColumn("mean", round_half_away(F.col("mean")))
        .select("institution", "metric", "year", F.row_number().over(league).cast("int").alias("position"))
    )
    # Homes count the rows of all years, those without one included.
    homes = profiles_from_base(facts.groupBy("institution", "department").agg(F.count(F.lit(1)).alias("n")), regions)
    regional = stats.where("kind = 'region'").select(F.col("cohort").alias("region"), "metric", "year", F.col("mean").alias("region_mean"))
    national = stats.where("kind = 'national'").select("metric", "year", F.col("mean").alias("national_mean"))
    best = program_means(facts).where("position = 1").select("institution", "metric", F.col("program").alias("top_program"))
    return (
        own.where("institution IS NOT NULL")
        .join(homes.select("institution", "region"), "institution", "left")
        .join(regional, ["region", "metric", "year"], "left")
        .join(national, ["metric", "year"], "left")
        .join(ranked, ["institution", "metric", "year"], "left")
        .join(best, ["institution", "metric"], "left")
        .select("institution", "metric", "year", "region", "n", "mean", "ci_low", "ci_high",
                "region_mean", "national_mean", "position", "top_program")
    )
