"""Forecasts of next year's mean scores, of institutions and of their programs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examlens.functions.text import name_key
from examlens.schema import DEFAULT_METRIC, check_metric
from examlens.sources.scratch import materialize

MIN_YEARS = 3
#: Average students that every program, institution and offering is taken to have had besides its own.
PRIOR_STUDENTS = 10
HIGHEST_SCORE = 300


def _yearly_means(facts: DataFrame, metric: str) -> DataFrame:
    """Mean of each institution and year that has scores; `x` is the year."""
    check_metric(metric)
    return (
        facts.where(F.col("institution").isNotNull() & F.col("year").isNotNull())
        .groupBy("institution", "year")
        .agg(F.avg(metric).alias("mean"))
        .where(F.col("mean").isNotNull())
        .withColumn("x", F.col("year").cast("double"))
    )


def forecast_next_year_mean(facts: DataFrame, metric: str = DEFAULT_METRIC, min_years: int = MIN_YEARS) -> DataFrame:
    """Ordinary least squares of yearly mean on year, each year weighing once,
    evaluated at the year after the last one. Needs `min_years` years."""
    fit = _yearly_means(facts, metric).groupBy("institution").agg(
        F.count(F.lit(1)).cast("int").alias("years_used"),
        F.regr_slope("mean", "x").alias("slope"),
        F.regr_intercept("mean", "x").alias("intercept"),
        (F.max("year") + 1).cast("int").alias("forecast_year"),
    )
    return fit.where(F.col("years_used") >= min_years).select(
        "institution", "years_used", "slope", "intercept", "forecast_year",
        (F.col("intercept") + F.col("slope") * F.col("forecast_year")).alias("forecast"),
    )


def forecast_backtest(facts: DataFrame, metric: str = DEFAULT_METRIC, min_years: int = MIN_YEARS) -> DataFrame:
    """What the forecast would have said of every past year, beside what came.

    For each institution and year with a mean, the trend is fitted to the means
    of earlier years only, and last year's mean stands beside it as the plainest
    forecast. Needs `min_years` earlier years, last year among them. One pass
    over the yearly means fits all trends: each is a window that ends the year
    before.
    """
    years = Window.partitionBy("institution").orderBy("year")
    earlier = years.rowsBetween(Window.unboundedPreceding, -1)
    slope, intercept = F.regr_slope("mean", "x").over(earlier), F.regr_intercept("mean", "x").over(earlier)
    tested = _yearly_means(facts, metric).select(
        "institution", F.col("year").cast("int").alias("year"), F.count("mean").over(earlier).cast("int").alias("years_used"),
        (intercept + slope * F.col("x")).alias("forecast"), F.lag("mean").over(years).alias("previous_mean"),
        F.col("mean").alias("actual"), F.lag("year").over(years).alias("_last"))
    return tested.where((F.col("years_used") >= min_years) & (F.col("_last") == F.col("year") - 1)).drop("_last")


def program_score_forecast(facts: DataFrame, metric: str = DEFAULT_METRIC, prior: int = PRIOR_STUDENTS) -> DataFrame:
    """The mean score to expect of each program at each institution next year,
    and for the latest year, as a test, what earlier years would have said.

    Expected is the nation's mean of the last known year, plus what the program
    (in any spelling of case) usually adds nationwide, plus what the institution
    adds to its programs, plus what is left to this offering. Each of the three
    is a mean over students with `prior` average ones added, so offerings with
    few students lean on their program and institution. Students are aggregated
    once, to sums per offering and year.
    """
    check_metric(metric)
    known = facts.where(" AND ".join(f"{c} IS NOT NULL" for c in ("institution", "program", "year", metric)))
    cells = materialize(
        known.groupBy("institution", "program", F.col("year").cast("int").alias("year"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(metric).alias("total")), "offering_sums")
    nation = cells.groupBy("year").agg((F.sum("total") / F.sum("n")).alias("national"))
    latest = cells.select(F.max("year")).scalar()
    past = (
        cells.join(F.broadcast(nation), "year")  # one row a year
        .withColumn("target_year", F.explode(F.array(latest, latest + 1))).where("year < target_year")
        .withColumns({"_program": name_key("program"), "_rest": F.col("total") - F.col("n") * F.col("national")})
    )
    expected = F.lit(0.0)
    for name, keys in {"_by_program": ["_program"], "_by_institution": ["institution"], "_own": ["institution", "program"]}.items():
        alike = Window.partitionBy("target_year", *keys)
        past = past.withColumn(name, F.sum("_rest").over(alike) / (F.sum("n").over(alike) + prior))
        past = past.withColumn("_rest", F.col("_rest") - F.col("n") * F.col(name))
        expected += F.first(name)
    told = past.groupBy("institution", "program", "target_year").agg(
        F.sum("n").alias("history"), expected.alias("_added"), F.max_by(F.col("total") / F.col("n"), "year").alias("previous_mean"))
    level = past.groupBy("target_year").agg(F.max_by("national", "year").alias("_level"))
    came = cells.select("institution", "program", F.col("year").alias("target_year"), (F.col("total") / F.col("n")).alias("actual"), "n")
    return (
        told.join(F.broadcast(level), "target_year").join(came, ["institution", "program", "target_year"], "left")
        .select("institution", "program", "target_year", "history",
                F.greatest(F.lit(0.0), F.least(F.lit(float(HIGHEST_SCORE)), F.col("_level") + F.col("_added"))).alias("forecast"),
                "previous_mean", "actual", F.coalesce("n", F.lit(0)).alias("n"))
    )
