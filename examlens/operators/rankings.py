"""League tables of institutions and of program offerings.

Rankings number groups 1..N by rounded mean (descending, NULL last) and then
by name in code-point order, so positions are unique and deterministic.
Windows always run over aggregated groups (one row per institution or
offering), never over student rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examlens.operators.trends import region_yearly_stats
from examlens.functions.patterns import contains_pattern, regex_flag
from examlens.functions.stats import round_half_away
from examlens.functions.text import name_key
from examlens.operators.aggregates import metric_sums, rounded_means, unpivot_metrics
from examlens.operators.dimensions import latest_year
from examlens.schema import DEFAULT_METRIC, SCORE_COLUMNS, check_metric

INSTITUTION_MIN_EXCLUSIVE = 30
OFFERING_MIN_EXCLUSIVE = 20
TOP_INSTITUTIONS = 12
TOP_OFFERINGS = 25


def _label() -> Column:
    return F.concat(F.lit("#"), F.col("position").cast("string"), F.lit(" - "), F.col("institution"))


def institution_order() -> list[Column]:
    return [F.desc_nulls_last("mean"), F.asc_nulls_last("institution")]


def offering_order() -> list[Column]:
    return [F.desc_nulls_last("mean"), F.asc_nulls_last("institution"), F.asc_nulls_last("program")]


def rank_institutions_all_years(
    facts: DataFrame, more_than: int = INSTITUTION_MIN_EXCLUSIVE, metrics: Sequence[str] = SCORE_COLUMNS
) -> DataFrame:
    """Full institution league tables for every non-NULL year and each of `metrics`."""
    means = rounded_means(facts.where(F.col("year").isNotNull()), ["year", "institution"], more_than, metrics)
    w = Window.partitionBy("year", "metric").orderBy(*institution_order())
    return means.select(
        F.col("year").cast("int").alias("year"),
        "metric",
        F.row_number().over(w).cast("int").alias("position"),
        "institution",
        "mean",
        F.col("n").cast("bigint").alias("n"),
    )


def rank_institutions(
    facts: DataFrame,
    metric: str = DEFAULT_METRIC,
    year: int | None = None,
    highlight: str | None = None,
    more_than: int = INSTITUTION_MIN_EXCLUSIVE,
    k: int = TOP_INSTITUTIONS,
) -> DataFrame:
    """League table of one year: the top `k` plus every highlighted
    institution at its true position.

    `year=None` takes the latest year (a scalar subquery, so the year filter
    still prunes partitions). `highlight` is a case-insensitive Java regular
    expression matched anywhere in the name.
    """
    check_metric(metric)
    y = F.lit(year) if year is not None else latest_year(facts)
    groups = (
        facts.where(F.col("year") == y)
        .groupBy("year", "institution")
        .agg(F.avg(metric).alias("mean"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > more_than)
        .withColumn("mean", round_half_away(F.col("mean")))
    )
    w = Window.partitionBy("year").orderBy(*institution_order())
    ranked = groups.withColumn("position", F.row_number().over(w).cast("int")).withColumn(
        "highlighted", regex_flag(F.col("institution"), highlight)
    )
    return ranked.where((F.col("position") <= k) | F.col("highlighted")).select(
        F.col("year").cast("int").alias("year"),
        "position",
        "institution",
        "mean",
        F.col("n").cast("bigint").alias("n"),
        _label().alias("label"),
        "highlighted",
    )


def rank_programs(
    facts: DataFrame,
    scopes: DataFrame,
    metric: str = DEFAULT_METRIC,
    search: str = "",
    year: int | None = None,
    scope: str | None = None,
    highlight: str | None = None,
    more_than: int = OFFERING_MIN_EXCLUSIVE,
    k: int = TOP_OFFERINGS,
) -> DataFrame:
    """Top `k` program offerings of one year whose upper-cased name matches
    `%search%`, nationally (`scope=None`) or within a ranking scope."""
    check_metric(metric)
    y = F.lit(year) if year is not None else latest_year(facts)
    rows = facts.where((F.col("year") == y) & contains_pattern(F.col("program"), F.lit(search)))
    if scope is not None:
        depts = scopes.where(F.col("scope") == F.lit(scope)).select("department")
        rows = rows.join(depts, "department", "left_semi")
    groups = (
        rows.groupBy("year", "program", "institution")
        .agg(F.avg(metric).alias("mean"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > more_than)
        .withColumn("mean", round_half_away(F.col("mean")))
    )
    top = groups.orderBy(*offering_order()).limit(k)
    w = Window.partitionBy("year").orderBy(*offering_order())
    return top.select(
        F.col("year").cast("int").alias("year"),
        F.row_number().over(w).cast("int").alias("position"),
        "program",
        "institution",
        "mean",
        F.col("n").cast("bigint").alias("n"),
    ).select(
        "year", "position", "program", "institution", "mean", "n",
        _label().alias("label"), regex_flag(F.col("institution"), highlight).alias("highlighted"),
    )


def offering_sums_by_department(facts: DataFrame, metrics: list[str]) -> DataFrame:
    """Mergeable sums per (year, department, program, institution), the
    pre-aggregate that scope rankings fan out from."""
    return metric_sums(
        facts.where(F.col("year").isNotNull() & F.col("program").isNotNull()),
        ["year", "department", "program", "institution"],
        metrics,
    )


def rank_programs_all_scopes(
    facts: DataFrame,
    scopes: DataFrame | None,
    metric: str = DEFAULT_METRIC,
    more_than: int = OFFERING_MIN_EXCLUSIVE,
    k: int | None = TOP_OFFERINGS,
) -> DataFrame:
    """Top `k` offerings of every year, nationally (scope NULL) and in every
    ranking scope (`scopes=None`: national only; `k=None`: every position).

    Rows are first reduced to sums per (year, department, program,
    institution); only those sums are fanned out to the scopes a department
    belongs to, then merged per scope.
    """
    check_metric(metric)
    sums = offering_sums_by_department(facts, [metric])
    national = sums.withColumn("scope", F.lit(None).cast("string"))
    if scopes is None:
        both = national
    else:
        both = national.unionByName(sums.join(scopes.select("scope", "department"), "department", "inner"))
    groups = (
        both.groupBy("year", "scope", "program", "institution")
        .agg(
            F.sum("rows").alias("n"),
            (F.sum(f"sum__{metric}") / F.sum(f"cnt__{metric}")).alias("mean"),
        )
        .where(F.col("n") > more_than)
        .withColumn("mean", round_half_away(F.col("mean")))
    )
    w = Window.partitionBy("year", "scope").orderBy(*offering_order())
    ranked = groups.withColumn("position", F.row_number().over(w).cast("int"))
    return (
        (ranked if k is None else ranked.where(F.col("position") <= k))
        .select(
            F.col("year").cast("int").alias("year"), "scope", "position", "program", "institution", "mean",
            F.col("n").cast("bigint").alias("n"),
        )
    )


def institution_rank_history(facts: DataFrame, metric: str = DEFAULT_METRIC) -> DataFrame:
    """Each ranked institution's position per year and its change from the
    previous year (NULL when not ranked in year - 1)."""
    check_metric(metric)
    ranks = rank_institutions_all_years(facts, metrics=[metric])
    ranked = ranks.groupBy("year").agg(F.count(F.lit(1)).cast("int").alias("ranked"))
    named = ranks.where(F.col("institution").isNotNull()).select("institution", "year", "position")
    prev = named.select(
        "institution", (F.col("year") + 1).alias("year"), F.col("position").alias("previous_position")
    )
    return (
        named.join(ranked, "year")
        .join(prev, ["institution", "year"], "left")
        .select(
            "institution",
            F.col("year").cast("int").alias("year"),
            "position",
            "ranked",
            F.col("previous_position").cast("int").alias("previous_position"),
            (F.col("previous_position") - F.col("position")).cast("int").alias("change"),
        )
    )


def program_rank_history(facts: DataFrame, metric: str = DEFAULT_METRIC) -> DataFrame:
    """Each ranked program offering's national league position per year and its
    change from the previous year (NULL when not ranked in year - 1).

    Offerings are (program, institution) groups with more than 20 rows in a
    year, ranked over all positions as the program league table ranks them;
    `ranked` is the number of ranked offerings that year. Offerings with a
    NULL institution are ranked but get no history row.
    """
    ranks = rank_programs_all_scopes(facts, None, metric, k=None)
    ranked = ranks.groupBy("year").agg(F.count(F.lit(1)).cast("int").alias("ranked"))
    named = ranks.where(F.col("institution").isNotNull()).select("program", "institution", "year", "position")
    prev = named.select(
        "program", "institution", (F.col("year") + 1).alias("year"), F.col("position").alias("previous_position")
    )
    return (
        named.join(ranked, "year")
        .join(prev, ["program", "institution", "year"], "left")
        .select(
            "program",
            "institution",
            F.col("year").cast("int").alias("year"),
            "position",
            "ranked",
            F.col("previous_position").cast("int").alias("previous_position"),
            (F.col("previous_position") - F.col("position")).cast("int").alias("change"),
        )
    )


def region_league_table(facts: DataFrame, regions: DataFrame) -> DataFrame:
    """Regions ranked per year and metric by mean score, with their intervals.

    Means compare after rounding to 6 decimals, missing ones come last, and
    equal ones go by region name; every region has a position of its own.
    """
    stats = region_yearly_stats(facts, regions).where(F.col("year").isNotNull())
    order = Window.partitionBy("year", "metric").orderBy(F.desc_nulls_last(F.round("mean", 6)), "region")
    return stats.withColumn("position", F.row_number().over(order)).select(
        "year", "metric", "position", "region", "mean", "n", "ci_low", "ci_high"
    )


def program_adjusted_league_table(
    facts: DataFrame, more_than: int = INSTITUTION_MIN_EXCLUSIVE, metrics: Sequence[str] = SCORE_COLUMNS
) -> DataFrame:
    """Institutions ranked by how their students score against students of the
    same programs elsewhere, per year and metric.

    A student is expected to score what students of the program (compared
    trimmed and upper-cased) scored at all other institutions that year. The
    programs' sums less the institution's own give that mean, so student rows
    are aggregated once and never meet. Students of programs that nobody else
    offers are left out; an institution needs more than `more_than` others.
    """
    known = facts.where("institution IS NOT NULL AND program IS NOT NULL AND year IS NOT NULL")
    own = metric_sums(known, ["year", name_key("program").alias("program_key"), "institution"], metrics)
    cells = unpivot_metrics(own, ["year", "program_key", "institution"], ["sum", "cnt"], metrics)
    offered = Window.partitionBy("year", "program_key", "metric")
    others = cells.withColumns({
        "_sum": F.sum("sum").over(offered) - F.col("sum"), "_cnt": F.sum("cnt").over(offered) - F.col("cnt"),
    }).where("cnt > 0 AND _cnt > 0")
    means = others.groupBy("year", "metric", "institution").agg(
        F.sum("cnt").cast("bigint").alias("n"), (F.sum("sum") / F.sum("cnt")).alias("mean"),
        (F.sum(F.col("cnt") * F.col("_sum") / F.col("_cnt")) / F.sum("cnt")).alias("expected"),
    ).where(F.col("n") > more_than).withColumn("gap", F.col("mean") - F.col("expected"))
    order = Window.partitionBy("year", "metric").orderBy(F.round("gap", 6).desc(), F.asc("institution"))
    return means.select(
        F.col("year").cast("int").alias("year"), "metric", F.row_number().over(order).cast("int").alias("position"),
        "institution", "n", "mean", "expected", "gap",
    )
