"""Yearly cohort statistics, trends, KPIs and value envelopes.

The statistics of every cohort kind (institution, region, nation) come from
one scan of the fact table: each row is tagged with the cohorts it belongs
to, and one grouped aggregation with partial (map-side) aggregation
computes all six metrics at once. A trend for one selection, or for a whole
batch of logged requests, is then a join of the (small) selections with those
(small) statistics; no student row is touched per selection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from examlens.functions.stats import all_or_null, round_half_even, with_interval
from examlens.operators.aggregates import metric_moments, unpivot_metrics
from examlens.functions.text import name_key, short_label
from examlens.schema import SCORE_COLUMNS, check_metric
from examlens.session import checkpoint_root

STAT_COLUMNS = ["mean", "sd", "n", "se", "ci_low", "ci_high"]

NATIONAL_LABEL = "Nacional"
REGION_LABEL_PREFIX = "Región "

SELECTION_SCHEMA = T.StructType(
    [
        T.StructField("selection_id", T.LongType(), False),
        T.StructField("metric", T.StringType(), True),
        T.StructField("institution", T.StringType(), True),
        T.StructField("peer", T.StringType(), True),
    ]
)


def _stats_out(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.select(
        *keys,
        "metric",
        F.col("year").cast("int").alias("year"),
        "mean",
        "sd",
        F.col("n").cast("bigint").alias("n"),
        "se",
        "ci_low",
        "ci_high",
    )


def institution_yearly_stats(facts: DataFrame) -> DataFrame:
    """Mean, deviation, rows and 95% interval per institution, metric and year
    (NULL institution and NULL year are groups)."""
    return _stats_out(metric_moments(facts, ["institution", "year"]), ["institution"])


def national_yearly_stats(facts: DataFrame) -> DataFrame:
    """Mean, deviation, rows and 95% interval per metric and year, all rows."""
    return _stats_out(metric_moments(facts, ["year"]), [])


def _with_raw_region(facts: DataFrame, regions: DataFrame) -> DataFrame:
    """Tag rows with the region whose department list holds their raw department."""
    region_of = regions.select(F.col("department").alias("_raw_department"), F.col("region").alias("_region"))
    return facts.join(region_of, facts["department"] == region_of["_raw_department"], "left")


def region_yearly_stats(facts: DataFrame, regions: DataFrame) -> DataFrame:
    """Mean, deviation, rows and 95% interval per region, metric and year.

    A row belongs to a region when its raw department value is exactly one of
    the region's departments (no trimming or case folding). The region table
    is a fixed dimension; the planner broadcasts it by its measured size.
    """
    tagged = _with_raw_region(facts, regions).where(F.col("_region").isNotNull())
    stats = metric_moments(tagged, [F.col("_region").alias("region"), "year"])
    return _stats_out(stats, ["region"])


def cohort_base(facts: DataFrame, metrics: Sequence[str] = SCORE_COLUMNS) -> DataFrame:
    """Mergeable moments per (institution, raw department, year): rows, and per
    metric the non-NULL count, the exact sum and the sum of squared deviations
    (M2). One scan with partial aggregation; the result has one row per
    institution, department spelling and year, and feeds both the institution
    profiles and every cohort's statistics."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for m in metrics:
        aggs += [
            F.count(m).alias(f"cnt__{m}"),
            F.sum(m).alias(f"sum__{m}"),
            (F.var_pop(m) * F.count(m)).alias(f"m2__{m}"),
        ]
    return facts.groupBy("institution", "department", "year").agg(*aggs)


def profiles_from_base(base: DataFrame, regions: DataFrame) -> DataFrame:
    """`institution_profiles` computed from `cohort_base` instead of the facts."""
    counts = (
        base.where(F.col("institution").isNotNull())
        .groupBy("institution", "department")
        .agg(F.sum("n").alias("rows"))
    )
    order = F.when(
        F.col("department").isNotNull(), F.struct((-F.col("rows")).alias("r"), F.col("department").alias("d"))
    )
    homes = counts.groupBy("institution").agg(F.min_by("department", order).alias("department"))
    region_map = regions.select(F.col("department").alias("region_key"), "region")
    return (
        homes.withColumn("region_key", name_key("department"))
        .join(region_map, "region_key", "left")
        .select("institution", short_label("institution").alias("short_label"), "department", "region")
    )


def stats_from_base(base: DataFrame, regions: DataFrame, metrics: Sequence[str] = SCORE_COLUMNS) -> DataFrame:
    """Every cohort's statistics from `cohort_base` (of the same `metrics`).

    Moments are fanned out to the three cohort levels (institution, the
    region whose department list holds the raw department, nation) and merged
    by Chan et al.: M2 = sum(M2_i + cnt_i * (mean_i - mean)^2); means stay
    sum / count.
    """
    region_of = regions.select(F.col("department").alias("_raw_department"), F.col("region"))
    with_region = base.join(region_of, base["department"] == region_of["_raw_department"], "left").drop(
        "_raw_department"
    )
    tags = F.filter(
        F.array(
            F.struct(F.lit("institution").alias("kind"), F.col("institution").alias("cohort"), F.lit(True).alias("on")),
            F.struct(F.lit("national").alias("kind"), F.lit(None).cast("string").alias("cohort"), F.lit(True).alias("on")),
            F.struct(F.lit("region").alias("kind"), F.col("region").alias("cohort"), F.col("region").isNotNull().alias("on")),
        ),
        lambda t: t["on"],
    )
    fanned = with_region.select("*", F.explode(tags).alias("tag")).select(
        "*", F.col("tag.kind").alias("kind"), F.col("tag.cohort").alias("cohort")
    ).drop("tag")
    w = Window.partitionBy("kind", "cohort", "year")
    for m in metrics:
        fanned = fanned.withColumn(f"all_mean__{m}", F.sum(f"sum__{m}").over(w) / F.sum(f"cnt__{m}").over(w))
    merged_aggs = [F.sum("n").alias("n")]
    for m in metrics:
        mean_i = F.col(f"sum__{m}") / F.col(f"cnt__{m}")
        spread = F.when(
            F.col(f"cnt__{m}") > 0,
            F.col(f"m2__{m}") + F.col(f"cnt__{m}") * (mean_i - F.col(f"all_mean__{m}")) ** 2,
        )
        cnt = F.sum(f"cnt__{m}")
        merged_aggs += [
            (F.sum(f"sum__{m}") / cnt).alias(f"mean__{m}"),
            F.when(cnt >= 2, F.sqrt(F.greatest(F.sum(spread), F.lit(0.0)) / (cnt - 1))).alias(f"sd__{m}"),
        ]
    merged = fanned.groupBy("kind", "cohort", "year").agg(*merged_aggs)
    long = unpivot_metrics(merged, ["kind", "cohort", "year", "n"], ["mean", "sd"], metrics)
    return _stats_out(with_interval(long), ["kind", "cohort"])


def cohort_stats(facts: DataFrame, regions: DataFrame) -> DataFrame:
    """Statistics of every cohort kind from one scan and one shuffle.

    Columns: kind (`institution`, `region`, `national`), cohort (the
    institution or region name; NULL for the nation), metric, year, mean, sd,
    n, se, ci_low, ci_high.
    """
    return stats_from_base(cohort_base(facts), regions)


def selection_cohorts(selections: DataFrame, profiles: DataFrame) -> DataFrame:
    """The cohorts each selection asks for, with their legend labels.

    `selections` has selection_id, metric, institution, peer. The regional
    cohort is added only when the institution's region is known and, given a
    peer, equals the peer's region.
    """
    p_inst = profiles.select(
        F.col("institution").alias("_i"), F.col("short_label").alias("i_label"), F.col("region").alias("i_region")
    )
    p_peer = profiles.select(
        F.col("institution").alias("_p"), F.col("short_label").alias("p_label"), F.col("region").alias("p_region")
    )
    s = (
        selections.join(p_inst, selections["institution"] == p_inst["_i"], "left")
        .join(p_peer, selections["peer"] == p_peer["_p"], "left")
    )
    region_on = F.col("i_region").isNotNull() & (
        F.col("peer").isNull() | F.coalesce(F.col("p_region") == F.col("i_region"), F.lit(False))
    )
    roles = F.filter(
        F.array(
            F.struct(
                F.lit("primary").alias("role"), F.lit("institution").alias("kind"),
                F.col("institution").alias("cohort"), F.col("i_label").alias("label"), F.lit(True).alias("on"),
            ),
            F.struct(
                F.lit("national").alias("role"), F.lit("national").alias("kind"),
                F.lit(None).cast("string").alias("cohort"), F.lit(NATIONAL_LABEL).alias("label"), F.lit(True).alias("on"),
            ),
            F.struct(
                F.lit("region").alias("role"), F.lit("region").alias("kind"), F.col("i_region").alias("cohort"),
                F.concat(F.lit(REGION_LABEL_PREFIX), F.col("i_region")).alias("label"), region_on.alias("on"),
            ),
            F.struct(
                F.lit("peer").alias("role"), F.lit("institution").alias("kind"), F.col("peer").alias("cohort"),
                F.col("p_label").alias("label"), F.col("peer").isNotNull().alias("on"),
            ),
        ),
        lambda r: r["on"],
    )
    return s.select("selection_id", "metric", F.explode(roles).alias("r")).select(
        "selection_id", "metric", "r.role", "r.kind", "r.cohort", "r.label"
    )


def cohort_trends(
    facts: DataFrame,
    regions: DataFrame,
    selections: DataFrame,
    profiles: DataFrame | None = None,
    stats: DataFrame | None = None,
    metrics: Sequence[str] = SCORE_COLUMNS,
) -> DataFrame:
    """Trend rows (role, label, year, stats) for every selection at once.

    `profiles` and `stats` may be passed when already computed
    (`institution_profiles`, `cohort_stats`) to avoid reading the facts again.
    `metrics` are those that the selections ask for; no other score is read.
    """
    if profiles is None or stats is None:
        # Profiles and statistics share one reduction of the facts, which is
        # small (one row per institution, department spelling and year) and
        # is materialised once in the shared checkpoint folder.
        checkpoint_root(facts.sparkSession)
        base = cohort_base(facts, metrics).checkpoint()
        profiles = profiles if profiles is not None else profiles_from_base(base, regions)
        stats = stats if stats is not None else stats_from_base(base, regions, metrics)
    wanted = selection_cohorts(selections, profiles)
    joined = wanted.join(
        stats,
        (wanted["kind"] == stats["kind"])
        & wanted["cohort"].eqNullSafe(stats["cohort"])
        & (wanted["metric"] == stats["metric"]),
        "inner",
    )
    return joined.select(
        wanted["selection_id"], "role", "label", "year", "mean", "sd", "n", "se", "ci_low", "ci_high"
    )


def single_selection(spark: SparkSession, metric: str, institution: str, peer: str | None) -> DataFrame:
    check_metric(metric)
    return spark.createDataFrame([(0, metric, institution, peer)], SELECTION_SCHEMA)


def cohort_trend(
    facts: DataFrame, regions: DataFrame, metric: str, institution: str, peer: str | None = None
) -> DataFrame:
    """Yearly means with 95% intervals for an institution, its region, the
    nation and an optional peer. One row per cohort role and year with rows."""
    sel = single_selection(facts.sparkSession, metric, institution, peer)
    return cohort_trends(facts, regions, sel, metrics=[metric]).drop("selection_id")


def _kpi_aggs() -> list:
    width = F.col("ci_high") - F.col("ci_low")
    return [
        all_or_null(round_half_even(F.avg("mean")), F.col("mean")).alias("mean_score"),
        F.sum("n").cast("bigint").alias("students"),
        all_or_null(round_half_even(F.avg(width)), width).alias("ci_width"),
    ]


def trend_kpis(trend: DataFrame) -> DataFrame:
    """Headline figures of a trend's primary series: the unweighted average of
    yearly means (halves to even, NULL if any is NULL), the sum of rows and the
    average interval width (NULL if any is NULL). One row."""
    return trend.where(F.col("role") == "primary").agg(*_kpi_aggs())


def trend_envelope(trend: DataFrame) -> DataFrame:
    """Integer range covering every interval and at least 120..180. One row."""
    return trend.agg(
        F.least(F.lit(120), F.floor(F.min("ci_low"))).cast("bigint").alias("low"),
        F.greatest(F.lit(180), F.ceil(F.max("ci_high"))).cast("bigint").alias("high"),
    )


def kpis_by_selection(selections: DataFrame, trends: DataFrame) -> DataFrame:
    """KPIs and envelope per selection; selections without rows get NULL KPIs
    and the default 120..180 envelope."""
    kpis = trends.where(F.col("role") == "primary").groupBy("selection_id").agg(*_kpi_aggs())
    env = trends.groupBy("selection_id").agg(
        F.min("ci_low").alias("_lo"), F.max("ci_high").alias("_hi")
    )
    return (
        selections.select("selection_id")
        .join(kpis, "selection_id", "left")
        .join(env, "selection_id", "left")
        .select(
            "selection_id", "mean_score", "students", "ci_width",
            F.least(F.lit(120), F.floor("_lo")).cast("bigint").alias("low"),
            F.greatest(F.lit(180), F.ceil("_hi")).cast("bigint").alias("high"),
        )
    )


def trend_kpis_all_institutions(facts: DataFrame) -> DataFrame:
    """KPIs of every non-NULL institution and metric from its yearly groups."""
    stats = institution_yearly_stats(facts).where(F.col("institution").isNotNull())
    return stats.groupBy("institution", "metric").agg(*_kpi_aggs())


def institution_vs_national_gap(facts: DataFrame) -> DataFrame:
    """Each institution's yearly mean against the national mean of that year."""
    years = facts.where(F.col("year").isNotNull())
    inst = metric_moments(years.where(F.col("institution").isNotNull()), ["institution", "year"]).where(
        F.col("mean").isNotNull()
    )
    nat = metric_moments(years, ["year"]).select(
        "year", "metric", F.col("mean").alias("national_mean"), F.col("n").alias("n_national")
    )
    return inst.join(nat, ["year", "metric"]).select(
        "institution",
        "metric",
        F.col("year").cast("int").alias("year"),
        "mean",
        "national_mean",
        (F.col("mean") - F.col("national_mean")).alias("gap"),
        F.col("n").cast("bigint").alias("n_institution"),
        F.col("n_national").cast("bigint").alias("n_national"),
    )
