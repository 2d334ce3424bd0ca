"""Answering logged dashboard requests in bulk.

Each dashboard view is answered for every valid request in one job. The
work is organised around distinct parameter combinations, not requests:
rankings and program statistics are computed once for all years and metrics
from a single scan, then joined to the (deduplicated) combinations, and the
answers are joined back to the requests. Many requests asking the same thing
cost one answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examlens.functions.patterns import is_valid_regex, regex_flag
from examlens.functions.stats import round_half_away
from examlens.functions.text import short_label, title_case
from examlens.operators.dimensions import latest_year
from examlens.operators.matching import comparison_long, compare_programs_for_selections
from examlens.operators.programs import program_means
from examlens.operators.rankings import (
    OFFERING_MIN_EXCLUSIVE,
    TOP_INSTITUTIONS,
    TOP_OFFERINGS,
    offering_order,
    offering_sums_by_department,
    rank_institutions_all_years,
)
from examlens.operators.search import search_names
from examlens.operators.trends import cohort_base, cohort_trends, kpis_by_selection, profiles_from_base, stats_from_base
from examlens.schema import SCORE_COLUMNS
from examlens.session import checkpoint_root
from examlens.sources import scratch

VIEWS = ["trend", "programs", "institution_ranking", "program_ranking"]


class AnswerTables:
    """The aggregates every request view is answered from.

    Each is derived lazily from the fact table. In one batch job they are
    just parts of one plan. With `materialize=True` each table is
    written to the shared checkpoint folder the first time it is used
    (and the latest year becomes a constant), so a long-running consumer such
    as the request stream reads the facts once per table, not once per
    micro-batch. All of them are small: one row per institution, program,
    offering or cohort group, never per student.
    """

    def __init__(self, facts: DataFrame, regions: DataFrame | None, scopes: DataFrame, materialize: bool = False):
        self.facts = facts
        self.regions = regions
        self.scopes = scopes
        self.materialize = materialize
        self._tables: dict[str, DataFrame] = {}
        self._latest: Column | None = None

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._tables:
            df = build()
            self._tables[name] = scratch.materialize(df, name) if self.materialize else df
        return self._tables[name]

    @property
    def base(self) -> DataFrame:
        """What trends need of the facts: one row per institution, department and
        year. Written once, as profiles, statistics and checks all read it; where
        no trends are asked for, the facts do."""
        if self.regions is None:
            return self.facts
        if "base" not in self._tables:
            self._tables["base"] = scratch.materialize(cohort_base(self.facts), "cohort_base")
        return self._tables["base"]

    @property
    def institutions(self) -> DataFrame:
        return self._get(
            "institutions",
            lambda: self.base.select(F.col("institution").alias("_inst")).where(F.col("_inst").isNotNull()).distinct(),
        )

    @property
    def years(self) -> DataFrame:
        return self._get(
            "years", lambda: self.base.select(F.col("year").alias("_year")).where(F.col("_year").isNotNull()).distinct()
        )

    @property
    def latest(self) -> Column:
        if self._latest is None:
            if self.materialize:
                self._latest = F.lit(self.years.agg(F.max("_year")).collect()[0][0]).cast("int")
            else:
                self._latest = latest_year(self.facts)
        return self._latest

    @property
    def ranks(self) -> DataFrame:
        return self._get("ranks", lambda: rank_institutions_all_years(self.facts))

    @property
    def program_means(self) -> DataFrame:
        return self._get("program_means", lambda: program_means(self.facts))

    @property
    def offering_sums(self) -> DataFrame:
        return self._get("offering_sums", lambda: offering_sums_by_department(self.facts, SCORE_COLUMNS))

    @property
    def profiles(self) -> DataFrame:
        return self._get("profiles", lambda: profiles_from_base(self.base, self.regions))

    @property
    def cohort_stats(self) -> DataFrame:
        return self._get("cohort_stats", lambda: stats_from_base(self.base, self.regions))


def _tables(facts: DataFrame, scopes: DataFrame, regions: DataFrame | None, tables: AnswerTables | None) -> AnswerTables:
    return tables if tables is not None else AnswerTables(facts, regions, scopes)


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id (repeated deliveries are identical copies)."""
    return requests.dropDuplicates(["request_id"])


def validate_requests(
    requests: DataFrame, facts: DataFrame, scopes: DataFrame, tables: AnswerTables | None = None
) -> DataFrame:
    """All request columns plus `status` (`ok`/`rejected`) and the first failing
    `reason`: bad_view, bad_metric, unknown_institution, unknown_peer,
    no_data_year, unknown_scope or bad_highlight."""
    t = _tables(facts, scopes, None, tables)
    reqs = distinct_requests(requests)
    insts = t.institutions
    years = t.years
    scope_names = scopes.select(F.col("scope").alias("_scope")).distinct()
    known_i = insts.withColumn("_i_ok", F.lit(True))
    known_p = insts.select(F.col("_inst").alias("_pinst")).withColumn("_p_ok", F.lit(True))
    v = (
        reqs.join(known_i, reqs["institution"] == known_i["_inst"], "left")
        .join(known_p, reqs["peer"] == known_p["_pinst"], "left")
        .join(years.withColumn("_y_ok", F.lit(True)), reqs["year"] == F.col("_year"), "left")
        .join(scope_names.withColumn("_s_ok", F.lit(True)), reqs["scope"] == F.col("_scope"), "left")
    )
    view = F.col("view")
    entity_view = view.isin("trend", "programs")
    ranking_view = view.isin("institution_ranking", "program_ranking")
    reason = (
        F.when(~view.isin(VIEWS) | view.isNull(), "bad_view")
        .when(F.col("metric").isNull() | ~F.col("metric").isin(SCORE_COLUMNS), "bad_metric")
        .when(entity_view & (F.col("institution").isNull() | F.col("_i_ok").isNull()), "unknown_institution")
        .when(entity_view & F.col("peer").isNotNull() & F.col("_p_ok").isNull(), "unknown_peer")
        .when(ranking_view & F.col("year").isNotNull() & F.col("_y_ok").isNull(), "no_data_year")
        .when((view == "program_ranking") & F.col("scope").isNotNull() & F.col("_s_ok").isNull(), "unknown_scope")
        .when(ranking_view & F.col("highlight").isNotNull() & ~is_valid_regex(F.col("highlight")), "bad_highlight")
    )
    return v.select(
        *reqs.columns,
        F.when(reason.isNull(), "ok").otherwise("rejected").alias("status"),
        reason.alias("reason"),
    )


def request_validation(
    requests: DataFrame, facts: DataFrame, scopes: DataFrame, tables: AnswerTables | None = None
) -> DataFrame:
    """Validation result per distinct request: request_id, view, status, reason."""
    return validate_requests(requests, facts, scopes, tables).select("request_id", "view", "status", "reason")


def valid_requests(
    requests: DataFrame, facts: DataFrame, scopes: DataFrame, view: str, tables: AnswerTables | None = None
) -> DataFrame:
    """Valid requests of one view, materialised in the shared checkpoint
    folder: the answer plans read them from several branches, and without
    this each branch would repeat the validation joins and their scans.
    Stored requests that `validate_requests` has checked are only selected."""
    wanted = (F.col("status") == "ok") & (F.col("view") == view)
    if "status" in requests.columns:
        return requests.where(wanted)
    checkpoint_root(requests.sparkSession)
    return (
        validate_requests(requests, facts, scopes, tables)
        .where(wanted)
        .checkpoint()
    )


def _label() -> Column:
    return F.concat(F.lit("#"), F.col("position").cast("string"), F.lit(" - "), F.col("institution"))


def rankings_for_requests(
    requests: DataFrame, facts: DataFrame, scopes: DataFrame, tables: AnswerTables | None = None
) -> DataFrame:
    """Institution league tables for every valid institution-ranking request."""
    t = _tables(facts, scopes, None, tables)
    reqs = valid_requests(requests, facts, scopes, "institution_ranking", t).select(
        "request_id", "metric", F.coalesce(F.col("year"), t.latest).alias("year"), "highlight"
    )
    ranks = t.ranks
    combos = reqs.select("metric", "year", "highlight").distinct()
    top = combos.join(ranks.where(F.col("position") <= TOP_INSTITUTIONS), ["metric", "year"])
    below = combos.where(F.col("highlight").isNotNull()).join(
        ranks.where(F.col("position") > TOP_INSTITUTIONS), ["metric", "year"]
    ).where(regex_flag(F.col("institution"), F.col("highlight")))
    answers = (
        top.unionByName(below)
        .withColumn("highlighted", regex_flag(F.col("institution"), F.col("highlight")))
        .select(
            F.col("metric").alias("_metric"), F.col("year").alias("_year"), F.col("highlight").alias("_highlight"),
            "position", "institution", "mean", "n", "highlighted",
        )
    )
    joined = reqs.join(
        answers,
        (F.col("metric") == F.col("_metric")) & (F.col("year") == F.col("_year"))
        & F.col("highlight").eqNullSafe(F.col("_highlight")),
    )
    return joined.select(
        "request_id", F.col("year").cast("int").alias("year"), "position", "institution", "mean",
        F.col("n").cast("bigint").alias("n"), _label().alias("label"), "highlighted",
    )


def _metric_pick(prefix: str) -> Column:
    return F.coalesce(*[F.when(F.col("metric") == m, F.col(f"{prefix}__{m}")) for m in SCORE_COLUMNS])


def program_rankings_for_requests(
    requests: DataFrame, facts: DataFrame, scopes: DataFrame, tables: AnswerTables | None = None
) -> DataFrame:
    """Top offerings for every valid program-ranking request.

    Offerings are reduced once to sums per (year, department, program,
    institution) for all metrics; each distinct (metric, search, year,
    scope) combination filters and merges those sums.
    """
    t = _tables(facts, scopes, None, tables)
    reqs = valid_requests(requests, facts, scopes, "program_ranking", t).select(
        "request_id",
        "metric",
        F.coalesce(F.col("search"), F.lit("")).alias("search"),
        F.coalesce(F.col("year"), t.latest).alias("year"),
        "scope",
        "highlight",
    )
    combos = reqs.select("metric", "search", "year", "scope").distinct()
    sums = t.offering_sums
    # A search finds its program names once, whatever the years, scopes and
    # metrics it is asked with; only offerings of these names join.
    hits = search_names(combos.select("search"), sums.select("program"), "search", "program")
    national = combos.where(F.col("scope").isNull()).join(hits, "search").join(sums, ["year", "program"])
    scoped = (
        combos.where(F.col("scope").isNotNull())
        .join(scopes.select("scope", "department"), "scope")
        .join(hits, "search")
        .join(sums, ["year", "department", "program"])
    )
    cells = national.unionByName(scoped)
    keys = ["metric", "search", "year", "scope"]
    groups = (
        cells.groupBy(*keys, "program", "institution")
        .agg(F.sum("rows").alias("n"), (F.sum(_metric_pick("sum")) / F.sum(_metric_pick("cnt"))).alias("mean"))
        .where(F.col("n") > OFFERING_MIN_EXCLUSIVE)
        .withColumn("mean", round_half_away(F.col("mean")))
    )
    w = Window.partitionBy(*keys).orderBy(*offering_order())
    top = (
        groups.withColumn("position", F.row_number().over(w).cast("int"))
        .where(F.col("position") <= TOP_OFFERINGS)
        .select(
            *[F.col(k).alias(f"_{k}") for k in keys], "position", "program", "institution", "mean", "n",
        )
    )
    joined = reqs.join(
        top,
        (F.col("metric") == F.col("_metric")) & (F.col("search") == F.col("_search"))
        & (F.col("year") == F.col("_year")) & F.col("scope").eqNullSafe(F.col("_scope")),
    )
    return joined.select(
        "request_id", F.col("year").cast("int").alias("year"), "position", "program", "institution", "mean",
        F.col("n").cast("bigint").alias("n"), _label().alias("label"),
        regex_flag(F.col("institution"), F.col("highlight")).alias("highlighted"),
    )


def top_programs_for_requests(
    requests: DataFrame, facts: DataFrame, scopes: DataFrame, tables: AnswerTables | None = None
) -> DataFrame:
    """An institution's top ten programs for every valid request without a peer."""
    t = _tables(facts, scopes, None, tables)
    reqs = valid_requests(requests, facts, scopes, "programs", t).where(F.col("peer").isNull()).select(
        "request_id", "metric", "institution"
    )
    top = t.program_means.where(F.col("position") <= 10)
    return reqs.join(top, ["institution", "metric"]).select(
        "request_id", "institution", "position", "program", title_case("program").alias("title"), "mean", "n"
    )


def _peer_selections(requests: DataFrame, facts: DataFrame, scopes: DataFrame, tables: AnswerTables | None) -> DataFrame:
    return valid_requests(requests, facts, scopes, "programs", tables).where(F.col("peer").isNotNull()).select(
        F.col("request_id").alias("selection_id"), "metric", "institution", "peer"
    )


def _compare(requests: DataFrame, facts: DataFrame, scopes: DataFrame, tables: AnswerTables | None) -> DataFrame:
    t = _tables(facts, scopes, None, tables)
    sel = _peer_selections(requests, facts, scopes, t)
    return compare_programs_for_selections(facts, sel, means=t.program_means)


def compare_programs_for_requests(
    requests: DataFrame, facts: DataFrame, scopes: DataFrame, tables: AnswerTables | None = None
) -> DataFrame:
    """The fuzzy program comparison for every valid request with a peer."""
    res = _compare(requests, facts, scopes, tables)
    return res.select(
        F.col("selection_id").alias("request_id"), "position", "program", "matched_program", "distance",
        "mean_a", "mean_b",
    )


def comparison_long_for_requests(
    requests: DataFrame, facts: DataFrame, scopes: DataFrame, tables: AnswerTables | None = None
) -> DataFrame:
    """The long-form comparison for every valid request with a peer."""
    res = _compare(requests, facts, scopes, tables).withColumn("_la", short_label("institution")).withColumn(
        "_lb", short_label("peer")
    )
    return comparison_long(res.withColumnRenamed("selection_id", "request_id"), "_la", "_lb", ["request_id"])


def _trend_selections(requests: DataFrame, facts: DataFrame, scopes: DataFrame, tables: AnswerTables) -> DataFrame:
    return valid_requests(requests, facts, scopes, "trend", tables).select(
        F.col("request_id").alias("selection_id"), "metric", "institution", "peer"
    )


def _trends(requests, facts, regions, scopes, tables):
    t = _tables(facts, scopes, regions, tables)
    sel = _trend_selections(requests, facts, scopes, t)
    return sel, cohort_trends(facts, regions, sel, profiles=t.profiles, stats=t.cohort_stats)


def trends_for_requests(
    requests: DataFrame, facts: DataFrame, regions: DataFrame, scopes: DataFrame, tables: AnswerTables | None = None
) -> DataFrame:
    """The cohort trend of every valid trend request."""
    _sel, trends = _trends(requests, facts, regions, scopes, tables)
    return trends.withColumnRenamed("selection_id", "request_id")


def kpis_for_requests(
    requests: DataFrame, facts: DataFrame, regions: DataFrame, scopes: DataFrame, tables: AnswerTables | None = None
) -> DataFrame:
    """KPIs and value envelope of every valid trend request."""
    sel, trends = _trends(requests, facts, regions, scopes, tables)
    return kpis_by_selection(sel, trends).withColumnRenamed("selection_id", "request_id")
