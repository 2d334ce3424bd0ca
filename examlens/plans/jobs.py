"""Batch jobs over a folder of tables: each reads what it needs from
`base_dir` (tables stored as `<name>.parquet`) and returns a lazy DataFrame.

These are the entry points a scheduler or notebook calls; the operators they
compose live in `examlens.operators`, `examlens.sources` and
`examlens.plans.requests`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlens.operators import (
    approx,
    changes,
    curation,
    dimensions,
    forecast,
    matching,
    programs,
    quality,
    rankings,
    recodes,
    reports,
    standing,
    trends,
)
from examlens.operators.dimensions import home_departments
from examlens.plans import defaults, refresh, requests, usage
from examlens.schema import DEFAULT_METRIC
from examlens.session import scratch_path, ship_package
from examlens.sources import extracts, spreadsheets, store
from examlens.sources.published import PublishedTables
from examlens.sources.scratch import materialize
from examlens.sources.tables import Tables


def _t(spark: SparkSession, base_dir: str) -> Tables:
    return Tables(spark, base_dir)


# Dimensions and audits ------------------------------------------------------

def institution_list(spark: SparkSession, base_dir: str) -> DataFrame:
    return dimensions.institution_list(_t(spark, base_dir).exam_scores)


def exam_years(spark: SparkSession, base_dir: str) -> DataFrame:
    return dimensions.exam_years(_t(spark, base_dir).exam_scores)


def institution_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return dimensions.institution_profiles(t.exam_scores, t.department_regions)


def department_region_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return dimensions.department_region_audit(t.exam_scores, t.department_regions)


def institution_department_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return dimensions.institution_department_conflicts(_t(spark, base_dir).exam_scores)


def short_label_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    return dimensions.short_label_collisions(_t(spark, base_dir).exam_scores)


def institution_spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return dimensions.institution_spelling_variants(_t(spark, base_dir).exam_scores)


def duplicate_rows_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_rows_report(_t(spark, base_dir).exam_scores)


def student_id_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.student_id_conflicts(_t(spark, base_dir).exam_scores)


def fact_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.fact_quality_report(_t(spark, base_dir).exam_scores)


def scores_long(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.scores_long(_t(spark, base_dir).exam_scores)


# Loading ---------------------------------------------------------------------

def ingest_extract_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return extracts.ingest_extract_files(_t(spark, base_dir).extract_lines)


def validate_extract_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    return extracts.validate_extract_headers(_t(spark, base_dir).extract_lines)


def quarantine_bad_lines(spark: SparkSession, base_dir: str, report_path: str | None = None) -> DataFrame:
    """Bad-line report, written to `report_path` (a fresh scratch folder by
    default) and read back."""
    path = report_path or scratch_path(spark, "quarantine")
    store.write_report(extracts.quarantine_bad_lines(_t(spark, base_dir).extract_lines), path)
    return spark.read.parquet(path)


def score_parse_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return extracts.score_parse_report(_t(spark, base_dir).extract_lines)


def duplicate_file_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    return extracts.duplicate_file_deliveries(_t(spark, base_dir).extract_lines)


def extract_year_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    return extracts.extract_year_mismatch(_t(spark, base_dir).extract_lines)


def apply_recodes(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return recodes.apply_recodes(t.exam_scores, t.recode_rules)


def recode_audit(spark: SparkSession, base_dir: str, report_path: str | None = None) -> DataFrame:
    """Per-rule audit, written to `report_path` (scratch by default) and read back."""
    t = _t(spark, base_dir)
    path = report_path or scratch_path(spark, "recode_audit")
    store.write_report(recodes.recode_audit(t.exam_scores, t.recode_rules), path)
    return spark.read.parquet(path)


def curate_fact_table(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Write a clean copy of the facts to `table_path` (scratch by default),
    partitioned by year, and return it. The stored facts stay as they are."""
    t = _t(spark, base_dir)
    path = table_path or scratch_path(spark, "clean_facts")
    clean = curation.curate(t.exam_scores, t.recode_rules, t.department_regions)
    clean.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("year").parquet(path)
    return spark.read.schema(clean.schema).parquet(path).select(*clean.columns)


def loaded_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed extract rows with every recode rule applied (not yet stored)."""
    t = _t(spark, base_dir)
    return recodes.apply_recodes(extracts.ingest_extract_files(t.extract_lines), t.recode_rules)


def load_lines(lines: DataFrame, rules: DataFrame, table_path: str) -> None:
    """Replace the stored fact table with the recoded rows of `lines`, and write
    the reports kept beside it: skipped files, quarantined lines and the
    per-rule recode audit (each a small table, rewritten per load).

    Lines are parsed once, into a scratch table that the fact table and the
    reports read their columns of.
    """
    parsed = materialize(extracts.parse_lines(lines), "parsed_lines")
    rows = extracts.fact_rows(parsed)
    store.write_fact_table(recodes.apply_recodes(rows, rules), table_path)
    base = table_path.rstrip("/")
    store.write_report(extracts.skipped_files(lines), base + "_skipped_files")
    store.write_report(extracts.quarantined(parsed), base + "_quarantine")
    store.write_report(recodes.recode_audit(rows, rules), base + "_recode_audit")


def load_fact_table(
    spark: SparkSession, base_dir: str, table_path: str | None = None, reports: bool = True
) -> DataFrame:
    """Parse all extract files, apply the recodes and replace the stored fact
    table at `table_path` (partitioned by year); with `reports`, write the
    skipped-file, quarantine and recode-audit reports beside it. Returns the
    stored table."""
    t = _t(spark, base_dir)
    path = table_path or scratch_path(spark, "fact_table")
    if reports:
        load_lines(t.extract_lines, t.recode_rules, path)
    else:
        store.write_fact_table(loaded_rows(spark, base_dir), path)
    return store.read_fact_table(spark, path)


def load_fact_table_from_folder(
    spark: SparkSession, folder: str, rules: DataFrame, table_path: str, name_glob: str = "*"
) -> DataFrame:
    """The whole load starting from the delivery folder of raw extract files:
    read and number their lines, parse, recode, replace the stored table and
    write the skipped-file report beside it. Returns the stored table."""
    from examlens.sources.files import read_extract_lines

    load_lines(read_extract_lines(spark, folder, name_glob), rules, table_path)
    return store.read_fact_table(spark, table_path)


def upsert_extract_years(spark: SparkSession, base_dir: str, table_path: str) -> DataFrame:
    """Replace the stored table's partitions of the years present in the
    newly loaded rows (NULL year included) and return the merged table."""
    store.upsert_years(loaded_rows(spark, base_dir), table_path)
    return store.read_fact_table(spark, table_path)


def refresh_yearly_stats(spark: SparkSession, base_dir: str, table_path: str, stats_path: str) -> DataFrame:
    """Upsert new extract years into the fact table, then recompute only the
    replaced years of the stored institution-year statistics table.

    The replaced years come from the delivered files' names (no parse), so the
    recomputation reads only those year partitions of the merged table, and
    the statistics table is rewritten for exactly those years (dynamic
    partition overwrite). Re-running with the same inputs rewrites the same
    partitions with the same values.
    """
    t = _t(spark, base_dir)
    years = extracts.loaded_years(t.extract_lines)
    store.upsert_years(loaded_rows(spark, base_dir), table_path)
    changed = store.read_fact_table(spark, table_path).where(extracts.year_filter(years))
    stats = trends.institution_yearly_stats(changed)
    stats.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(stats_path)
    return spark.read.parquet(stats_path).select(
        "institution", "metric", F.col("year").cast("int").alias("year"),
        "mean", "sd", "n", "se", "ci_low", "ci_high",
    )


def year_replacement_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each institution would gain or lose if the delivered years replaced
    the stored ones. Nothing is written."""
    t = _t(spark, base_dir)
    years = extracts.year_filter(extracts.loaded_years(t.extract_lines))
    return store.compare_years(t.exam_scores.where(years), loaded_rows(spark, base_dir))


def refresh_dashboard_tables(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Merge the delivered years into the facts and publish these and all tables
    behind the dashboard together in `root` (a fresh scratch folder by default).
    Returns the number of rows of each table."""
    t = _t(spark, base_dir)
    tables = PublishedTables(spark, root or scratch_path(spark, "dashboard"))
    return refresh.refresh_dashboard_tables(
        tables, t.exam_scores, loaded_rows(spark, base_dir), t.department_regions, t.scope_departments)


def institution_report_export(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Write a spreadsheet of yearly results for each institution under `path`
    (scratch by default) and return all their rows, read back."""
    t = _t(spark, base_dir)
    path = path or scratch_path(spark, "institution_reports")
    rows = reports.institution_reports(t.exam_scores, t.department_regions)
    spreadsheets.write_reports(rows, path, "institution", "metric", "year")
    return spreadsheets.read_reports(spark, path, rows.schema)


# Trends ------------------------------------------------------------------------

def institution_yearly_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.institution_yearly_stats(_t(spark, base_dir).exam_scores)


def national_yearly_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.national_yearly_stats(_t(spark, base_dir).exam_scores)


def region_yearly_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return trends.region_yearly_stats(t.exam_scores, t.department_regions)


def region_league_table(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return rankings.region_league_table(t.exam_scores, t.department_regions)


def cohort_trend(
    spark: SparkSession,
    base_dir: str,
    metric: str = defaults.METRIC,
    institution: str = defaults.INSTITUTION,
    peer: str | None = defaults.TREND_PEER,
) -> DataFrame:
    t = _t(spark, base_dir)
    return trends.cohort_trend(t.exam_scores, t.department_regions, metric, institution, peer)


def trend_kpis(spark: SparkSession, base_dir: str, **selection) -> DataFrame:
    return trends.trend_kpis(cohort_trend(spark, base_dir, **selection))


def trend_envelope(spark: SparkSession, base_dir: str, **selection) -> DataFrame:
    return trends.trend_envelope(cohort_trend(spark, base_dir, **selection))


def trend_kpis_all_institutions(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.trend_kpis_all_institutions(_t(spark, base_dir).exam_scores)


def institution_vs_national_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.institution_vs_national_gap(_t(spark, base_dir).exam_scores)


# Programs and matching ------------------------------------------------------------

def top_programs(
    spark: SparkSession, base_dir: str, metric: str = defaults.METRIC, institution: str = defaults.INSTITUTION
) -> DataFrame:
    return programs.top_programs(_t(spark, base_dir).exam_scores, metric, institution)


def program_means(spark: SparkSession, base_dir: str) -> DataFrame:
    return programs.program_means(_t(spark, base_dir).exam_scores)


def top_programs_all_institutions(spark: SparkSession, base_dir: str) -> DataFrame:
    return programs.top_programs_all_institutions(_t(spark, base_dir).exam_scores)


def offering_means(spark: SparkSession, base_dir: str) -> DataFrame:
    return programs.offering_means(_t(spark, base_dir).exam_scores)


def program_national_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return programs.program_national_stats(_t(spark, base_dir).exam_scores)


def compare_programs(
    spark: SparkSession,
    base_dir: str,
    metric: str = defaults.METRIC,
    institution: str = defaults.INSTITUTION,
    peer: str = defaults.COMPARE_PEER,
) -> DataFrame:
    ship_package(spark)
    return matching.compare_programs(_t(spark, base_dir).exam_scores, metric, institution, peer)


def comparison_long(
    spark: SparkSession,
    base_dir: str,
    metric: str = defaults.METRIC,
    institution: str = defaults.INSTITUTION,
    peer: str = defaults.COMPARE_PEER,
) -> DataFrame:
    ship_package(spark)
    return matching.comparison_long_single(_t(spark, base_dir).exam_scores, metric, institution, peer)


def compare_programs_all_pairs_in_scope(
    spark: SparkSession, base_dir: str, scope: str = defaults.PAIR_SCOPE, metric: str = defaults.METRIC
) -> DataFrame:
    ship_package(spark)
    t = _t(spark, base_dir)
    facts = t.exam_scores
    depts = t.scope_departments.where(F.col("scope") == F.lit(scope)).select("department")
    members = home_departments(facts).join(depts, "department", "left_semi").select("institution")
    return matching.compare_programs_all_pairs(facts, members, metric)


def fuzzy_program_join(spark: SparkSession, base_dir: str) -> DataFrame:
    ship_package(spark)
    return matching.fuzzy_program_join(_t(spark, base_dir).exam_scores)


def program_name_similarity_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    ship_package(spark)
    return matching.program_name_similarity_pairs(_t(spark, base_dir).exam_scores)


def program_spelling_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    ship_package(spark)
    return matching.program_spelling_clusters(_t(spark, base_dir).exam_scores)


# Rankings ---------------------------------------------------------------------------

def rank_institutions(
    spark: SparkSession,
    base_dir: str,
    metric: str = defaults.METRIC,
    year: int | None = None,
    highlight: str | None = defaults.HIGHLIGHT,
) -> DataFrame:
    return rankings.rank_institutions(_t(spark, base_dir).exam_scores, metric, year, highlight)


def rank_programs(
    spark: SparkSession,
    base_dir: str,
    metric: str = defaults.METRIC,
    search: str = defaults.SEARCH,
    year: int | None = None,
    scope: str | None = defaults.SCOPE,
    highlight: str | None = defaults.HIGHLIGHT,
) -> DataFrame:
    t = _t(spark, base_dir)
    return rankings.rank_programs(t.exam_scores, t.scope_departments, metric, search, year, scope, highlight)


def rank_institutions_all_years(spark: SparkSession, base_dir: str) -> DataFrame:
    return rankings.rank_institutions_all_years(_t(spark, base_dir).exam_scores)


def rank_programs_all_scopes(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return rankings.rank_programs_all_scopes(t.exam_scores, t.scope_departments)


def institution_rank_history(spark: SparkSession, base_dir: str, metric: str = DEFAULT_METRIC) -> DataFrame:
    return rankings.institution_rank_history(_t(spark, base_dir).exam_scores, metric)


def program_rank_history(spark: SparkSession, base_dir: str, metric: str = DEFAULT_METRIC) -> DataFrame:
    return rankings.program_rank_history(_t(spark, base_dir).exam_scores, metric)


def program_adjusted_league_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return rankings.program_adjusted_league_table(_t(spark, base_dir).exam_scores)


def league_position_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    return standing.league_position_ranges(_t(spark, base_dir).exam_scores)


def student_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return standing.student_percentiles(_t(spark, base_dir).exam_scores)


def mean_change_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return changes.mean_change_breakdown(_t(spark, base_dir).exam_scores)


# Requests ---------------------------------------------------------------------------

def request_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return requests.request_validation(t.dashboard_requests, t.exam_scores, t.scope_departments)


def rankings_for_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return requests.rankings_for_requests(t.dashboard_requests, t.exam_scores, t.scope_departments)


def program_rankings_for_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return requests.program_rankings_for_requests(t.dashboard_requests, t.exam_scores, t.scope_departments)


def top_programs_for_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return requests.top_programs_for_requests(t.dashboard_requests, t.exam_scores, t.scope_departments)


def compare_programs_for_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    ship_package(spark)
    t = _t(spark, base_dir)
    return requests.compare_programs_for_requests(t.dashboard_requests, t.exam_scores, t.scope_departments)


def comparison_long_for_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    ship_package(spark)
    t = _t(spark, base_dir)
    return requests.comparison_long_for_requests(t.dashboard_requests, t.exam_scores, t.scope_departments)


def trends_for_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return requests.trends_for_requests(t.dashboard_requests, t.exam_scores, t.department_regions, t.scope_departments)


def kpis_for_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return requests.kpis_for_requests(t.dashboard_requests, t.exam_scores, t.department_regions, t.scope_departments)


def session_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return usage.session_usage(
        t.dashboard_sessions, t.session_requests, t.dashboard_requests, t.exam_scores, t.scope_departments)


# Approximate and predictive ------------------------------------------------------------

def approx_institution_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_institution_quantiles(_t(spark, base_dir).exam_scores)


def approx_distinct_students(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_distinct_students(_t(spark, base_dir).exam_scores)


def approx_score_percentiles_national(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_score_percentiles_national(_t(spark, base_dir).exam_scores)


def approx_popular_programs(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_popular_programs(_t(spark, base_dir).exam_scores)


def forecast_next_year_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.forecast_next_year_mean(_t(spark, base_dir).exam_scores)


def forecast_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.forecast_backtest(_t(spark, base_dir).exam_scores)


def program_score_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.program_score_forecast(_t(spark, base_dir).exam_scores)
