"""Rebuilding all tables behind the dashboard's views and publishing them together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlens.operators import dimensions, programs, rankings, trends
from examlens.schema import FACT_COLUMNS
from examlens.sources.published import PublishedTables
from examlens.sources.store import conform

FACTS = "fact_table"
#: Folder name of the facts without a year.
NO_YEAR = "none"


def _year_folders(tables: PublishedTables, rows: DataFrame) -> list[tuple[str, str, str, int]]:
    """Write fact rows in a folder for each year, and list these folders."""
    path = tables.new_folder(FACTS)
    part = F.coalesce(F.col("year").cast("string"), F.lit(NO_YEAR))
    conform(rows).withColumn("part", part).write.partitionBy("part").parquet(path)
    stored = rows.sparkSession.read.schema("part string").parquet(path)
    return [(FACTS, r["part"], f"{path}/part={r['part']}", r["count"]) for r in stored.groupBy("part").count().collect()]


def refresh_dashboard_tables(
    tables: PublishedTables, stored: DataFrame | None, new_rows: DataFrame, regions: DataFrame, scopes: DataFrame
) -> DataFrame:
    """Merge newly loaded rows into the facts, rebuild every table that the
    dashboard reads, and publish all of them as one set.

    Years that the new rows hold replace the stored ones (rows without a year
    count as a year); the folders of all other years are listed again, not
    copied. `stored` are the facts to begin with if nothing is published yet.
    Returns `table_name` and `rows` of each table. A run that fails leaves the
    published set as it was, and a rerun gives the same tables.
    """
    before = tables.current()
    if before is None:
        old = _year_folders(tables, stored) if stored is not None else []
    else:
        old = [tuple(r) for r in before.where(F.col("table_name") == FACTS).collect()]
    new = _year_folders(tables, new_rows)
    replaced = {part for _, part, _, _ in new}
    entries = [e for e in old if e[1] not in replaced] + new
    spark = tables.spark
    if entries:
        facts = spark.read.schema(conform(new_rows).schema).parquet(*(path for _, _, path, _ in entries)).select(*FACT_COLUMNS)
    else:
        path = tables.new_folder(FACTS)
        conform(new_rows).write.parquet(path)
        entries, facts = [(FACTS, None, path, 0)], spark.read.parquet(path)
    views = {
        "exam_years": dimensions.exam_years(facts),
        "institution_list": dimensions.institution_list(facts),
        "institution_profiles": dimensions.institution_profiles(facts, regions),
        "institution_yearly_stats": trends.institution_yearly_stats(facts),
        "region_yearly_stats": trends.region_yearly_stats(facts, regions),
        "national_yearly_stats": trends.national_yearly_stats(facts),
        "program_means": programs.program_means(facts),
        "rank_institutions_all_years": rankings.rank_institutions_all_years(facts),
        "offering_means": programs.offering_means(facts),
        "rank_programs_all_scopes": rankings.rank_programs_all_scopes(facts, scopes),
    }
    for name, view in views.items():
        path = tables.new_folder(name)
        view.write.parquet(path)
        entries.append((name, None, path, spark.read.parquet(path).count()))
    return tables.publish(entries).groupBy("table_name").agg(F.sum("rows").alias("rows"))
