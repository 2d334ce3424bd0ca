"""Data-quality profiles of the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlens.schema import FACT_COLUMNS, SCORE_COLUMNS
from examlens.sources.scratch import materialize
from examlens.sources.tables import spread


def _sharing(facts: DataFrame, columns: list[str]) -> DataFrame:
    """The rows that may agree with another row in `columns`: those whose hash of
    them occurs at least twice.

    Nearly all rows differ, so grouping them whole would keep a task's entire
    input in memory. Hashes take a fraction of that, and few rows remain to be
    compared in full.
    """
    plain = [F.col(c) + F.lit(0.0) if c in SCORE_COLUMNS else F.col(c) for c in columns]  # -0.0 is 0.0
    keyed = facts.withColumn("_key", F.xxhash64(*plain))
    shared = keyed.groupBy("_key").agg(F.count(F.lit(1)).alias("n")).where("n >= 2").select("_key")
    # Written first, so that the join knows how few they are.
    return keyed.join(materialize(shared, "shared_keys"), "_key", "left_semi").drop("_key")


def duplicate_rows_report(facts: DataFrame) -> DataFrame:
    """Full rows occurring at least twice (NULLs equal), with their copies."""
    return (
        _sharing(facts, FACT_COLUMNS).groupBy(*FACT_COLUMNS)
        .agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
        .where(F.col("copies") >= 2)
    )


def student_id_conflicts(facts: DataFrame) -> DataFrame:
    """Non-NULL taker ids whose rows differ in content beyond exact repeats.

    Two mergeable aggregations: exact repeats collapse map-side in the first,
    and the per-id counts merge partially in the second, so an id carried by
    a large share of rows never lands in one task as raw rows.
    """
    distinct_rows = (
        _sharing(facts.where(F.col("student_id").isNotNull()), ["student_id"])
        .groupBy(*FACT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    per_id = distinct_rows.groupBy("student_id").agg(
        F.sum("copies").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("distinct_rows")
    )
    return per_id.where(F.col("distinct_rows") >= 2)


def fact_quality_report(facts: DataFrame) -> DataFrame:
    """Per year and column: rows, NULL count and distinct non-NULL values.

    Equal values of a column are counted together first, before and after the
    shuffle; the report is a count of those counts.
    """
    text = {c: F.col(c).cast("string") for c in FACT_COLUMNS}
    text |= {c: (F.col(c) + F.lit(0.0)).cast("string") for c in SCORE_COLUMNS}  # -0.0 is 0.0
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), v.alias("value")) for c, v in text.items()])
    values = (
        spread(facts).select(F.col("year").cast("int").alias("year"), F.inline(entries))
        .groupBy("year", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    )
    return values.groupBy("year", "column_name").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.count("value").alias("distinct_values"))


def scores_long(facts: DataFrame) -> DataFrame:
    """One row per fact row and non-NULL score: the metric name and value."""
    entries = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("score")) for m in SCORE_COLUMNS])
    return (
        facts.select("student_id", "institution", "program", "department", "year", F.inline(entries))
        .where(F.col("score").isNotNull())
        .select("student_id", "institution", "program", "department", F.col("year").cast("int").alias("year"),
                "metric", "score")
    )
