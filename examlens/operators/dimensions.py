"""Institution and year dimensions derived from the fact table.

Everything here first reduces the fact to one row per distinct value (or per
value pair) with partial aggregation; windows and collections then run over
those small results, never over student rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examlens.functions.text import name_key, short_label, spelling_key
from examlens.sources.scratch import materialize


_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def number_rows(df: DataFrame, order: list, name: str = "position", kind: str = "int") -> DataFrame:
    """Number rows 1..N in a global order without moving them to one partition.

    The sort range-partitions the rows, so partition p holds only keys before
    those of partition p + 1 and `monotonically_increasing_id` carries the
    partition index (high bits) and the row index within it (low bits). A
    table of row counts per partition (one row per partition) gives each
    partition's offset by a running sum. Keys should be unique; ties get
    distinct but arbitrary numbers. Tables of over two billion rows need
    `kind="long"`.
    """
    # Written once: a second run of the sort could cut the partitions elsewhere.
    ordered = materialize(df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id()), "numbered_rows")
    part = F.shiftright(F.col("_rid"), _ROW_BITS)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_part", F.coalesce(before, F.lit(0)).alias("_offset"))
    within = F.col("_rid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (
        ordered.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(name, (F.col("_offset") + within + 1).cast(kind))
        .drop("_rid", "_part", "_offset")
    )


def institution_list(facts: DataFrame) -> DataFrame:
    """Distinct institutions (NULL included) numbered in code-point order, NULL last."""
    names = facts.select("institution").distinct()
    return number_rows(names, [F.asc_nulls_last("institution")]).select("institution", "position")


def exam_years(facts: DataFrame) -> DataFrame:
    """Distinct years (NULL included); `is_latest` marks the greatest non-NULL year."""
    years = facts.select("year").distinct()
    latest = facts.select(F.max("year")).scalar()
    return years.select(
        F.col("year").cast("int").alias("year"),
        F.coalesce(F.col("year") == latest, F.lit(False)).alias("is_latest"),
    )


def latest_year(facts: DataFrame):
    """The greatest non-NULL year as a scalar-subquery Column."""
    return facts.select(F.max("year")).scalar()


def home_departments(facts: DataFrame) -> DataFrame:
    """Each non-NULL institution's most frequent non-NULL department, ties to
    the least by code point; NULL when it has none.

    One pass: rows are first counted per (institution, department) with
    partial aggregation, then reduced per institution; `min_by` skips NULL
    orderings, so institutions with only NULL departments get NULL.
    """
    counts = (
        facts.where(F.col("institution").isNotNull())
        .groupBy("institution", "department")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    order = F.when(
        F.col("department").isNotNull(), F.struct((-F.col("rows")).alias("r"), F.col("department").alias("d"))
    )
    return counts.groupBy("institution").agg(F.min_by("department", order).alias("department"))


def institution_profiles(facts: DataFrame, regions: DataFrame) -> DataFrame:
    """Short label, home department and region of every non-NULL institution.

    The region lookup trims and upper-cases the department (accents kept).
    """
    region_map = regions.select(F.col("department").alias("region_key"), "region")
    homes = home_departments(facts)
    return (
        homes.withColumn("region_key", name_key("department"))
        .join(region_map, "region_key", "left")
        .select("institution", short_label("institution").alias("short_label"), "department", "region")
    )


def department_region_audit(facts: DataFrame, regions: DataFrame) -> DataFrame:
    """How each department spelling resolves to a region, and whether the
    regional cohorts (which match raw values) include it."""
    counts = facts.groupBy("department").agg(F.count(F.lit(1)).alias("rows"))
    by_key = regions.select(F.col("department").alias("region_key"), "region")
    raw = regions.select(F.col("department").alias("raw_department"), F.lit(True).alias("in_region_cohort"))
    return (
        counts.withColumn("region_key", name_key("department"))
        .join(by_key, "region_key", "left")
        .join(raw, F.col("department") == F.col("raw_department"), "left")
        .select(
            "department",
            F.col("rows").cast("bigint").alias("rows"),
            "region",
            F.coalesce("in_region_cohort", F.lit(False)).alias("in_region_cohort"),
        )
    )


def institution_department_conflicts(facts: DataFrame) -> DataFrame:
    """Institutions whose rows carry two or more distinct non-NULL departments."""
    counts = (
        facts.where(F.col("institution").isNotNull())
        .groupBy("institution", "department")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    named = F.when(F.col("department").isNotNull(), F.col("department"))
    per_inst = counts.groupBy("institution").agg(
        F.array_sort(F.collect_list(named)).alias("departments"),
        F.min_by(
            named, F.when(named.isNotNull(), F.struct((-F.col("rows")).alias("r"), F.col("department")))
        ).alias("home_department"),
        F.sum("rows").alias("rows"),
    )
    return per_inst.where(F.size("departments") >= 2).select(
        "institution", "departments", "home_department", F.col("rows").cast("bigint").alias("rows")
    )


def short_label_collisions(facts: DataFrame) -> DataFrame:
    """Short labels shared by two or more distinct institution names."""
    names = facts.where(F.col("institution").isNotNull()).select("institution").distinct()
    return (
        names.withColumn("short_label", short_label("institution"))
        .groupBy("short_label")
        .agg(F.array_sort(F.collect_list("institution")).alias("institutions"))
        .withColumn("institution_count", F.size("institutions").cast("int"))
        .where(F.col("institution_count") >= 2)
    )


def institution_spelling_variants(facts: DataFrame) -> DataFrame:
    """Institution names that differ only in case or spacing."""
    counts = (
        facts.where(F.col("institution").isNotNull())
        .groupBy("institution")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return (
        counts.withColumn("spelling_key", spelling_key("institution"))
        .groupBy("spelling_key")
        .agg(F.array_sort(F.collect_list("institution")).alias("variants"), F.sum("rows").alias("rows"))
        .where(F.size("variants") >= 2)
        .select("spelling_key", "variants", F.col("rows").cast("bigint").alias("rows"))
    )
