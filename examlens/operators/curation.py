"""A clean copy of the facts: one spelling per name, and repeated rows once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlens.functions.text import spelling_key
from examlens.operators.recodes import apply_recodes
from examlens.schema import FACT_COLUMNS
from examlens.sources.scratch import materialize


def institution_spellings(facts: DataFrame) -> DataFrame:
    """Institution names to replace, with the `spelling` that most rows use among
    names that differ only in case or spacing (ties: the least by code point)."""
    counts = facts.where("institution IS NOT NULL").groupBy("institution").agg(F.count(F.lit(1)).alias("n"))
    usual = F.min_by("institution", F.struct(-F.col("n"), "institution")).alias("spelling")
    groups = counts.groupBy(spelling_key("institution")).agg(usual, F.collect_list("institution").alias("names"))
    return groups.select(F.explode("names").alias("institution"), "spelling").where("institution <> spelling")


def _tidy(name: str) -> Column:
    return F.nullif(spelling_key(name), F.lit(""))


def curate(facts: DataFrame, rules: DataFrame, regions: DataFrame) -> DataFrame:
    """The facts with split spellings brought together, and their `region`.

    Institutions take their usual spelling before the recode rules run, since
    rules compare exact names. Departments and programs lose case and spare
    spaces. Rows that then agree in every column are one student's, delivered
    twice, and count once; rows without a student id can't be told apart and all
    stay.
    """
    # Only names to be replaced are looked up; their written table has a measured size.
    spellings = materialize(institution_spellings(facts), "institution_spellings")
    named = facts.join(spellings, "institution", "left").withColumn("institution", F.coalesce("spelling", "institution"))
    tidy = apply_recodes(named, rules).withColumns({c: _tidy(c) for c in ("department", "program")})
    unknown = F.when(F.col("student_id").isNull(), F.monotonically_increasing_id())
    once = tidy.withColumn("_row", unknown).dropDuplicates([*FACT_COLUMNS, "_row"])
    return once.join(regions.select("department", "region"), "department", "left").select(*FACT_COLUMNS, "region")
