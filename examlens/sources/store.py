"""The stored fact table: full replacement, year upserts and reading back.

The table is Parquet partitioned by `year` (NULL years land in Spark's
default partition), so filters on a year prune whole folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlens.schema import DEFAULT_METRIC, FACT_COLUMNS, fact_schema


def conform(df: DataFrame) -> DataFrame:
    """Select the 13 fact columns in order with their stored types."""
    schema = fact_schema()
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_fact_table(df: DataFrame, path: str) -> None:
    """Replace the whole stored fact table at `path`, partitioned by year.

    Overwrite is idempotent: re-running after a failure writes the same table.
    """
    (
        conform(df)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("year")
        .parquet(path)
    )


def read_fact_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored fact table with the fact column order."""
    return spark.read.schema(fact_schema()).parquet(path).select(*FACT_COLUMNS)


def upsert_years(new_rows: DataFrame, path: str) -> None:
    """Replace exactly the year partitions present in `new_rows`.

    Uses dynamic partition overwrite: partitions of years absent from the new
    rows are not touched, and re-running with the same rows leaves the table
    unchanged. The NULL year is a partition like any other.
    """
    (
        conform(new_rows)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year")
        .parquet(path)
    )


def write_report(df: DataFrame, path: str) -> None:
    """Write a small report table next to a load (overwritten on re-runs)."""
    df.write.mode("overwrite").parquet(path)


def compare_years(stored: DataFrame, new: DataFrame, metric: str = DEFAULT_METRIC) -> DataFrame:
    """Rows and mean score of each year and institution in two versions of the
    facts, side by side. NULL is a year and an institution like any other."""
    both = stored.select("year", "institution", metric, F.lit(False).alias("new")).unionByName(
        new.select("year", "institution", metric, F.lit(True).alias("new")))
    return both.groupBy(F.col("year").cast("int").alias("year"), "institution").agg(
        F.count_if(~F.col("new")).alias("rows_stored"), F.count_if("new").alias("rows_new"),
        F.avg(F.when(~F.col("new"), F.col(metric))).alias("mean_stored"), F.avg(F.when(F.col("new"), F.col(metric))).alias("mean_new"))
