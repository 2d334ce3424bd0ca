"""Reading the stored tables by name from a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read `<base_dir>/<name>.parquet` (a file or a folder of parquet files)."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessor for the tables of one folder: `Tables(spark, d).exam_scores`."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)


def spread(df: DataFrame) -> DataFrame:
    """Spread CPU-heavy work over the cluster when the input has few splits.

    A table stored as one small file (one row group) is read by a single
    task; parsing or profiling it would then run on one core. When the scan
    yields fewer partitions than the default parallelism, rows are
    redistributed round-robin; inputs already split at least that finely (any
    large table) are returned unchanged, so no shuffle is added at scale.
    """
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (e.g. Spark Connect)
        return df
    return df.repartition(target) if splits < target else df
