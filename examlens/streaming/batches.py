"""Idempotent per-micro-batch storage for `foreachBatch` jobs.

Structured Streaming replays a micro-batch with the same data after a
failure (its offsets are logged before it runs). Every table written here is
partitioned by `batch` (after any other partition columns) and written with
dynamic partition overwrite, so a replayed batch replaces exactly what its
first attempt wrote: no loss, no duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.utils import AnalysisException

BATCH_COLUMN = "batch"

# Size of the input files that a micro-batch takes at most.
BYTES_PER_TRIGGER = 1 << 30


def limited(reader: DataStreamReader, files: int | None = None) -> DataStreamReader:
    """Bound a micro-batch by the size of its files or, if given, by their number."""
    if files is None:
        return reader.option("maxBytesPerTrigger", BYTES_PER_TRIGGER)
    return reader.option("maxFilesPerTrigger", files)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    cols = (partition_by or []) + [BATCH_COLUMN]
    (
        df.withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema_ddl: str, before: int | None = None) -> DataFrame:
    """All rows written so far (optionally only by batches before `before`).

    An absent folder reads as an empty table of `schema_ddl`.
    """
    try:
        df = spark.read.schema(f"{schema_ddl}, {BATCH_COLUMN} long").parquet(path)
    except AnalysisException:
        # The limit tells the planner that there is nothing to shuffle.
        return spark.createDataFrame([], schema_ddl + f", {BATCH_COLUMN} long").limit(0)
    if before is not None:
        df = df.where(F.col(BATCH_COLUMN) < before)
    return df


class Ledger:
    """Rows that every later micro-batch looks up, such as what has been loaded.

    Batches write to a folder of their own. Every `span` batches a new folder is
    begun with a copy of all earlier rows in few files, and only the newest folder
    is read, so a batch lists and opens no more files after years than on the
    first day. A batch that is replayed writes the same again.
    """

    def __init__(self, spark: SparkSession, path: str, schema_ddl: str, span: int = 50):
        self.spark, self.path, self.ddl, self.span = spark, path.rstrip("/"), schema_ddl, span
        self.columns = spark.createDataFrame([], schema_ddl).columns

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/from_{batch_id - batch_id % self.span:09d}"

    def before(self, batch_id: int) -> DataFrame:
        """All rows of earlier batches."""
        begins = batch_id and batch_id % self.span == 0
        folder = self._folder(batch_id - 1 if begins else batch_id)
        rows = read_batches(self.spark, folder, self.ddl, before=batch_id).select(*self.columns)
        if begins:
            # Rows of earlier batches count as those of the batch before this one.
            write_batch(rows.hint("rebalance"), self._folder(batch_id), batch_id - 1)
            rows = read_batches(self.spark, self._folder(batch_id), self.ddl, before=batch_id).select(*self.columns)
        return rows

    def write(self, rows: DataFrame, batch_id: int) -> None:
        write_batch(rows.select(*self.columns), self._folder(batch_id), batch_id)
