"""Tables with a row for each vector that the rounds of a job write anew."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlens.llm.arrow import byte_view
from examlens.session import scratch_path

#: Sums that a task of a round hands on, in the first row of its last batch.
TOTALS = "_totals"


class RoundTable:
    """The table of the latest round, in the shared checkpoint folder.

    A round reads the table and writes the next one, so a lost executor costs
    no more than the tasks it had. The table before it is removed then.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name, self.path = spark, name, None

    def replace(self, rows: DataFrame) -> DataFrame:
        before, self.path = self.path, scratch_path(self.spark, self.name)
        rows.write.parquet(self.path)
        if before:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(before)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
        return self.spark.read.schema(rows.schema).parquet(self.path)


def packed(rows: np.ndarray) -> pa.Array:
    """A matrix as a column of binary values, one for each row."""
    width = rows.itemsize * int(np.prod(rows.shape[1:]))
    at = pa.py_buffer((np.arange(len(rows) + 1) * width).astype(np.int64))
    return pa.Array.from_buffers(
        pa.large_binary(), len(rows), [None, at, pa.py_buffer(np.ascontiguousarray(rows))]).cast(pa.binary())


def unpacked(column: pa.Array, kind: type, *shape: int) -> np.ndarray:
    """The matrix that `packed` made a column of."""
    return np.frombuffer(byte_view(column)[0].tobytes(), kind).reshape(len(column), *shape)


def with_totals(
    batches: Iterator[pa.RecordBatch], step: Callable[[pa.RecordBatch], tuple[list[pa.Array], np.ndarray]], names: list[str]
) -> Iterator[pa.RecordBatch]:
    """Apply `step` to every batch. It returns columns and whole numbers to be
    added up; the last batch of the task carries the sums."""
    held, total = None, None
    for batch in batches:
        if not len(batch):
            continue
        if held:
            yield pa.RecordBatch.from_arrays([*held, pa.nulls(len(held[0]), pa.list_(pa.int64()))], [*names, TOTALS])
        held, sums = step(batch)
        total = sums if total is None else total + sums
    if held:
        sums = pa.array([total.tolist(), *[None] * (len(held[0]) - 1)], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([*held, sums], [*names, TOTALS])


def totals(rows: DataFrame, size: int) -> np.ndarray:
    """The sums over all tasks."""
    summed = rows.where(F.col(TOTALS).isNotNull()).select(F.posexplode(TOTALS).alias("at", "value"))
    out = np.zeros(size, np.int64)
    for at, value in summed.groupBy("at").agg(F.sum("value")).collect():
        out[at] = value
    return out
