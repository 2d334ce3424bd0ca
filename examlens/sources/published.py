"""Sets of tables that change together.

Tables of a set are written to folders of their own, which nobody reads yet.
A list of them is written next, and last a marker: a small file with a rising
number that names the list. Readers follow the highest marker that is complete,
so they find either the old set or the new one, whole, also when a job dies
between two tables. Published folders are never changed: a reader of an older
set can finish, and a new set may list folders of the old one where a table or
a part of it stays as it is.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LIST = "table_name string, part string, path string, rows long"


class PublishedTables:
    """The published sets in the folder `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self._seen = spark, root.rstrip("/"), None

    def _path(self, name: str):
        """A path below `root` and the store that holds it."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _markers(self) -> list[str]:
        store, folder = self._path("published")
        return sorted(f.getPath().getName() for f in store.listStatus(folder)) if store.exists(folder) else []

    def _latest(self) -> tuple[str, str] | None:
        """The highest marker that is complete, and the list it names."""
        for marker in reversed(self._markers()):
            store, path = self._path(f"published/{marker}")
            stream = store.open(path)
            try:
                text = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            finally:
                stream.close()
            if text.endswith("\n"):
                return marker, text.strip()
        return None

    def current(self) -> DataFrame | None:
        """The list of the latest set: `table_name`, `part`, `path` and `rows`.
        None before the first one."""
        self._seen = self._latest()
        return self.spark.read.schema(_LIST).parquet(f"{self.root}/lists/{self._seen[1]}") if self._seen else None

    def new_folder(self, table: str) -> str:
        """Where a new version of a table can be written, unseen by readers."""
        return f"{self.root}/tables/{table}/{uuid.uuid4().hex}"

    def publish(self, entries: list[tuple[str, str | None, str, int]]) -> DataFrame:
        """Make a set of folders (table, part, path, rows) the current one.

        Fails if another job has published since `current` was last called here,
        as the new set would undo what that one changed.
        """
        name = uuid.uuid4().hex
        self.spark.createDataFrame(entries, _LIST).coalesce(1).write.parquet(f"{self.root}/lists/{name}")
        markers = self._markers()
        if self._latest() != self._seen:
            raise RuntimeError("another set was published meanwhile")
        store, marker = self._path(f"published/{int(markers[-1]) + 1 if markers else 0:09d}")
        stream = store.create(marker, False)  # of two jobs only one can create it
        stream.write(bytearray(f"{name}\n", "ascii"))
        stream.close()
        return self.current()

    def read(self, table: str, parts: list[str] | None = None) -> DataFrame:
        """A table of the current set, or some parts of it."""
        rows = self.current().where(F.col("table_name") == table)
        paths = [r["path"] for r in (rows.where(F.col("part").isin(parts)) if parts else rows).select("path").collect()]
        return self.spark.read.parquet(*paths)
