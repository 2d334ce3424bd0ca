"""Session helpers: building a session for the command line and making the
package importable by Python workers (needed by the pandas UDFs)."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

_SHIPPED_KEY = "examlens.shipped"


# Settings for large clusters. Shuffles start with many partitions and
# adaptive execution coalesces them to ~128 MiB each at run time, splits
# skewed join partitions, and turns joins into broadcasts when a side is
# measured small. Streaming state (request ids seen) lives in RocksDB.
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(
    master: str | None = None, app_name: str = "examlens", at_scale: bool = False, **conf: str
) -> SparkSession:
    """A session with adaptive execution on, UTC timestamps and no web UI.

    `at_scale=True` adds `SCALE_CONF`; explicit `conf` entries win.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    if at_scale:
        defaults.update(SCALE_CONF)
    defaults.update(conf)
    for k, v in defaults.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`, also set as the
    SparkContext checkpoint directory so `DataFrame.checkpoint()` works."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current.rsplit("/", 1)[0] if "/" in current else current
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder all executors share")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def package_archive() -> str:
    """Zip this package into a new temporary folder of the driver."""
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="examlens-py-")), "examlens.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    return archive


def ship_package(spark: SparkSession) -> None:
    """Add this package to the import path of every Python worker.

    Only needed when the package is not installed on the executors; safe to
    call more than once per session. The archive lies on the driver, and Spark
    itself hands it to the executors, so the scheme of the shared folder does
    not matter.
    """
    if spark.conf.get(_SHIPPED_KEY, "false") == "true":
        return
    spark.sparkContext.addPyFile(package_archive())
    spark.conf.set(_SHIPPED_KEY, "true")
