"""Continuous loading of delivered extract files.

The extract-line table is read as a stream. Every micro-batch is parsed exactly as the batch load
parses files (`examlens.sources.extracts`), recoded, and appended to the fact
table partitioned by year. A ledger of loaded files, written in the same
idempotent per-batch way, keeps a file name from being loaded twice, also
across restarts; files the load skips are reported as they arrive, and are
loaded if they are sent again with a header that can be read.

Statistics are kept current by a second consumer of the same parsed rows:
each batch stores the mergeable moments (rows, non-NULL count, mean, M2) of
the groups it touched, and the current statistics are the Chan et al. merge
of all stored moments, so a late file of an old year simply adds to its
groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from examlens.operators.recodes import apply_recodes
from examlens.schema import FACT_COLUMNS, fact_schema
from examlens.sources import extracts
from examlens.streaming.batches import BATCH_COLUMN, Ledger, limited, read_batches, write_batch

EXTRACT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
        T.StructField("delivered_at", T.TimestampType(), False),
    ]
)


def extract_line_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream of extract lines from Parquet files landing in `source`.

    A micro-batch takes what has arrived, up to a size, so a backlog
    of many small files is caught up in few batches; `files_per_trigger` sets
    another limit instead.
    """
    return limited(spark.readStream.schema(EXTRACT_LINES_SCHEMA), files_per_trigger).parquet(source)


DELIVERY = ["file_name", "delivered_at"]


class Deliveries:
    """Tells which lines of a micro-batch are to be loaded.

    A file name is loaded from one delivery (file name and time): the first whose
    header can be read. A delivery may reach the stream in several part files and
    batches. One ledger holds the header lines of loaded deliveries, so later
    parts can be parsed; another holds parts that came before their header.
    """

    def __init__(self, spark: SparkSession, path: str):
        ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in EXTRACT_LINES_SCHEMA.fields)
        self.headers, self.early = Ledger(spark, path, ddl), Ledger(spark, path + "_waiting", ddl)

    def seen(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """One row per delivery of the batch, few enough for one partition: its
        header as `file_headers` reads it, and its `fate`: `new` or `more` (lines to
        load, of a delivery that begins here or began earlier), `already_loaded`
        (from another delivery), `waiting` (for its header), or why it is skipped."""
        known = self.headers.before(batch_id).select(
            "file_name", F.col("delivered_at").alias("known_at"), F.col("line").alias("known_line"))
        header = F.when(F.col("line_no") == 0, F.col("line")).alias("line")
        here = batch.select(*DELIVERY, header).distinct().coalesce(1).groupBy(*DELIVERY).agg(F.max("line").alias("line"))
        more = F.col("known_at") == F.col("delivered_at")
        here = here.join(known, "file_name", "left").withColumns(
            {"line_no": F.lit(0).cast("long"), "line": F.when(more, F.col("known_line")).otherwise(F.col("line"))})
        read = extracts.file_headers(here, "delivered_at", "line_no", "line", "known_at")
        readable = F.col("line").isNotNull() & F.col("status").isin("partial", "complete")
        first = F.min(F.when(readable, F.col("delivered_at"))).over(Window.partitionBy("file_name"))
        fate = (
            F.when(more, "more")
            .when(F.col("known_at").isNotNull(), "already_loaded")
            .when(first == F.col("delivered_at"), "new")
            .when(first.isNotNull(), "already_loaded")
            .when(F.col("line").isNull(), "waiting")
            .otherwise(F.col("status"))
        )
        return read.withColumn("fate", fate)

    def fact_rows(self, batch: DataFrame, seen: DataFrame, rules: DataFrame, batch_id: int) -> DataFrame:
        """The rows to load now, parsed and recoded.

        A whole file may be stored as one block, which a single task reads, so the
        lines are dealt out evenly before they are parsed.
        """
        new, loading = seen.where("fate = 'new'"), seen.where("fate IN ('new', 'more')")
        early = self.early.before(batch_id).join(F.broadcast(new.select(*DELIVERY)), DELIVERY, "left_semi")
        lines = batch.join(F.broadcast(loading.select(*DELIVERY)), DELIVERY, "left_semi").unionByName(early)
        headers = F.broadcast(loading.drop("delivered_at", "line_no", "line", "known_at", "fate"))
        return apply_recodes(extracts.rows_from_data_lines(extracts.data_lines(lines.hint("rebalance"), headers)), rules)

    def store(self, batch: DataFrame, seen: DataFrame, batch_id: int) -> None:
        """Note what later batches need to know of this one."""
        waiting = F.broadcast(seen.where("fate = 'waiting'").select(*DELIVERY))
        self.early.write(batch.join(waiting, DELIVERY, "left_semi"), batch_id)
        self.headers.write(seen.where("fate = 'new'"), batch_id)


class ExtractLoader:
    """`foreachBatch` function loading each micro-batch of extract lines."""

    def __init__(self, rules: DataFrame, table_path: str, ledger_path: str, report_path: str):
        self.rules = rules
        self.table_path = table_path
        self.deliveries = Deliveries(rules.sparkSession, ledger_path)
        self.report_path = report_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*EXTRACT_LINES_SCHEMA.fieldNames())
        seen = self.deliveries.seen(batch, batch_id).persist()
        write_batch(self.deliveries.fact_rows(batch, seen, self.rules, batch_id), self.table_path, batch_id, ["year"])
        skipped = seen.where("fate NOT IN ('new', 'more', 'waiting')")
        write_batch(skipped.select("file_name", F.col("fate").alias("status")).distinct(), self.report_path, batch_id)
        self.deliveries.store(batch, seen, batch_id)
        seen.unpersist()


def start_extract_ingest(
    lines: DataFrame,
    rules: DataFrame,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start loading a stream of extract lines into the fact table at
    `table_path`. The ledger and skipped-file report live beside it."""
    loader = ExtractLoader(rules, table_path, table_path.rstrip("/") + "_ledger", table_path.rstrip("/") + "_skipped")
    writer = lines.writeStream.foreachBatch(loader).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_streamed_fact(spark: SparkSession, table_path: str) -> DataFrame:
    """The fact rows loaded so far."""
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fact_schema().fields)
    return read_batches(spark, table_path, ddl).select(*FACT_COLUMNS)


# Statistics kept current -----------------------------------------------------------

MOMENTS_DDL = "institution string, year int, n long, cnt long, mean double, m2 double"


def batch_moments(rows: DataFrame, metric: str = "score_global") -> DataFrame:
    """Mergeable moments of one batch per (institution, year)."""
    return rows.groupBy("institution", "year").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.count(metric).cast("long").alias("cnt"),
        F.avg(metric).alias("mean"),
        (F.var_pop(metric) * F.count(metric)).alias("m2"),
    )


def merge_moments(moments: DataFrame) -> DataFrame:
    """Combine moments of the same group (Chan, Golub and LeVeque):
    M2 = sum(M2_i) + sum(cnt_i * (mean_i - mean)^2). The input holds a few
    rows per group (one per batch that touched it)."""
    w = Window.partitionBy("institution", "year")
    with_all = moments.withColumn(
        "mean_all", F.sum(F.col("mean") * F.col("cnt")).over(w) / F.sum("cnt").over(w)
    )
    spread = F.when(
        F.col("cnt") > 0, F.col("m2") + F.col("cnt") * (F.col("mean") - F.col("mean_all")) ** 2
    ).otherwise(0.0)
    return with_all.groupBy("institution", "year").agg(
        F.sum("n").alias("n"),
        F.sum("cnt").alias("cnt"),
        F.first("mean_all").alias("mean"),
        F.sum(spread).alias("m2"),
    )


def stats_from_moments(merged: DataFrame) -> DataFrame:
    sd = F.when(F.col("cnt") >= 2, F.sqrt(F.col("m2") / (F.col("cnt") - 1)))
    return merged.select(
        "institution",
        F.col("year").cast("int").alias("year"),
        F.col("n").cast("bigint").alias("n"),
        F.when(F.col("cnt") > 0, F.col("mean")).alias("mean"),
        sd.alias("sd"),
    )


class StatsUpdater:
    """`foreachBatch` function keeping institution-year statistics current."""

    def __init__(self, rules: DataFrame, stats_path: str, metric: str = "score_global"):
        self.rules = rules
        self.moments_path = stats_path.rstrip("/") + "/moments"
        self.updates_path = stats_path.rstrip("/") + "/updates"
        self.deliveries = Deliveries(rules.sparkSession, stats_path.rstrip("/") + "/ledger")
        self.metric = metric

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.select(*EXTRACT_LINES_SCHEMA.fieldNames())
        seen = self.deliveries.seen(batch, batch_id).persist()
        rows = self.deliveries.fact_rows(batch, seen, self.rules, batch_id)
        moments = batch_moments(rows, self.metric).persist()
        write_batch(moments, self.moments_path, batch_id)
        # Emit the updated statistics of the groups this batch touched.
        stored = read_batches(spark, self.moments_path, MOMENTS_DDL).where(F.col(BATCH_COLUMN) <= batch_id)
        touched = stored.join(
            moments.select("institution", "year"),
            [stored["institution"].eqNullSafe(moments["institution"]), stored["year"].eqNullSafe(moments["year"])],
            "left_semi",
        ).drop(BATCH_COLUMN)
        write_batch(stats_from_moments(merge_moments(touched)), self.updates_path, batch_id)
        self.deliveries.store(batch, seen, batch_id)
        moments.unpersist()
        seen.unpersist()


def start_institution_stats(
    lines: DataFrame, rules: DataFrame, stats_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    updater = StatsUpdater(rules, stats_path)
    writer = lines.writeStream.foreachBatch(updater).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_institution_stats(spark: SparkSession, stats_path: str) -> DataFrame:
    """Statistics over everything loaded so far: n, mean and sample sd of the
    global score per institution and year."""
    moments = read_batches(spark, stats_path.rstrip("/") + "/moments", MOMENTS_DDL).drop(BATCH_COLUMN)
    return stats_from_moments(merge_moments(moments))
