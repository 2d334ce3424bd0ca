"""Dashboard requests read as a stream.

`hourly_request_counts` is a native Structured Streaming aggregation:
deduplication and the hourly counts both keep their state in the checkpointed
state store, with no watermark, so requests arriving late
or out of order are never dropped. (For a long-running log, configure the
RocksDB state store provider so the id set lives off-heap.)

`RequestAnswerer` answers each micro-batch of requests with the batch
request plans, writing answers idempotently per batch; a ledger of answered
request ids makes a repeated delivery count once across batches and
restarts. Answers follow the facts: when their files change, the aggregates
behind the answers are computed anew.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from examlens.plans import requests as plans
from examlens.sources.scratch import materialize
from examlens.streaming.batches import Ledger, limited, read_batches, write_batch

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("requested_at", T.TimestampType(), False),
        T.StructField("view", T.StringType(), False),
        T.StructField("metric", T.StringType(), True),
        T.StructField("institution", T.StringType(), True),
        T.StructField("peer", T.StringType(), True),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("search", T.StringType(), True),
        T.StructField("scope", T.StringType(), True),
        T.StructField("highlight", T.StringType(), True),
    ]
)


def request_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream of logged requests from Parquet files landing in `source`. A
    micro-batch takes all that have arrived, up to a size or `files_per_trigger`."""
    return limited(spark.readStream.schema(REQUEST_SCHEMA), files_per_trigger).parquet(source)


def hourly_request_counts(requests: DataFrame) -> DataFrame:
    """Per hour (UTC) and view: distinct requests and distinct non-NULL
    institutions among them. Works on a streaming or a static DataFrame.

    Each request is told apart by its id, each institution by its name; what an
    hour and view has seen before is dropped, and the rest is only counted. So no
    state grows with the number of institutions of an hour.
    """
    seconds = F.unix_seconds("requested_at")
    hour = F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))  # whatever the session's time zone
    seen = F.array(*[
        F.struct(F.lit(c == "institution").alias("is_institution"), F.col(c).cast("string").alias("value"))
        for c in ("request_id", "institution")
    ])
    once = requests.select(hour.alias("window_start"), "view", F.inline(seen)).where("value IS NOT NULL").dropDuplicates()
    return once.groupBy("window_start", "view").agg(
        F.count_if(~F.col("is_institution")).alias("requests"), F.count_if("is_institution").alias("institutions"))


def start_request_counts(requests: DataFrame, result_path: str, checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Keep the hourly counts at `result_path`; each trigger rewrites the
    complete (small) result, so a replayed trigger is harmless."""

    def publish(df: DataFrame, _batch_id: int) -> None:
        df.write.mode("overwrite").parquet(result_path)

    writer = (
        hourly_request_counts(requests)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


ANSWER_DDL = "request_id long, view string, status string, reason string, payload string"


class RequestAnswerer:
    """`foreachBatch` function answering each micro-batch of requests.

    Output rows: request_id, view, status, reason and `payload`, one JSON
    object per row of the view's answer (NULL payload for rejected requests
    or answers without rows).
    """

    def __init__(self, read_facts: Callable[[], DataFrame], regions: DataFrame, scopes: DataFrame, answers_path: str):
        self.read_facts = read_facts
        self.regions = regions
        self.scopes = scopes
        self.answers_path = answers_path
        self.ledger = Ledger(regions.sparkSession, answers_path.rstrip("/") + "_ledger", "request_id long")
        self.files: set[str] | None = None

    def current_tables(self) -> plans.AnswerTables:
        """Aggregates that the views are answered from. They are stored when first
        used and kept until the files of the facts change, so a micro-batch does
        not scan the facts."""
        facts = self.read_facts()
        files = set(facts.inputFiles())
        if files != self.files:
            self.tables = plans.AnswerTables(facts, self.regions, self.scopes, materialize=True)
            self.files = files
        return self.tables

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        seen = self.ledger.before(batch_id)
        t = self.current_tables()
        f, r, s = t.facts, self.regions, self.scopes
        # Checked once and stored: every view reads its requests from there.
        fresh = plans.distinct_requests(batch).join(seen, "request_id", "left_anti")
        fresh = materialize(plans.validate_requests(fresh, f, s, t), "checked_requests")
        status = fresh.select("request_id", "view", "status", "reason")
        parts = {
            "trend": plans.trends_for_requests(fresh, f, r, s, t),
            "programs": plans.top_programs_for_requests(fresh, f, s, t).unionByName(
                plans.compare_programs_for_requests(fresh, f, s, t), allowMissingColumns=True
            ),
            "institution_ranking": plans.rankings_for_requests(fresh, f, s, t),
            "program_ranking": plans.program_rankings_for_requests(fresh, f, s, t),
        }
        payloads = None
        for _view, df in parts.items():
            body = [c for c in df.columns if c != "request_id"]
            p = df.select("request_id", F.to_json(F.struct(*body)).alias("payload"))
            payloads = p if payloads is None else payloads.unionByName(p)
        answers = status.join(payloads, "request_id", "left")
        write_batch(answers, self.answers_path, batch_id)
        self.ledger.write(fresh, batch_id)


def start_request_answers(
    requests: DataFrame, read_facts: Callable[[], DataFrame], regions: DataFrame, scopes: DataFrame, answers_path: str,
    checkpoint_path: str, available_now: bool = True,
) -> StreamingQuery:
    """Answer a stream of requests. `read_facts` opens the fact table; it is called
    for every micro-batch, so that years loaded meanwhile are found."""
    answerer = RequestAnswerer(read_facts, regions, scopes, answers_path)
    writer = requests.writeStream.foreachBatch(answerer).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_answers(spark: SparkSession, answers_path: str) -> DataFrame:
    return read_batches(spark, answers_path, ANSWER_DDL).select("request_id", "view", "status", "reason", "payload")
