"""Requests that wait in many files are answered together. Requests and scores are made up."""

from __future__ import annotations

import datetime as dt
import os

from examlens.schema import fact_schema
from examlens.session import scratch_path, ship_package
from examlens.streaming.requests import REQUEST_SCHEMA, read_answers, request_stream, start_request_answers


def test_a_backlog_of_requests_is_one_batch(spark):
    ship_package(spark)
    landing, answers, progress = (scratch_path(spark, n) for n in ("landing", "answers", "progress"))
    regions = spark.createDataFrame([("META", "Llanos")], "department string, region string")
    scopes = spark.createDataFrame([("Llanos", "META")], "scope string, department string")
    facts = spark.createDataFrame(
        [(str(i), "META", "LAW", None, None, "UNI A", 1.0, 1.0, 1.0, 1.0, 1.0, 150.0, 2020) for i in range(31)], fact_schema())
    for request_id, metric in ((1, "score_global"), (2, "score_unknown"), (1, "score_global")):
        row = (request_id, dt.datetime(2024, 1, 1), "institution_ranking", metric, *[None] * 6)
        spark.createDataFrame([row], REQUEST_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    start_request_answers(request_stream(spark, landing), lambda: facts, regions, scopes, answers, progress).awaitTermination()
    assert sum(f.isdigit() for f in os.listdir(progress + "/commits")) == 1
    got = sorted((r.request_id, r.status, r.reason, r.payload is None) for r in read_answers(spark, answers).collect())
    assert got == [(1, "ok", None, False), (2, "rejected", "bad_metric", True)]
