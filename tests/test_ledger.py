"""Ledgers of streaming jobs stay short, and replays change nothing. Requests and scores are made up."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from examlens.schema import fact_schema
from examlens.session import ship_package
from examlens.streaming.batches import Ledger
from examlens.streaming.requests import REQUEST_SCHEMA, read_answers, request_stream, start_request_answers


def test_ledger_reads_few_files_and_survives_replays(spark):
    ledger = Ledger(spark, os.path.join(tempfile.mkdtemp(prefix="examlens-ledger-"), "seen"), "id long", span=4)
    for batch in range(11):
        for _ in range(2 if batch in (3, 4, 8) else 1):
            before = ledger.before(batch)
            assert sorted(r.id for r in before.collect()) == [b for b in range(batch) if b != 5]
            assert len(before.inputFiles()) <= 5
            ledger.write(spark.createDataFrame([(batch, "x")] if batch != 5 else [], "id long, other string"), batch)


def test_answers_follow_newly_loaded_years(spark):
    ship_package(spark)
    root = tempfile.mkdtemp(prefix="examlens-answers-")
    facts, landing, answers, ckpt = (os.path.join(root, d) for d in ("facts", "landing", "answers", "ckpt"))
    regions = spark.createDataFrame([("META", "Llanos")], "department string, region string")
    scopes = spark.createDataFrame([("Llanos", "META")], "scope string, department string")

    def ask(request_id):
        row = (request_id, dt.datetime(2024, 1, 1), "institution_ranking", "score_global", *[None] * 6)
        spark.createDataFrame([row], REQUEST_SCHEMA).coalesce(1).write.mode("append").parquet(landing)

    def load(year):
        rows = [(str(i), "META", "LAW", None, None, "UNI A", 1.0, 1.0, 1.0, 1.0, 1.0, 150.0, year) for i in range(31)]
        spark.createDataFrame(rows, fact_schema()).write.mode("append").parquet(facts)

    load(2020)
    ask(1)
    query = start_request_answers(
        request_stream(spark, landing), lambda: spark.read.parquet(facts), regions, scopes, answers, ckpt, available_now=False)
    try:
        query.processAllAvailable()
        load(2021)
        ask(2)
        query.processAllAvailable()
    finally:
        query.stop()
    years = {r.request_id: json.loads(r.payload)["year"] for r in read_answers(spark, answers).collect()}
    assert years == {1: 2020, 2: 2021}
