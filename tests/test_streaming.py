"""Streaming loads survive restarts and replayed batches. File contents are made up."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from examlens.schema import RAW_COLUMNS
from examlens.streaming import extracts as S
from examlens.streaming import requests as SR

HEADER = ";".join(RAW_COLUMNS)


def delivery(name, n, inst, score, day):
    lines = [HEADER] + [f"{name}-{i};META;DERECHO;1;TOWN;{inst};1;2;3;4;5;{score + i}" for i in range(n)]
    return [(name, i, text, dt.datetime(2024, 1, day)) for i, text in enumerate(lines)]


def land(spark, landing, rows, seq):
    df = spark.createDataFrame(rows, S.EXTRACT_LINES_SCHEMA)
    df.coalesce(1).write.parquet(os.path.join(landing, f"delivery={seq:05d}"))


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_request_counts_stream(spark):
    root = tempfile.mkdtemp(prefix="examlens-reqs-")
    landing, result, ckpt = (os.path.join(root, d) for d in ("landing", "result", "ckpt"))
    t = dt.datetime(2024, 3, 1, 10, 5)
    rows = [
        (1, t, "trend", "score_global", "UNI A", None, None, None, None, None),
        (2, t + dt.timedelta(minutes=30), "trend", "score_global", "UNI B", None, None, None, None, None),
        (3, t + dt.timedelta(hours=2), "programs", "score_global", None, None, None, None, None, None),
    ]
    late = [
        (1, t, "trend", "score_global", "UNI A", None, None, None, None, None),  # repeated delivery
        (4, t - dt.timedelta(hours=5), "trend", "score_global", "UNI A", None, None, None, None, None),  # out of order
    ]
    for i, part in enumerate([rows, late]):
        spark.createDataFrame(part, SR.REQUEST_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"d={i}"))
        SR.start_request_counts(SR.request_stream(spark, landing), result, ckpt).awaitTermination()
    got = sorted((r.window_start.hour, r.view, r.requests, r.institutions) for r in spark.read.parquet(result).collect())
    assert got == [(5, "trend", 1, 1), (10, "trend", 2, 2), (12, "programs", 1, 0)]
