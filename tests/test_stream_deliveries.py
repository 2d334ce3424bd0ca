import datetime as dt
import os

from pyspark.sql import functions as F

from examlens.session import scratch_path
from examlens.streaming import extracts as streams

HEADER = "estu_consecutivo;inst_nombre_institucion;punt_global"


def test_deliveries_in_parts_and_resent_files(spark):
    """Made-up extract files: one lands as three part files with its header in
    the second; one is sent again with a readable header; one is sent twice."""
    landing, table = scratch_path(spark, "landing"), scratch_path(spark, "facts")
    rules = spark.createDataFrame(
        [], "rule_order long, when_institution string, when_municipality string, set_column string, set_value string")
    row = "{};UNIVERSIDAD;150".format
    day = [dt.datetime(2024, 1, d) for d in range(1, 6)]
    parts = [
        [("a2023.txt", 3, row("A3"), day[0])], [("a2023.txt", 0, HEADER, day[0]), ("a2023.txt", 1, row("A1"), day[0])],
        [("a2023.txt", 2, row("A2"), day[0])], [("b2023.txt", 0, "x;y;z", day[1]), ("b2023.txt", 1, row("B0"), day[1])],
        [("b2023.txt", 0, HEADER, day[2]), ("b2023.txt", 1, row("B1"), day[2])],
        [("a2023.txt", 0, HEADER, day[3]), ("a2023.txt", 1, row("A9"), day[3])],
    ]
    for i, part in enumerate(parts):
        spark.createDataFrame(part, streams.EXTRACT_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{landing}/part={i}")
        query = streams.start_extract_ingest(
            streams.extract_line_stream(spark, landing), rules, table, table + "_progress")
        query.awaitTermination()
    got = sorted(r.student_id for r in streams.read_streamed_fact(spark, table).collect())
    assert got == ["A1", "A2", "A3", "B1"]


def test_a_backlog_of_deliveries_is_one_batch(spark):
    """Made-up extract files: one sent twice, one sent again with a readable
    header, one whose header comes with a later batch, one that is no extract."""
    landing, table = scratch_path(spark, "landing"), scratch_path(spark, "facts")
    rules = spark.createDataFrame(
        [], "rule_order long, when_institution string, when_municipality string, set_column string, set_value string")
    row = "{};UNIVERSIDAD;150".format
    day = [dt.datetime(2024, 1, d) for d in range(1, 6)]
    backlog = [
        [("a2023.txt", 0, HEADER, day[1]), ("a2023.txt", 1, row("A9"), day[1])],
        [("a2023.txt", 0, HEADER, day[0]), ("a2023.txt", 1, row("A1"), day[0])],
        [("b2023.txt", 0, "x;y;z", day[0]), ("b2023.txt", 1, row("B0"), day[0])],
        [("b2023.txt", 0, HEADER, day[2]), ("b2023.txt", 1, row("B1"), day[2])],
        [("c2023.txt", 2, row("C2"), day[3])],
        [("d2023.csv", 0, HEADER, day[3]), ("d2023.csv", 1, row("D1"), day[3])],
    ]
    late = [[("c2023.txt", 0, HEADER, day[3]), ("c2023.txt", 1, row("C1"), day[3])], backlog[1]]
    for n, parts in enumerate((backlog, late), 1):
        for part in parts:
            spark.createDataFrame(part, streams.EXTRACT_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        lines = streams.extract_line_stream(spark, landing)
        streams.start_extract_ingest(lines, rules, table, table + "_progress").awaitTermination()
        streams.start_institution_stats(lines, rules, table + "_stats", table + "_stats_progress").awaitTermination()
        for progress in ("_progress", "_stats_progress"):
            assert sum(f.isdigit() for f in os.listdir(table + progress + "/commits")) == n
        want = ["A1", "B1", "C1", "C2"] if n == 2 else ["A1", "B1"]
        if n == 2:
            want = sorted([*want, "A1"])  # the same delivery's next part
        assert sorted(r.student_id for r in streams.read_streamed_fact(spark, table).collect()) == want
        assert [r.n for r in streams.current_institution_stats(spark, table + "_stats").collect()] == [len(want)]
    skipped = sorted((r.file_name, r.status) for r in spark.read.parquet(table + "_skipped").collect())
    assert skipped == [("a2023.txt", "already_loaded"), ("b2023.txt", "already_loaded"), ("d2023.csv", "ignored")]


def test_a_large_file_is_parsed_by_several_tasks(spark):
    """A made-up extract file stored as one block, of which other splits are empty."""
    landing, table = scratch_path(spark, "landing"), scratch_path(spark, "facts")
    rules = spark.createDataFrame(
        [], "rule_order long, when_institution string, when_municipality string, set_column string, set_value string")
    text = F.concat_ws(";", F.sha2(F.col("id").cast("string"), 256), F.lit("UNIVERSIDAD"), F.lit("150"))
    lines = spark.range(150001).select(
        F.lit("a2023.txt").alias("file_name"), F.col("id").alias("line_no"),
        F.when(F.col("id") == 0, HEADER).otherwise(text).alias("line"), F.lit(dt.datetime(2024, 1, 1)).alias("delivered_at"))
    lines.coalesce(1).write.parquet(landing)
    spark.conf.set("spark.sql.files.openCostInBytes", "64k")
    try:
        streams.start_extract_ingest(
            streams.extract_line_stream(spark, landing), rules, table, table + "_progress").awaitTermination()
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")
    by_task = spark.read.parquet(table).groupBy(F.input_file_name()).count().collect()
    assert sum(r["count"] for r in by_task) == 150000
    assert max(r["count"] for r in by_task) < 75000
