"""Reading raw delivered files gives the same rows as the line table.
File contents are made up for the test."""

from __future__ import annotations

import os
import tempfile

from examlens.schema import RAW_COLUMNS


def test_load_from_folder(spark):
    from examlens.plans import jobs

    root = tempfile.mkdtemp(prefix="examlens-folder-")
    folder = os.path.join(root, "deliveries")
    os.makedirs(folder)
    header = ";".join(RAW_COLUMNS)
    with open(os.path.join(folder, "res_2020.txt"), "w", encoding="utf-8") as fh:
        fh.write(header + "\n" + "\n".join(f"S{i};META;DERECHO;1;PORT;UNI A;1;2;3;4;5;{150 + i}" for i in range(5)) + "\n")
    rules = spark.createDataFrame(
        [(1, "UNI A", "PORT", "institution", "UNI A-PORT")],
        "rule_order long, when_institution string, when_municipality string, set_column string, set_value string",
    )
    table = jobs.load_fact_table_from_folder(spark, folder, rules, os.path.join(root, "facts"))
    rows = table.collect()
    assert len(rows) == 5 and {r.institution for r in rows} == {"UNI A-PORT"} and {r.year for r in rows} == {2020}


def test_load_writes_reports_beside_table(spark, sf0001):
    from examlens.plans import jobs

    table = os.path.join(tempfile.mkdtemp(prefix="examlens-load-"), "facts")
    loaded = jobs.load_fact_table(spark, sf0001, table)
    assert loaded.count() > 0
    for suffix in ("_skipped_files", "_quarantine", "_recode_audit"):
        assert os.path.isdir(table + suffix)
    audit = spark.read.parquet(table + "_recode_audit")
    rules = spark.read.parquet(os.path.join(sf0001, "recode_rules.parquet"))
    assert audit.count() == rules.count()
