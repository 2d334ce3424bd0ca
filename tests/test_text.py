"""Text keys, labels, titles and predicates. Names are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from examlens.functions.patterns import contains_pattern, is_valid_regex, regex_flag
from examlens.functions.text import name_key, short_label, spelling_key, title_case


def test_short_labels(spark):
    cases = [
        ("UNIVERSIDAD DE LA SIERRA ALTA SEDE NORTE", "SIERRA ALTA SEDE"),
        ("UNIVERSIDAD DE LA SIERRA ALTA SEDE SUR", "SIERRA ALTA SEDE"),
        ("UNIVERSIDAD DEL LAGO", "DEL LAGO"),
        ("FUNDACIÓN DE ARTES", "FUNDACIÓN ARTES"),
        (" escuela  de Mar Mar ", "Mar Mar"),
        ("ESCUELA DE LA UNIVERSIDAD", "ESCUELA DE LA"),
        ("\tINSTITUTO\nDE  PAZ\r", "PAZ"),
    ]
    df = spark.createDataFrame(cases, "name string, want string")
    got = df.select("want", short_label("name").alias("got")).collect()
    assert all(r.got == r.want for r in got), got


def test_title_case_and_keys(spark):
    df = spark.createDataFrame(
        [("ESPAÑOL-INGLÉS (VIRTUAL)", "Español-Inglés (Virtual)"), ("ing. 3d  o'neil", "Ing. 3D  O'Neil"), (None, None)],
        "p string, want string",
    )
    rows = df.select("want", title_case("p").alias("got")).collect()
    assert [r.got for r in rows] == [r.want for r in rows]
    keys = spark.createDataFrame([(" \tpsicología\r\n",), ("  Fundación   del  Mar ",)], "p string").select(
        name_key("p").alias("k"), spelling_key("p").alias("s")
    ).collect()
    assert keys[0].k == "PSICOLOGÍA"
    assert keys[1].s == "FUNDACIÓN DEL MAR"


def test_search_pattern_wildcards_and_literals(spark):
    names = ["PSICOLOGIA", "ING. 100% VIRTUAL", "A_B", "AXB", "C:\\RUTA", "O'NEIL", None]
    df = spark.createDataFrame([(n,) for n in names], "p string")

    def hits(search):
        return sorted(r.p for r in df.where(contains_pattern(F.col("p"), F.lit(search))).collect())

    assert hits("psico") == ["PSICOLOGIA"]
    assert hits("%") == sorted(n for n in names if n is not None)
    assert hits("A_B") == sorted(["A_B", "AXB"])
    assert hits("\\") == ["C:\\RUTA"]
    assert hits("O'") == ["O'NEIL"]
    assert hits("") == sorted(n for n in names if n is not None)


def test_highlight_regex(spark):
    df = spark.createDataFrame([("Álamos del Sur",), ("ALAMOS",), (None,)], "i string")
    rows = df.select(
        regex_flag(F.col("i"), "ál").alias("accent"),
        regex_flag(F.col("i"), "").alias("empty"),
        regex_flag(F.col("i"), None).alias("none"),
    ).collect()
    assert [r.accent for r in rows] == [True, False, False]
    assert [r.empty for r in rows] == [True, True, False]
    assert [r.none for r in rows] == [False, False, False]
    v = spark.createDataFrame([("(",), ("ALTO.",), ("[a-",), ("",)], "h string").select(is_valid_regex("h").alias("ok"))
    assert [r.ok for r in v.collect()] == [False, True, False, True]
