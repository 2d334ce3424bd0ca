"""The index of name pieces against testing every search with every name."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from examlens.functions.patterns import contains_pattern
from examlens.operators.search import search_names


def test_same_as_testing_all_names(spark):
    rnd = random.Random(3)
    words = ["DERECHO", "Español-Inglés", "QUÍMICA", "a\\b", "50%", "x_y", "it's", "𝔄ß", "ING.", "Y"]
    names = ["", " ", None, "ab", *{" ".join(rnd.sample(words, rnd.randint(1, 4))) for _ in range(150)}]
    searches = ["", "%", "_", "___", "%%a", "a_", "\\", "'", "química", "ing. y", "e%o", "_erech", "ñol", "ss", "𝔄", "zzz", "d%zzz", None]
    searches += [n[i : i + rnd.randint(1, 9)] for n in names if n for i in [rnd.randrange(len(n))]]
    asked = spark.createDataFrame([(s, i) for i, s in enumerate(searches)], "search string, n int")
    known = spark.createDataFrame([(n,) for n in names + names[:9]], "name string")
    every = asked.select("search").distinct().crossJoin(known.distinct()).where(contains_pattern(F.col("name"), F.col("search")))
    got = [tuple(r) for r in search_names(asked, known, "search", "name").collect()]
    assert len(got) == len(set(got)) and set(got) == {tuple(r) for r in every.collect()}
