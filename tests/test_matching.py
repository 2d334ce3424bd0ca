"""Fuzzy matching: exact candidate pruning against brute force."""

from __future__ import annotations

import random

import pytest

from examlens.functions.jaro import jaro
from examlens.operators import matching


def brute_pairs(a_names, b_names, d=0.25, include_equal=True):
    out = set()
    for a in set(a_names):
        for b in set(b_names):
            if not include_equal and a == b:
                continue
            dist = round(jaro(a, b), 12)
            if dist <= d:
                out.add((a, b, dist))
    return out


def names_df(spark, names):
    return spark.createDataFrame([(n,) for n in names], "name string")


def test_pruned_pairs_equal_brute_force(spark):
    rnd = random.Random(7)
    # Made-up program-like names: a few stems with typos, accents and suffixes.
    stems = ["DERECHO", "PSICOLOGIA", "INGENIERIA CIVIL", "MEDICINA", "ADMINISTRACION DE EMPRESAS", "ENFERMERIA", "ZOO"]
    names = set()
    for _ in range(150):
        s = list(rnd.choice(stems))
        for _ in range(rnd.randint(0, 3)):
            op = rnd.random()
            i = rnd.randrange(len(s))
            if op < 0.3:
                s[i] = rnd.choice("AEIOUÁÉÍÓÚÑ")
            elif op < 0.6 and i + 1 < len(s):
                s[i], s[i + 1] = s[i + 1], s[i]
            elif op < 0.8:
                s.insert(i, rnd.choice("XYZ "))
            else:
                s.append(rnd.choice([" (VIRTUAL)", " ", "S", " NOCTURNO"]))
        names.add("".join(s))
    names = sorted(names) + ["", "A", "AB"]
    half = names[: len(names) // 2]
    got = {tuple(r) for r in matching.similar_name_pairs(names_df(spark, half), names_df(spark, names)).collect()}
    assert got == brute_pairs(half, names)
    self_df = names_df(spark, names)
    got2 = {tuple(r) for r in matching.similar_name_pairs(self_df, self_df, include_equal=False).collect()}
    assert got2 == brute_pairs(names, names, include_equal=False)


def test_best_join_ties_and_nulls(spark):
    left = spark.createDataFrame([("ABCD", 1.0), ("MARTHA", 2.0), (None, 3.0), ("  derecho ", 4.0), ("ZZZ", 5.0)], "program string, mean_a double")
    right = spark.createDataFrame(
        [("ABCY", 1.0), ("ABCX", 2.0), ("MARHTA", 3.0), ("MARTHA ", 4.0), ("DERECHO Y CIENCIAS POLITICAS", 5.0), (None, 6.0)],
        "matched_program string, mean_b double",
    )
    got = {r.program: (r.matched_program, r.distance) for r in matching.fuzzy_best_join(left, right, "program", "matched_program", ["program"]).collect()}
    assert got["ABCD"][0] == "ABCX"
    assert got["MARTHA"] == ("MARTHA ", 0.0)
    assert got["  derecho "] == ("DERECHO Y CIENCIAS POLITICAS", 0.25)
    assert set(got) == {"ABCD", "MARTHA", "  derecho "}


def test_empty_side(spark):
    left = spark.createDataFrame([("ABCD", 1.0)], "program string, mean_a double")
    right = spark.createDataFrame([], "matched_program string, mean_b double")
    assert matching.fuzzy_best_join(left, right, "program", "matched_program", ["program"]).collect() == []


@pytest.mark.parametrize("d", [0.1, 0.25, 0.4])
def test_thresholds(spark, d):
    names = ["PSICOLOGIA", "SOCIOLOGIA", "PSICOLOGÍA", "DERECHO", "DERECHO Y CIENCIAS POLITICAS", "MEDICINA", "MEDICINAS"]
    df = names_df(spark, names)
    got = {tuple(r) for r in matching.similar_name_pairs(df, df, d).collect()}
    assert got == brute_pairs(names, names, d)
