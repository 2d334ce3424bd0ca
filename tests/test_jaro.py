"""Jaro distance against an independent formulation and the fixture values."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from examlens.functions.jaro import jaro, with_jaro_distance


def model(a: str, b: str) -> float:
    """Textbook Jaro written with match flags on both strings."""
    if not a and not b:
        return 0.0
    w = max(max(len(a), len(b)) // 2 - 1, 0)
    fa = [False] * len(a)
    fb = [False] * len(b)
    m = 0
    for i in range(len(a)):
        for j in range(max(0, i - w), min(len(b), i + w + 1)):
            if not fb[j] and a[i] == b[j]:
                fa[i] = fb[j] = True
                m += 1
                break
    if m == 0:
        return 1.0
    sa = [a[i] for i in range(len(a)) if fa[i]]
    sb = [b[j] for j in range(len(b)) if fb[j]]
    t = sum(x != y for x, y in zip(sa, sb)) / 2
    return 1 - (m / len(a) + m / len(b) + (m - t) / m) / 3


FIXTURES = [
    ("MARTHA", "MARHTA", 0.055556),
    ("PSICOLOGIA", "PSICOLOGÍA", 0.066667),
    ("ABCVWXYZ", "CABVWXYZ", 0.0625),
    ("PSICOLOGIA", "SOCIOLOGIA", 0.140741),
    ("DERECHO", "DERECHO Y CIENCIAS POLITICAS", 0.25),
    ("DERECHO", "DERECHO Y RELACIONES INTERNACIONALES", 0.268519),
    ("DERECHO", "MEDICINA", 0.509921),
    ("", "", 0.0),
    ("A", "", 1.0),
]


def test_fixture_distances(spark):
    df = spark.createDataFrame([(a, b) for a, b, _ in FIXTURES] + [(None, "X")], "a string, b string")
    got = {(r.a, r.b): r.distance for r in with_jaro_distance(df, "a", "b").collect()}
    for a, b, want in FIXTURES:
        assert round(got[(a, b)], 6) == want, (a, b, got[(a, b)])
    assert got[(None, "X")] is None


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ABCÉ ñ", max_size=14), st.text(alphabet="ABCÉ ñ", max_size=14))
def test_helper_equals_model(a, b):
    assert abs(jaro(a, b) - model(a, b)) < 1e-12


def test_floor_mode_matches_duckdb_on_ascii(spark):
    import random

    import duckdb

    rnd = random.Random(11)
    pairs = [
        ("".join(rnd.choice("ABCDE ") for _ in range(rnd.randint(1, 12))), "".join(rnd.choice("ABCDE ") for _ in range(rnd.randint(1, 12))))
        for _ in range(400)
    ] + [("ABCVWXYZ", "CABVWXYZ"), ("MARTHA", "MARHTA")]
    con = duckdb.connect()
    want = {(a, b): round(1 - con.execute("select jaro_similarity(?, ?)", [a, b]).fetchone()[0], 9) for a, b in pairs}
    df = spark.createDataFrame(pairs, "a string, b string")
    got = {(r.a, r.b): round(r.distance, 9) for r in with_jaro_distance(df, "a", "b", transpositions="floor").collect()}
    assert got == want
    assert round(jaro("ABCVWXYZ", "CABVWXYZ", floor_transpositions=True), 6) == 0.041667
