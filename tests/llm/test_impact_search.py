import numpy as np
import pytest
from pyspark.sql import functions as F

from examlens.llm import impact_search
from examlens.llm.impact_search import ImpactIndex, top_k, whole_numbers


def brute(rows, k):
    """rows: id and whole numbers; queries are the ids divisible by 5."""
    out = set()
    for q, x in rows:
        if q % 5 == 0:
            best = sorted((-sum(a * b for a, b in zip(x, y)), i) for i, y in rows if i != q and len(x) == len(y))[:k]
            out |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    return out


@pytest.mark.parametrize("block", [40, 16_384])
def test_same_as_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(impact_search, "BLOCK_ROWS", block)
    monkeypatch.setattr(impact_search, "QUERY_ROWS", 7)
    rng = np.random.default_rng(4)
    rows = [(i, [float(v) for v in rng.normal(0, 0.2, 12)]) for i in range(150)]
    rows += [(200 + i, rows[i][1]) for i in range(40)]  # ties
    rows += [(300, [0.0] * 12), (305, [0.5] * 3), (306, [-0.5] * 3)]
    odd = [(401, None), (402, [None] * 12), (403, [float("nan")] * 12), (404, [float("inf")] * 12), (405, []), (None, rows[0][1])]
    table = spark.createDataFrame(rows + odd, "id long, vector array<float>").withColumn("vector", whole_numbers(F.col("vector")))
    got = {tuple(r) for r in top_k(table, table.where("id % 5 = 0"), k=6).collect()}
    exact = [(i, np.floor(1024 * np.array(v, np.float32).astype(float)).astype(int).tolist()) for i, v in rows]
    assert got == brute(exact, 6)


def test_stops_early_without_losing_members():
    rng = np.random.default_rng(1)
    centres = rng.normal(0, 120, (40, 32))
    rows = (centres[np.arange(8000) % 40] + rng.normal(0, 30, (8000, 32))).astype(np.int64)
    index, own = ImpactIndex(rows), np.zeros(8000, bool)
    for q in range(0, 8000, 400):
        possible = index.search(rows[q].astype(float), 10, own)
        assert set(np.argsort(-(rows @ rows[q]), kind="stable")[:10]) <= set(possible)
        assert len(possible) < 2000


def test_no_vectors(spark):
    none = spark.createDataFrame([], "id long, vector array<long>")
    assert top_k(none, none).collect() == []
