import hashlib

import numpy as np
import pytest

from examlens.llm import queries
from examlens.llm.vector_codes import compare_all, encode_vectors, follow


def brute(vectors, first, parts, rounds):
    cut = vectors.reshape(len(vectors), parts, -1)
    books = first.reshape(len(first), parts, -1).transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        away = ((cut[:, :, None] - books[None]) ** 2).sum(3)
        code = away.argmin(2)
        if turn < rounds:
            for p in range(parts):
                for e in range(len(first)):
                    own = cut[code[:, p] == e, p]
                    if len(own):
                        books[p, e] = own.sum(0) // len(own)
    return code, away.min(2).sum(1), books


@pytest.mark.parametrize("entries, rounds", [(40, 5), (1, 1), (3, 2), (5, 0)])
def test_same_as_comparing_all(spark, entries, rounds):
    rng = np.random.default_rng(entries)
    vectors = rng.integers(-60, 60, (900, 12))
    vectors[50:200] = vectors[7]
    first = vectors[:entries].copy()
    first[-1] = first[0]  # equal entries: the smaller number wins
    rows = [(i, v, "a") for i, v in enumerate(vectors.tolist())] + [(901, None, "b"), (902, [1] * 5, None), (903, [], None)]
    table = spark.createDataFrame(rows, "id long, vector array<long>, code string").repartition(3)
    got, books = encode_vectors(table, first, parts=4, rounds=rounds)
    code, error, expected = brute(vectors, first, 4, rounds)
    assert np.array_equal(books, expected) and got.columns == ["id", "code", "error"]
    assert {(r[0], bytes(r[1]), r[2]) for r in got.collect()} == {
        (i, bytes(c), e) for i, (c, e) in enumerate(zip(code.astype(np.uint8), error.tolist()))}


def test_few_neighbours_are_enough():
    rng = np.random.default_rng(3)
    parts = rng.integers(-200, 200, (2000, 2, 4))
    books = rng.integers(-200, 200, (2, 64, 4))
    state, kept = compare_all(parts, books, 16), 16
    for _ in range(4):
        moved = books + rng.integers(-4, 5, books.shape)
        step, books = np.sqrt(((moved - books) ** 2).sum(2)), moved
        state, needed = follow(parts, books, step, state, 8)
        assert np.array_equal(state.entry, ((parts[:, :, None] - books[None]) ** 2).sum(3).argmin(2))
        assert (needed == 0).mean() > 0.4 and (needed > kept).mean() < 0.05
        kept = 8


def test_no_vectors(spark):
    none = spark.createDataFrame([], "id long, vector array<long>")
    assert encode_vectors(none, np.zeros((0, 32), np.int64))[0].collect() == []


def test_codes_of_a_table(spark, tmp_path):
    rng = np.random.default_rng(9)
    values = rng.normal(0, 0.3, (150, 64)).astype(np.float32)
    label = [None if i % 5 == 0 else i % 4 for i in range(150)]
    rows = [(i, v, label[i]) for i, v in enumerate(values.tolist())] + [(171, None, 1), (172, [float("inf")] * 64, None)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = sorted(tuple(r) for r in queries.compressed_vectors(spark, str(tmp_path)).collect())
    vectors = np.floor(values.astype(float) * 256).astype(np.int64)
    code, error, books = brute(vectors, vectors[:64], 16, 2)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = {x: int(sum(e for e, y in zip(error, label) if x == y)) for x in set(label)}
    assert got == [(i, "".join(f"{c:02x}" for c in code[i]), int(error[i]), by_label[label[i]], digest) for i in range(150)]
