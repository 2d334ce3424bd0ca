import hashlib

import numpy as np

from examlens.llm import queries
from examlens.llm.centroids import cluster_vectors, nearest


def brute(vectors, centroids, rounds):
    def assign():
        return ((vectors[:, None] - centroids[None]) ** 2).sum(2)

    centroids = centroids.copy()
    for _ in range(rounds):
        cluster = assign().argmin(1)
        for j in range(len(centroids)):
            if (cluster == j).any():
                centroids[j] = vectors[cluster == j].sum(0) // (cluster == j).sum()
    away = assign()
    return away.argmin(1), away.min(1), centroids


def numbers(rng, rows, size):
    centres = rng.integers(-300, 300, (12, size))
    return centres[rng.integers(0, 12, rows)] + rng.integers(-90, 90, (rows, size))


def test_same_as_comparing_all(spark):
    rng = np.random.default_rng(2)
    vectors = numbers(rng, 600, 9)
    vectors[100:180] = vectors[3]  # copies
    first = np.concatenate([vectors[:5], vectors[3:4], [[9000] * 9]])  # two equal centroids, one far from all
    rows = [(i, v, "x", i) for i, v in enumerate(vectors.tolist())] + [(None, [1] * 9, None, None), (901, None, "", 1), (902, [1, 2], "", 1)]
    table = spark.createDataFrame(rows, "id long, vector array<long>, note string, cluster long").repartition(5)
    got, final = cluster_vectors(table, first, rounds=6)
    assert got.columns == ["id", "note", "cluster", "distance"]
    cluster, away, centroids = brute(np.concatenate([vectors, [[1] * 9]]), first, 6)
    assert np.array_equal(final, centroids)
    ids = [*range(600), None]
    assert {tuple(r) for r in got.select("id", "cluster", "distance").collect()} == set(zip(ids, cluster.tolist(), away.tolist()))


def test_bounds_save_most_distances():
    rng = np.random.default_rng(5)
    vectors = numbers(rng, 4000, 16)
    history = [vectors[:8].copy()]
    state = np.zeros(4000, np.int64), np.zeros((4000, 8)), np.zeros((4000, 8), np.int16)
    computed = []
    for _ in range(12):
        cluster, some = nearest(vectors, history, *state)
        computed.append(some)
        assert np.array_equal(cluster, ((vectors[:, None] - history[-1][None]) ** 2).sum(2).argmin(1))
        history.append(np.array([vectors[cluster == j].sum(0) // max(1, (cluster == j).sum()) for j in range(8)]))
        state = cluster, *state[1:]
    assert computed[0] == 32_000 and sum(computed[6:]) < 0.2 * 6 * 32_000


def test_no_vectors(spark):
    none = spark.createDataFrame([], "id long, vector array<long>")
    assert cluster_vectors(none, np.zeros((0, 4), np.int64))[0].collect() == []


def test_clusters_of_a_table(spark, tmp_path):
    rng = np.random.default_rng(7)
    values = rng.normal(0, 0.3, (70, 64)).astype(np.float32)
    rows = [(i, v, i % 3) for i, v in enumerate(values.tolist())]
    rows += [(71, None, 1), (72, [float("nan")] * 64, 1), (73, [0.1] * 3, None), (74, [None] * 64, None)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = sorted(tuple(r) for r in queries.vector_clusters(spark, str(tmp_path)).collect())
    vectors = np.floor(values.astype(float) * 1024).astype(np.int64)
    drawn = sorted(range(70), key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:8]
    cluster, away, centroids = brute(vectors, vectors[drawn], 10)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    assert got == [(i, c, d, int(away[cluster == c].sum()), int(away.sum()), digest[c])
                   for i, (c, d) in enumerate(zip(cluster.tolist(), away.tolist()))]
