"""Clusters of vectors around moving centroids (k-means), in whole numbers.

Most distances need not be computed anew in each round. For every vector and
centroid the distance last computed is kept with the number of its round, and
so are all former places of the centroids. Since then the distance can have
changed by no more than the way from the centroid's place of that round to its
place now. That way in a straight line is never longer than the sum of the
steps in between, so the bounds stay narrow. What they leave open is computed
in whole numbers, so results equal those of comparing all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from examlens.llm.round_tables import TOTALS, RoundTable, packed, totals, unpacked, with_totals

#: Room for the rounding of distances, as a part of them.
ROUNDING = 1e-9


def nearest(
    vectors: np.ndarray, history: list[np.ndarray], cluster: np.ndarray, distance: np.ndarray, seen: np.ndarray
) -> tuple[np.ndarray, int]:
    """Move each vector to its nearest centroid, the smaller number on ties.

    `history` holds the centroids of all rounds. `distance` and `seen` (vectors
    by centroids) are the distances last computed and their rounds, and are
    brought up to date. Returns the clusters and how many distances were computed.
    """
    now, rows = len(history) - 1, np.arange(len(vectors))
    squares = np.full(distance.shape, np.iinfo(np.int64).max)

    def compute(wanted: np.ndarray) -> None:
        for j in range(wanted.shape[1]):
            at = np.flatnonzero(wanted[:, j])
            apart = vectors[at] - history[now][j]
            squares[at, j] = np.einsum("ij,ij->i", apart, apart)
            distance[at, j] = np.sqrt(squares[at, j])
            seen[at, j] = now

    if now == 0:
        compute(np.ones(distance.shape, bool))
        return squares.argmin(1), distance.size
    way = np.array([np.sqrt(((history[now] - then).astype(np.float64) ** 2).sum(1)) for then in history])

    def possible() -> np.ndarray:
        """Centroids that may be as near as the vector's own."""
        slack = way[seen, np.arange(distance.shape[1])]
        own = distance[rows, cluster] + slack[rows, cluster]
        near = (distance - slack) * (1 - ROUNDING) <= own[:, None] * (1 + ROUNDING)
        near[rows, cluster] = False
        return near

    own = np.zeros(distance.shape, bool)
    own[rows, cluster] = possible().any(1)
    compute(own)  # the own distance first: known exactly, it rules out more
    others = possible()
    others[~own.any(1)] = False
    compute(others)
    return np.where(own.any(1), squares.argmin(1), cluster), int(own.sum() + others.sum())


def cluster_vectors(
    vectors: DataFrame, centroids: np.ndarray, rounds: int = 10, vector_column: str = "vector"
) -> tuple[DataFrame, np.ndarray]:
    """Assign vectors to the nearest centroid and move the centroids to the
    floor of their vectors' mean, `rounds` times; then assign once more.

    `vector_column` holds arrays of whole numbers. Rows with NULL, or with a
    vector of another length than the centroids, are left out. A centroid
    without vectors stays. Squared distances must fit 63 bits. Returns the
    other columns with `cluster` and `distance` (squared), which replace columns
    of these names, and the final centroids.

    The centroids are all that passes through the driver. Vectors are never
    grouped: tasks add up their own, so the size of a cluster does not matter.
    """
    k, size = centroids.shape
    others = [c for c in vectors.columns if c not in (vector_column, "cluster", "distance")]
    source = vectors.where(f"size(`{vector_column}`) = {size}")
    kept = source.select(*others).schema
    names = [*others, "_vector", "cluster", "distance", "_distances", "_seen"]
    table, rows, history = RoundTable(vectors.sparkSession, "clusters"), None, [centroids.astype(np.int64)]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept),
                        "_vector binary, cluster int, distance long, _distances binary, _seen binary", f"{TOTALS} array<long>"])

    def step(history: list[np.ndarray], last: bool):
        def assign(batch: pa.RecordBatch) -> tuple[list[pa.Array], np.ndarray]:
            if len(history) == 1:
                own = batch.column(vector_column).flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(np.int64)
                cluster, distance = np.zeros(len(own), np.int64), np.zeros((len(own), k))
                seen = np.zeros((len(own), k), np.int16)
            else:
                own = unpacked(batch.column("_vector"), np.int64, size)
                cluster = batch.column("cluster").to_numpy().astype(np.int64)
                distance = unpacked(batch.column("_distances"), np.float64, k).copy()
                seen = unpacked(batch.column("_seen"), np.int16, k).copy()
            cluster, _ = nearest(own, history, cluster, distance, seen)
            apart = own - history[-1][cluster] if last else np.zeros((len(own), 0), np.int64)
            sums = np.zeros((k, size + 1), np.int64)
            for j in range(k):
                sums[j] = [*own[cluster == j].sum(0), (cluster == j).sum()]
            columns = [batch.column(c) for c in others] + [
                packed(own), pa.array(cluster, pa.int32()), pa.array((apart**2).sum(1)), packed(distance), packed(seen)]
            return columns, sums.ravel()

        return lambda batches: with_totals(batches, assign, names)

    for at in range(rounds + 1):
        rows = table.replace((source if rows is None else rows).mapInArrow(step(history, at == rounds), schema))
        if at < rounds:
            sums = totals(rows, k * (size + 1)).reshape(k, size + 1)
            moved = sums[:, :-1] // np.maximum(1, sums[:, -1:])
            history = [*history, np.where(sums[:, -1:] > 0, moved, history[-1])]
    return rows.select(*others, "cluster", "distance"), history[-1]
