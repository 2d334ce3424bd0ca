"""Exact top-k search by inner product over an impact-ordered index.

Vectors of whole numbers are indexed in blocks. For each dimension a block
lists its vectors by quantised component. A query takes the postings of all
dimensions in order of falling impact (its own component times the quantised
one) and adds them up. Whatever a vector has not been met in can add no more
than the impact reached, which bounds its score from above; the scores of the
best vectors so far, computed in full, bound the k-th best from below. A block
is left when few vectors can still be members; these are scored in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of one index block, about, and queries answered together.
BLOCK_ROWS, QUERY_ROWS = 16_384, 1_024
#: Components that differ only in so many low bits have the same impact.
QUANTUM_BITS = 3
ROUNDS = 16


class ImpactIndex:
    """One block of vectors (rows of whole numbers)."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype(np.float64)  # whole numbers up to 2**53 stay exact
        level = (vectors >> QUANTUM_BITS).T
        self.order = np.argsort(level, axis=1, kind="stable").astype(np.int32)
        self.level = np.take_along_axis(level, self.order, axis=1)

    def search(self, query: np.ndarray, k: int, own: np.ndarray) -> np.ndarray:
        """Rows that may be among the k best (all that are, ties included).
        `own` marks rows that do not take part."""
        rows, dims = self.vectors.shape
        if rows <= 4 * k:
            return np.flatnonzero(~own)
        low = self.level << QUANTUM_BITS
        top = low + ((1 << QUANTUM_BITS) - 1)
        # Postings of a dimension, read in order of falling impact.
        falling = [(query[d] * top[d][::-1], self.order[d][::-1]) if query[d] > 0 else (query[d] * low[d], self.order[d])
                   for d in np.flatnonzero(query)]
        if not falling:
            return np.flatnonzero(~own)
        highest, lowest = max(i[0] for i, _ in falling), min(i[-1] for i, _ in falling)
        total, met, done = np.zeros(rows), np.zeros(rows), [0] * len(falling)
        for reached in np.linspace(highest, lowest, ROUNDS + 1)[1:]:
            reached = np.floor(reached)
            ids, impacts = [], []
            for j, (impact, order) in enumerate(falling):
                stop = int(np.searchsorted(-impact, -reached, "right"))
                ids.append(order[done[j] : stop])
                impacts.append(impact[done[j] : stop])
                done[j] = stop
            ids = np.concatenate(ids)
            total += np.bincount(ids, np.concatenate(impacts), rows)
            met += np.bincount(ids, minlength=rows)
            most = total + (len(falling) - met) * reached
            most[own] = -np.inf
            best = np.argpartition(-most, 2 * k)[: 2 * k]
            scores = self.vectors[best] @ query
            scores[own[best]] = -np.inf
            possible = np.flatnonzero(most >= np.partition(scores, -k)[-k])
            if len(possible) <= max(8 * k, rows // 32):
                return possible
        return possible

    def best(self, query: np.ndarray, k: int, own: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows; of equal scores the smaller id."""
        query = query.astype(np.float64)
        rows = self.search(query, k, own)
        scores = self.vectors[rows] @ query
        first = np.lexsort((ids[rows], -scores))[:k]
        return ids[rows[first]], scores[first].astype(np.int64)


def whole_numbers(vector: Column, scale: int = 1024) -> Column:
    """floor(scale * x) of each component; NULL for a vector that is NULL,
    empty, or has a component that is NULL or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _packed(vectors: DataFrame, blocks: int, block: str) -> DataFrame:
    """Gather vectors in `blocks` blocks by a hash of their id."""
    number = F.pmod(F.xxhash64("id"), F.lit(blocks)).alias(block)
    return vectors.groupBy("size", number).agg(F.collect_list(F.struct("id", "vector")).alias(f"{block}_rows"))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k highest inner products of every query with all vectors but itself.

    Both inputs have `id` (long) and `vector` (array of whole numbers, as
    `whole_numbers` makes them); rows with a NULL in either take no part, and
    only vectors of equal length are compared. Returns `query_id`, `rank` from
    1, `id` and `score`; ties go to the smaller id. Rows that share an id are
    vectors of their own, but none is found for a query of its id. Every block of
    vectors meets every block of queries; a task indexes a block once for all
    queries that it has for it.
    """
    def sized(table):
        return table.where("id IS NOT NULL AND vector IS NOT NULL").select("id", "vector", F.size("vector").alias("size"))

    vectors, queries = sized(vectors), sized(queries)
    blocks = max(1, -(-vectors.count() // BLOCK_ROWS))
    query_blocks = max(1, -(-queries.count() // QUERY_ROWS))
    spread = _packed(queries, query_blocks, "asked").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    met = _packed(vectors, blocks, "block").join(spread, ["size", "block"])

    def unpacked(rows):
        ids = rows.field("id").to_numpy()
        return ids, rows.field("vector").flatten().to_numpy().reshape(len(ids), -1)

    def answers(batches):
        held = None
        for batch in batches:
            for size, block, indexed, asked in zip(*(batch.column(c) for c in ("size", "block", "block_rows", "asked_rows"))):
                if held != (size, block):
                    held, (ids, rows) = (size, block), unpacked(indexed.values)
                    index = ImpactIndex(rows)
                out = []
                for query_id, query in zip(*unpacked(asked.values)):
                    found, scores = index.best(query, k, ids == query_id, ids)
                    out.append((np.full(len(found), query_id), found, scores))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["query_id", "id", "score"])

    found = met.select("size", "block", "block_rows", "asked_rows").mapInArrow(answers, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
