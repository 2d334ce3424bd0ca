"""Short codes for vectors: each part becomes the number of its codebook entry.

A codebook is trained for every part position by k-means in whole numbers.
Between rounds each part of a vector keeps its nearest entries in order, each
with a distance that it cannot be nearer than, and one such distance for all
entries not kept. When the entries have moved, a part is compared with its own
entry and with those of its neighbours that may have come nearer; only where
the last distance does not hold either are all entries compared. How many
neighbours are kept follows from how many the round before needed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from examlens.llm.round_tables import TOTALS, RoundTable, packed, totals, unpacked, with_totals

#: Room for the rounding of distances, as a part of them.
ROUNDING = 1e-6
#: Part of the vectors' parts that the neighbours kept should be enough for.
SERVED = 0.98
#: Vectors whose distances to all entries are held at once.
SLICE = 512


@dataclass
class Neighbours:
    """State of the parts of some vectors (vectors by part positions)."""

    entry: np.ndarray  # number of the own entry
    distance: np.ndarray  # to it, when last computed, and what it may have moved since
    near: np.ndarray  # numbers of the next nearest entries, in order
    bound: np.ndarray  # what each of them is at least away; last, all others

    @classmethod
    def join(cls, states: list[Neighbours]) -> Neighbours:
        return cls(*(np.concatenate(c) for c in zip(*((s.entry, s.distance, s.near, s.bound) for s in states))))


def compare_all(parts: np.ndarray, books: np.ndarray, kept: int) -> Neighbours:
    """State of parts (vectors, positions, components) compared with all entries."""
    square = np.zeros((*parts.shape[:2], books.shape[1]), np.int64)
    for c in range(parts.shape[2]):
        square += (parts[:, :, None, c] - books[None, :, :, c]) ** 2
    order = np.argsort(square, axis=2, kind="stable")[:, :, : kept + 2]
    away = np.sqrt(np.take_along_axis(square, order, 2))
    bound = np.full((*parts.shape[:2], kept + 1), np.inf, np.float32)
    bound[:, :, : away.shape[2] - 1] = away[:, :, 1:] * (1 - ROUNDING)
    near = np.zeros((*parts.shape[:2], kept), np.uint8)
    near[:, :, : min(kept, order.shape[2] - 1)] = order[:, :, 1 : kept + 1]
    return Neighbours(order[:, :, 0].astype(np.uint8), (away[:, :, 0] * (1 + ROUNDING)).astype(np.float32), near, bound)


def follow(parts: np.ndarray, books: np.ndarray, step: np.ndarray, old: Neighbours, kept: int) -> tuple[Neighbours, np.ndarray]:
    """The state after the entries moved by `step` (positions by entries), and
    how many neighbours each part needed; one more than were kept if all
    entries had to be compared."""
    n, positions, had = old.near.shape
    p = np.arange(positions)[None, :]
    bound = old.bound.astype(np.float64)
    bound[:, :, :had] -= step[p[:, :, None], old.near]
    bound[:, :, had] -= step.max(1)
    bound = np.minimum.accumulate(bound[:, :, ::-1], axis=2)[:, :, ::-1] * (1 - ROUNDING)
    distance = (old.distance + step[p, old.entry]) * (1 + ROUNDING)
    entry, near = old.entry.copy(), old.near.copy()

    # Where a neighbour may have come nearer, the own distance is computed first.
    row, pos = np.nonzero(distance >= bound[:, :, 0])
    own = ((parts[row, pos] - books[pos, entry[row, pos]]) ** 2).sum(1)
    distance[row, pos] = np.sqrt(own) * (1 + ROUNDING)
    needed = np.zeros((n, positions), np.int64)
    needed[row, pos] = (distance[row, pos, None] >= bound[row, pos]).sum(1)

    # The own entry and the neighbours needed change places by their distance.
    for depth in range(1, had + 1):
        row, pos = np.nonzero(needed == depth)
        if not len(row):
            continue
        some = np.concatenate([entry[row, pos][:, None], near[row, pos, :depth]], 1)
        square = ((parts[row, pos][:, None] - books[pos[:, None], some]) ** 2).sum(2)
        order = np.lexsort((some, square), axis=1)
        some, away = np.take_along_axis(some, order, 1), np.sqrt(np.take_along_axis(square, order, 1))
        entry[row, pos], distance[row, pos] = some[:, 0], away[:, 0] * (1 + ROUNDING)
        near[row, pos, :depth], bound[row, pos, :depth] = some[:, 1:], away[:, 1:] * (1 - ROUNDING)

    if kept < had:  # the outermost distance now stands for those no longer kept
        bound[:, :, kept] = bound[:, :, kept:].min(2)
    new = Neighbours(entry, distance.astype(np.float32), near[:, :, :kept], bound[:, :, : kept + 1].astype(np.float32))
    row, pos = np.nonzero(needed > had)
    for at in range(0, len(row), SLICE * positions):
        r, q = row[at : at + SLICE * positions], pos[at : at + SLICE * positions]
        square = ((parts[r, q][:, None] - books[q]) ** 2).sum(2)
        order = np.argsort(square, axis=1, kind="stable")[:, : new.near.shape[2] + 2]
        away = np.sqrt(np.take_along_axis(square, order, 1))
        new.entry[r, q], new.distance[r, q] = order[:, 0], away[:, 0] * (1 + ROUNDING)
        new.near[r, q, : order.shape[1] - 1] = order[:, 1 : new.near.shape[2] + 1]
        new.bound[r, q, : order.shape[1] - 1] = away[:, 1:] * (1 - ROUNDING)
    return new, needed


def encode_vectors(
    vectors: DataFrame, first: np.ndarray, parts: int = 16, rounds: int = 2, vector_column: str = "vector"
) -> tuple[DataFrame, np.ndarray]:
    """Train codebooks and encode all vectors.

    The codebook of each of the `parts` positions begins as that part of the
    vectors `first` (256 at most). In each round parts go to the nearest entry,
    the smaller number on ties, and entries move to the floor of their parts'
    mean; entries without parts stay. Then all are assigned once more.

    `vector_column` holds arrays of whole numbers. Rows with NULL, or with a
    vector of another length than those in `first`, are left out. Squared
    distances must fit 63 bits. Returns the other columns with `code` (a byte
    for each part) and `error` (squared distances, summed), which replace
    columns of these names, and the codebooks (parts by entries by components).
    """
    entries, size = first.shape
    if entries > 256 or size % parts:
        raise ValueError("a codebook holds 256 entries at most, and parts must be of equal size")
    width = size // parts
    books = first.astype(np.int64).reshape(entries, parts, width).transpose(1, 0, 2)
    others = [c for c in vectors.columns if c not in (vector_column, "code", "error")]
    source = vectors.where(f"size(`{vector_column}`) = {size}")
    names = [*others, "_vector", "code", "error", "_distance", "_near", "_bound"]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in source.select(*others).schema),
                        "_vector binary, code binary, error long, _distance binary, _near binary, _bound binary",
                        f"{TOTALS} array<long>"])
    table, rows, step = RoundTable(vectors.sparkSession, "vector_codes"), None, None
    had = kept = max(1, entries // 4)

    def assigned(books: np.ndarray, step: np.ndarray | None, had: int, kept: int):
        def assign(batch: pa.RecordBatch) -> tuple[list[pa.Array], np.ndarray]:
            needed = np.zeros(had + 2, np.int64)
            if step is None:
                own = batch.column(vector_column).flatten().to_numpy(zero_copy_only=False).reshape(-1, parts, width)
                own = own.astype(np.int64)
                state = Neighbours.join([compare_all(own[at : at + SLICE], books, kept) for at in range(0, len(own), SLICE)])
            else:
                own = unpacked(batch.column("_vector"), np.int64, parts, width)
                old = Neighbours(
                    unpacked(batch.column("code"), np.uint8, parts), unpacked(batch.column("_distance"), np.float32, parts),
                    unpacked(batch.column("_near"), np.uint8, parts, had), unpacked(batch.column("_bound"), np.float32, parts, had + 1))
                state, depth = follow(own, books, step, old, kept)
                needed = np.bincount(depth.ravel(), minlength=had + 2)
            error = ((own - books[np.arange(parts), state.entry]) ** 2).sum((1, 2))
            slot = (np.arange(parts) * entries + state.entry).ravel()
            order = np.argsort(slot, kind="stable")
            used, at = np.unique(slot[order], return_index=True)
            sums = np.zeros((parts * entries, width + 1), np.int64)
            sums[used, :-1] = np.add.reduceat(own.reshape(-1, width)[order], at, 0)
            sums[:, -1] = np.bincount(slot, minlength=parts * entries)
            columns = [batch.column(c) for c in others] + [
                packed(own), packed(state.entry), pa.array(error), packed(state.distance), packed(state.near), packed(state.bound)]
            return columns, np.concatenate([sums.ravel(), needed])

        return lambda batches: with_totals(batches, assign, names)

    for at in range(rounds + 1):
        rows = table.replace((source if rows is None else rows).mapInArrow(assigned(books, step, had, kept), schema))
        if at == rounds:
            break
        found = totals(rows, parts * entries * (width + 1) + had + 2)
        sums, needed = found[: -had - 2].reshape(parts, entries, width + 1), found[-had - 2 :]
        moved = np.where(sums[:, :, -1:] > 0, sums[:, :, :-1] // np.maximum(1, sums[:, :, -1:]), books)
        step, books = np.sqrt(((moved - books).astype(np.float64) ** 2).sum(2)), moved
        had = kept
        if needed.any():
            kept = min(had, max(1, int(np.searchsorted(np.cumsum(needed), SERVED * needed.sum()))))
    return rows.select(*others, "code", "error"), books
