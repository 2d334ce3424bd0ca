"""Which names can be similar: an index of the characters they hold.

A pair of names lies within Jaro distance D only if the number m of matched
characters reaches `m/|a| + m/|b| >= 2 - 3D`, and a pair matches no more
characters than it shares. So names are grouped into blocks of alike lengths
and characters, each with the largest count of every character. Two blocks
whose largest counts share too little hold no similar pair and never meet.
Where blocks meet, the pairs that share enough characters are told from their
counts, the characters that match within the distance's window are counted for
all of them at once, and what is left gets its distance.
"""

from __future__ import annotations

import numpy as np

from examlens.functions.jaro import DISTANCE_DIGITS, jaro

#: Characters are counted in so many classes, by code point. Those that share
#: a class can only make a pair look closer than it is.
CLASSES = 64
#: Names of a block, at most.
BLOCK_NAMES = 128
#: Longest name whose matches are counted in one machine word.
WORD = 64
_ROOM = 1e-9


def code_points(names: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the names, one row each, and their lengths. Rows end in -1."""
    length = np.fromiter(map(len, names), np.int64, len(names))
    codes = np.full((len(names), max(1, length.max(initial=0))), -1, np.int64)
    codes[np.arange(codes.shape[1]) < length[:, None]] = np.frombuffer(
        "".join(names).encode("utf-32-le", "surrogatepass"), np.uint32)
    return codes, length


def character_counts(codes: np.ndarray) -> np.ndarray:
    """How often each name has a character of each class."""
    row, at = np.nonzero(codes >= 0)
    slot = row * CLASSES + codes[row, at] % CLASSES
    return np.bincount(slot, minlength=len(codes) * CLASSES).reshape(-1, CLASSES)


def name_blocks(names: list[str]) -> list[np.ndarray]:
    """Numbers of the names in each block. Names are halved where their lengths
    or their counts of some character differ most, until they fit."""
    codes, length = code_points(names)
    traits = np.column_stack([length, character_counts(codes)])
    done, left = [], [np.arange(len(names))] if names else []
    while left:
        some = left.pop()
        if len(some) <= BLOCK_NAMES:
            done.append(some)
        else:
            own = traits[some]
            some = some[np.argsort(own[:, own.var(0).argmax()], kind="stable")]
            left += [some[: len(some) // 2], some[len(some) // 2 :]]
    return done


def block_summary(names: list[str]) -> np.ndarray:
    """A block's least and greatest length and its largest count of each class."""
    codes, length = code_points(names)
    return np.concatenate([[length.min(), length.max()], character_counts(codes).max(0)])


def blocks_that_meet(left: np.ndarray, right: np.ndarray, max_distance: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of summaries (rows of `left` and `right`) whose blocks may hold a
    pair of similar names."""
    need, found = 2 - 3 * max_distance - _ROOM, []
    for at, (least, most, *counts) in enumerate(left):
        shared = np.minimum(right[:, 2:], counts).sum(1)
        part = np.minimum(1, shared / max(1, least)) + np.minimum(1, shared / np.maximum(1, right[:, 0]))
        apart = np.maximum(right[:, 0] - most, least - right[:, 1])  # a gap between the lengths
        longer = np.where(right[:, 0] > most, right[:, 0], least)
        near = np.flatnonzero((part >= need) & (1 + np.where(apart > 0, 1 - apart / np.maximum(1, longer), 1) >= need))
        found.append((np.full(len(near), at), near))
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, int),) * 2


def _distances(
    left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray, length_a: np.ndarray, length_b: np.ndarray,
    need: float, floor_transpositions: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Which of the pairs `a`, `b` match enough characters, and their distances.

    `left` and `right` hold the code points of names of up to 64 characters,
    and the lengths are those of each pair. A bit stands for a character of a
    name. Each character of the left name takes the first equal one in its
    window that is still free.
    """
    alphabet, one, none = np.unique(np.concatenate([left.ravel(), right.ravel()])), np.uint64(1), np.uint64(0)
    left, right = np.searchsorted(alphabet, left).T.copy(), np.searchsorted(alphabet, right).T
    places = np.zeros((len(alphabet), right.shape[1]), np.uint64)  # where each right name has a character
    for at, characters in enumerate(right):
        places[characters, np.arange(right.shape[1])] |= np.uint64(1 << at)
    places[alphabet == -1] = 0  # stands behind the end of shorter names
    window = np.maximum(np.maximum(length_a, length_b) // 2 - 1, 0)
    within = (one << (window + 1).astype(np.uint64)) - one
    free, hits = np.full(len(a), ~none), np.zeros(len(a), np.uint64)
    for at, characters in enumerate(left):
        equal = places[characters[a], b] & within & free
        first = equal & (~equal + one)
        free ^= first
        hits |= (first != none).astype(np.uint64) << np.uint64(at)
        within = (within << one) | (window > at)
    matched = np.bitwise_count(hits).astype(np.int64)
    near = np.flatnonzero((matched > 0) & (matched / length_a + matched / length_b >= need))
    # The matched characters of both names in order: at how many places do they differ?
    a, b, taken, hits, matched = a[near], b[near], ~free[near], hits[near], matched[near]
    differ = np.zeros(len(near), np.int64)
    for at, characters in enumerate(left):
        hit = (hits >> np.uint64(at)) & one
        first = taken & (~taken + one) & (~hit + one)
        differ += (hit != none) & (places[characters[a], b] & first == none)
        taken ^= first
    swapped = differ // 2 if floor_transpositions else differ / 2.0
    return near, 1.0 - (matched / length_a[near] + matched / length_b[near] + (matched - swapped) / matched) / 3.0


def similar_pairs(
    left: list[str], right: list[str], max_distance: float, floor_transpositions: bool = False
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs (numbers in `left` and `right`) within the distance, and their
    distances, rounded. Pairs with an empty name are left out."""
    need = 2 - 3 * max_distance - _ROOM
    (codes_a, length_a), (codes_b, length_b) = code_points(left), code_points(right)
    counts_a, counts_b = character_counts(codes_a).astype(np.int16), character_counts(codes_b).astype(np.int16)
    shared = np.zeros((len(left), len(right)), np.int16)
    for c in np.flatnonzero(counts_a.any(0) & counts_b.any(0)):
        shared += np.minimum(counts_a[:, c, None], counts_b[None, :, c])
    per_match = 1 / np.maximum(1, length_a)[:, None] + 1 / np.maximum(1, length_b)[None]
    a, b = np.nonzero((shared > 0) & (shared * per_match >= need))
    short = (length_a[a] <= WORD) & (length_b[b] <= WORD)
    x, y = a[short], b[short]
    near, distance = _distances(
        codes_a[:, :WORD], codes_b[:, :WORD], x, y, length_a[x], length_b[y], need, floor_transpositions)
    long = [jaro(left[i], right[j], floor_transpositions) for i, j in zip(a[~short].tolist(), b[~short].tolist())]
    a, b = np.concatenate([x[near], a[~short]]), np.concatenate([y[near], b[~short]])
    distance = np.array([round(d, DISTANCE_DIGITS) for d in [*distance.tolist(), *long]])
    near = np.flatnonzero(distance <= max_distance)
    return a[near], b[near], distance[near]
