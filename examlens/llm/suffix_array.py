"""Two-stage sorting of suffixes, with NumPy arrays in place of loops.

Only suffixes smaller than their successors are compared with each other. A
suffix that is larger than its successor is the successor with a character in
front; it takes its place when a scan over the buckets (one for each first
character) comes to that successor.
"""

from __future__ import annotations

import numpy as np


def _eights(text: np.ndarray, depth: int) -> np.ndarray:
    """The eight bytes from each place on, as one little-endian number; zeros
    follow the text."""
    padded = np.append(text, np.zeros(depth + 8, np.uint8))
    return np.ndarray(len(text) + depth, "<u8", padded, strides=(1,))


def _words(text: np.ndarray, at: np.ndarray, stop: np.ndarray, depth: int) -> list[np.ndarray]:
    """The first `depth` bytes from each place as big-endian words, with zeros
    after the string's end, then how many bytes there are."""
    left = np.minimum(stop - at, depth)
    eights, out = _eights(text, depth), []
    for first in range(0, depth, 8):
        unused = 8 * np.clip(8 - (left - first), 0, 8)
        word = eights[at + first].byteswap() >> np.minimum(unused, 63).astype(np.uint64) << np.minimum(unused, 63).astype(np.uint64)
        out.append(np.where(unused == 64, np.uint64(0), word))
    return [*out, left.astype(np.uint64)]


def _smaller_than_next(text: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """For each place whether its suffix is smaller than the next one. The
    last character of a string is larger than the empty suffix after it."""
    change = np.ones(len(text), bool)
    change[:-1] = text[1:] != text[:-1]
    change[stops - 1] = True
    rises = np.zeros(len(text), bool)
    rises[:-1] = text[1:] > text[:-1]
    rises[stops - 1] = False
    ends = np.flatnonzero(change)
    return rises[ends][np.cumsum(change) - change]


def sort_suffixes(text: np.ndarray, stops: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """Places marked in `wanted`, in the order of the `depth` bytes found there.

    `text` holds strings end to end; `stops` are their ends. A suffix ends with
    its string. Equal ones come next to each other.
    """
    smaller = _smaller_than_next(text, stops)
    # A larger suffix needs its successor, up to the next smaller one or the string's end.
    chosen, last, emptied = wanted.copy(), np.zeros(len(text), bool), [np.zeros(0, np.int64)]
    last[stops - 1] = True
    at = np.flatnonzero(wanted & ~smaller)
    while len(at):
        emptied.append(at[last[at]])
        at = at[~last[at]] + 1
        at = at[~chosen[at]]
        chosen[at] = True
        at = at[~smaller[at]]

    direct = np.flatnonzero(chosen & smaller)
    string_end = stops[np.searchsorted(stops, direct, "right")]
    direct = direct[np.lexsort(_words(text, direct, string_end, depth)[::-1])]
    first = text[direct]
    bucket_at = np.searchsorted(first, np.arange(257))

    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    begins = np.zeros(len(text) + 1, bool)
    begins[0] = True
    begins[stops] = True

    def hand_out(places: np.ndarray) -> None:
        """Append larger suffixes to the buckets of their first characters."""
        char = text[places]
        order = np.argsort(char, kind="stable")
        char, places = char[order], places[order]
        for part in np.split(places, np.flatnonzero(np.diff(char)) + 1) if len(places) else ():
            induced[text[part[0]]].append(part)

    def before(places: np.ndarray) -> np.ndarray:
        """Larger suffixes that continue as the given ones do."""
        places = places[~begins[places]] - 1
        return places[chosen[places] & ~smaller[places]]

    hand_out(np.concatenate(emptied))
    out = []
    for char in range(256):
        waves = [np.concatenate([np.zeros(0, np.int64), *induced[char]])]
        met = []
        while len(waves[-1]):
            found = before(waves[-1])
            same = text[found] == char
            met.append(found[~same])
            waves.append(found[same])
        sorted_directly = direct[bucket_at[char] : bucket_at[char + 1]]
        hand_out(np.concatenate([np.zeros(0, np.int64), *met, before(sorted_directly)]))
        out += [*waves, sorted_directly]
    order = np.concatenate(out)
    return order[wanted[order]]


def common_prefixes(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """How many bytes each suffix in `order` has in common with the one before
    it, up to `depth`; 0 for the first. There must be `depth` bytes at every place."""
    common = np.zeros(len(order), np.int64)
    alive, eights = np.arange(1, len(order)), _eights(text, depth)
    for first in range(0, depth, 8):
        differ = eights[order[alive] + first] ^ eights[order[alive - 1] + first]
        lowest = differ & -differ  # the bit of the first byte that differs
        common[alive] += np.bitwise_count(lowest - np.uint64(1)).astype(np.int64) // 8
        alive = alive[differ == 0]
    return np.minimum(common, depth)
