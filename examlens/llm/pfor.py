"""Patched frame-of-reference coding of unsigned 32-bit integers.

Values are coded in blocks of 256. A block stores its minimum and packs the
differences from it at the width that a percentile of them needs. Larger ones
are exceptions: their low bits are packed like the rest, and their high bits
stand in a list with their places. An index gives the start of every block in
the packed words and in the exception list, so a block can be read alone.

Layout, little-endian: value count (u64), exception count (u64), packed word
count (u64); per block: word start (u64), exception start (u64), minimum (u32),
width (u8); packed words (u64); exception high bits (u32), then places (u8).
"""

from __future__ import annotations

import numpy as np

BLOCK = 256
PERCENTILE = 90


def _bit_widths(values: np.ndarray) -> np.ndarray:
    """How many bits each value below 2**32 needs (0 for 0)."""
    return np.frexp(values.astype(np.float64))[1].astype(np.uint8)


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of 256 values below 2**width as rows of 4 * width words."""
    lanes = np.ascontiguousarray(values.reshape(-1, 64).T)
    words = np.zeros((width, lanes.shape[1]), np.uint64)
    for i in range(64):
        word, shift = divmod(i * width, 64)
        words[word] |= lanes[i] << np.uint64(shift)
        if shift + width > 64:
            words[word + 1] |= lanes[i] >> np.uint64(64 - shift)
    return np.ascontiguousarray(words.T).reshape(len(values), 4 * width)


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    """The inverse of `_pack`."""
    words = np.ascontiguousarray(words.reshape(-1, width).T)
    lanes = np.empty((64, words.shape[1]), np.uint64)
    for i in range(64):
        word, shift = divmod(i * width, 64)
        lanes[i] = words[word] >> np.uint64(shift)
        if shift + width > 64:
            lanes[i] |= words[word + 1] << np.uint64(64 - shift)
    return (np.ascontiguousarray(lanes.T) & np.uint64((1 << width) - 1)).reshape(-1, BLOCK)


def encode(values: np.ndarray, percentile: float = PERCENTILE) -> bytes:
    """Code an array of uint32."""
    n = len(values)
    blocks = -(-n // BLOCK)
    padded = np.empty(blocks * BLOCK, np.uint32)
    padded[:n] = values
    padded[n:] = values[-1] if n else 0
    padded = padded.reshape(blocks, BLOCK)
    least = padded.min(axis=1) if blocks else np.zeros(0, np.uint32)
    above = (padded - least[:, None]).astype(np.uint64)
    rank = min(BLOCK - 1, int(BLOCK * percentile / 100))
    widths = _bit_widths(np.partition(above, rank, axis=1)[:, rank]) if blocks else np.zeros(0, np.uint8)
    row, place = np.nonzero(above >> widths[:, None].astype(np.uint64))
    high = (above[row, place] >> widths[row].astype(np.uint64)).astype(np.uint32)
    word_at = np.concatenate([[0], np.cumsum(4 * widths.astype(np.int64))]).astype(np.int64)
    words = np.zeros(word_at[-1], np.uint64)
    for width in np.unique(widths[widths > 0]):
        these = np.flatnonzero(widths == width)
        low = above[these] & np.uint64((1 << int(width)) - 1)
        words[word_at[these][:, None] + np.arange(4 * int(width))] = _pack(low, int(width))
    exception_at = np.searchsorted(row, np.arange(blocks))
    head = np.array([n, len(row), len(words)], "<u8")
    parts = [head, word_at[:-1].astype("<u8"), exception_at.astype("<u8"), least.astype("<u4"), widths,
             words.astype("<u8"), high.astype("<u4"), place.astype(np.uint8)]
    return b"".join(p.tobytes() for p in parts)


def decode(data: bytes) -> np.ndarray:
    """The uint32 values that `encode` was given."""
    n, exceptions, word_count = (int(x) for x in np.frombuffer(data, "<u8", 3))
    blocks, at = -(-n // BLOCK), 24
    columns = []
    for kind, count in (("<u8", blocks), ("<u8", blocks), ("<u4", blocks), ("u1", blocks),
                        ("<u8", word_count), ("<u4", exceptions), ("u1", exceptions)):
        columns.append(np.frombuffer(data, kind, count, at))
        at += columns[-1].nbytes
    word_at, exception_at, least, widths, words, high, place = columns
    out = np.zeros((blocks, BLOCK), np.uint64)
    for width in np.unique(widths[widths > 0]):
        these = np.flatnonzero(widths == width)
        cells = word_at[these].astype(np.int64)[:, None] + np.arange(4 * int(width))
        out[these] = _unpack(words[cells], int(width))
    row = np.repeat(np.arange(blocks), np.diff(np.append(exception_at, exceptions).astype(np.int64)))
    out[row, place] |= high.astype(np.uint64) << widths[row].astype(np.uint64)
    return (out + least[:, None]).astype(np.uint32).reshape(-1)[:n]
