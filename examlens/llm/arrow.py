"""Arrow columns as NumPy arrays, without a Python object per row."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def byte_view(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text or binary column, end to end, and the offsets
    of its rows in them. NULL counts as empty."""
    if column.type != pa.large_binary():
        column = column.cast(pa.large_binary())
    if column.null_count:
        column = pc.fill_null(column, b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    text = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return text, at - at[0]


def byte_rows(column: pa.Array) -> list[bytes]:
    """A text or binary column as a list of bytes. NULL counts as empty."""
    return pc.fill_null(column.cast(pa.large_binary()), b"").to_pylist()


def pieces(batch: pa.RecordBatch, column: str, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that `column` holds about `max_bytes` in each piece.

    A row is never cut: one longer than that makes a piece of its own.
    """
    _, at = byte_view(batch.column(column))
    start = 0
    while start < len(batch):
        stop = max(start + 1, int(np.searchsorted(at, at[start] + max_bytes, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop
