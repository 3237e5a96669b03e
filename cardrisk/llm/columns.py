"""Arrow columns as numpy arrays, for the functions that run inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all values of a string or binary column, and where each begins.

    The second array has one entry more than the column: the final end.
    Nulls count as empty.
    """
    wide = pa.large_binary()
    column = column.cast(pa.large_string()).cast(wide) if pa.types.is_string(column.type) else column.cast(wide)
    if column.null_count:
        column = column.fill_null(b"")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def chunks(bounds: np.ndarray, most: int):
    """Consecutive (first, end) row ranges of at most ``most`` bytes, or of one longer row."""
    at, rows = 0, len(bounds) - 1
    while at < rows:
        end = int(np.searchsorted(bounds, bounds[at] + most, side="right")) - 1
        end = max(end, at + 1)
        yield at, end
        at = end


def longs(column: pa.Array, null: int = -(1 << 63)) -> np.ndarray:
    """An integer column as int64, nulls as ``null``."""
    column = column.cast(pa.int64())
    return (column.fill_null(null) if column.null_count else column).to_numpy(zero_copy_only=False)
