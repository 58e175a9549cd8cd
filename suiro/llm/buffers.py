"""Texts of an Arrow column as one byte array with offsets, and walks over it in bounded pieces."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
UNBASE = pow(BASE, -1, 1 << 64)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(data, offsets)``: UTF-8 bytes of all texts and where each begins; null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data if data is not None else b"", np.uint8), starts


def row_ranges(offsets: np.ndarray, most_bytes: int, most_rows: int) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of at most ``most_rows`` rows and ``most_bytes`` bytes (or one longer row)."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + most_bytes, side="right")) - 1
        last = min(max(last, first + 1), first + most_rows, rows)
        yield first, last
        first = last


def run_hashes(text: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of each byte run ``text[first:last]``, alike wherever the run stands."""
    powers = np.cumprod(np.full(len(text), BASE, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((text.astype(np.uint64) + np.uint64(1)) * powers)])
    # the base is odd, so its powers have inverses, which take out where the run begins
    back = np.cumprod(np.full(len(text) + 1, UNBASE, np.uint64))
    return (sums[last] - sums[first]) * back[first]
