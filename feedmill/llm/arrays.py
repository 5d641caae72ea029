"""Convert between Arrow arrays and flat NumPy buffers without per-value Python objects."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

BLOCK_ROWS = 2**14


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of `data` between consecutive offsets."""
    byte_offsets = np.multiply(offsets, data.itemsize, dtype=np.int64)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from the slices of `values` between consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def map_blocks(
    func: Callable, *columns: np.ndarray, rows: int = BLOCK_ROWS
) -> np.ndarray:
    """Apply `func` in blocks that fit in the CPU cache, returning one int64 per row."""
    results = np.empty(len(columns[0]), np.int64)
    for start in range(0, len(results), rows):
        block = slice(start, start + rows)
        results[block] = func(*(column[block] for column in columns))
    return results


def build_byte_lookup(members: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table marking the byte values in `members`."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


def translate(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Compute `table[data]` for a table of 256 one-byte entries, without upcasting `data`."""
    return np.frombuffer(bytearray(data).translate(table.tobytes()), table.dtype)


def is_utf8_continuation(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the UTF-8 continuation bytes."""
    return (data & 0xC0) == 0x80


def to_code_point_offsets(data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert UTF-8 byte offsets to code point offsets in the decoded text."""
    return byte_offsets - np.searchsorted(
        np.flatnonzero(is_utf8_continuation(data)), byte_offsets
    )
