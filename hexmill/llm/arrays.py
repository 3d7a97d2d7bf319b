"""Executor-side helpers for viewing Arrow columns as flat NumPy arrays with offsets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment, given the segment lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def flatten_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and concatenated bytes of a string or binary column without nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros(1, np.int64), np.empty(0, np.uint8)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of ``values``, split at ``offsets``."""
    values = np.ascontiguousarray(values)
    bytes_per_row = values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * bytes_per_row),
        pa.py_buffer(values.ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array from ``values``, split at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches by row so that ``column`` has about ``size`` bytes or elements per slice."""
    for batch in batches:
        values = batch[column]
        is_list = pa.types.is_list(values.type)
        offsets = values.offsets.to_numpy() if is_list else flatten_bytes(values)[0]
        for start, stop in pairwise(find_run_offsets(offsets[:-1] // size)):
            yield batch.slice(start, stop - start)
            # Arrow's pool would otherwise retain freed memory that NumPy and Python cannot reuse.
            pa.default_memory_pool().release_unused()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values using the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
