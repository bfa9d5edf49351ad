"""Utilities for text batches stored as flat NumPy arrays.

A batch consists of a values array and an *offsets* array: item ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target text size per batch; a larger document is processed whole. Working arrays use tens of times this much memory.
BATCH_BYTES = 2 << 20


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into non-empty slices with roughly :data:`BATCH_BYTES` of data in ``column``."""
    for batch in batches:
        row_offsets = offsets_from_lengths(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )[:-1]
        for start, end in pairwise(find_run_offsets(row_offsets // BATCH_BYTES)):
            yield batch.slice(start, end - start)


def byte_view(array: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, treating nulls as empty."""
    if not len(array):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    array = array.cast(pa.large_binary()).fill_null(b"")
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    _, offsets_buffer, data = array.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, count=len(array) + 1, offset=8 * array.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the inverse of :func:`byte_view`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def offsets_from_lengths(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs over which all ``columns`` are constant."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the item that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values of each item."""
    return np.diff(offsets_from_lengths(values)[offsets])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length pair."""
    offsets = offsets_from_lengths(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def scatter_parts(*parts: tuple[np.ndarray, pa.Array]) -> pa.Array:
    """Combine ``(indices, values)`` pairs into one array, placing each value at its index."""
    indices, arrays = zip(*parts)
    return pa.concat_arrays(arrays).take(np.argsort(np.concatenate(indices)))


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode each distinct value as a zero-based integer code, in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)
