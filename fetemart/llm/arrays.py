"""Utilities for processing ragged NumPy arrays in tasks and serializing them as Spark binary columns.

A ragged array is a flat array of values plus ``bounds``: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

# Bytes of text a task processes at once. Intermediate arrays use about twenty times as much memory.
SLICE_BYTES = 4 << 20


def bounds_from_lengths(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array bounds."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one flat array."""
    bounds = bounds_from_lengths(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def take_rows(
    values: np.ndarray, bounds: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows at ``indices`` as a new ragged array."""
    lengths = np.diff(bounds)[indices]
    return values[ranges(bounds[indices], lengths)], bounds_from_lengths(lengths)


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each row, with 0 for empty rows. Values may be vectors."""
    sums = np.zeros(
        (len(bounds) - 1, *values.shape[1:]),
        np.float64 if values.dtype.kind == "f" else np.int64,
    )
    non_empty = np.diff(bounds) > 0
    sums[non_empty] = np.add.reduceat(
        values, bounds[:-1][non_empty], axis=0, dtype=sums.dtype
    )
    return sums


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def sort_within_rows(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values sorted within each row and a mask of each value's first occurrence in its row."""
    values = values.copy()
    for start, end in pairwise(bounds.tolist()):
        values[start:end].sort()
    is_first = run_starts(values)
    is_first[bounds[:-1][np.diff(bounds) > 0]] = True
    return values, is_first


def unique_within_rows(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate the values within each row."""
    values, is_first = sort_within_rows(values, bounds)
    return values[is_first], bounds_from_lengths(row_sums(is_first, bounds))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def extend_hash(prefix_hash: np.ndarray, element_hash: np.ndarray) -> np.ndarray:
    """Hash a sequence by combining the hashes of its prefix and its last element."""
    return mix64(prefix_hash * np.uint64(0x9E3779B97F4A7C15) + element_hash)


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array with one element per row."""
    offsets = pa.array(np.asarray(bounds) * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def from_binary_array(
    array: pa.Array | pa.ChunkedArray, dtype: np.dtype | type | str
) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow binary or string array to a ragged array. Nulls become empty rows."""
    array = array.cast(pa.large_binary()).fill_null(b"")
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def compress_ints(values: np.ndarray) -> bytes:
    """Split non-negative integers into byte planes and compress them with Zstandard."""
    byte_width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :byte_width].T
    return bytes([byte_width]) + zstandard.compress(planes.tobytes(), 1)


def decompress_ints(data: bytes) -> np.ndarray:
    """Decompress the output of ``compress_ints`` to unsigned 64-bit integers."""
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(
        data[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.view("<u8").ravel()


def argsort_groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the stable sort order, distinct keys and group bounds for non-negative integer keys."""
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(run_starts(keys[order]))
    return order, keys[order[starts]].astype(np.int64), np.append(starts, len(keys))


def text_slices(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return contiguous row slices. All rows in a slice start within ``most_bytes`` of each other."""
    byte_offsets = bounds_from_lengths(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    slice_starts = np.flatnonzero(run_starts(byte_offsets // most_bytes)).tolist()
    return [slice(start, end) for start, end in pairwise([*slice_starts, len(texts)])]


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, most_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split or merge batches according to the ``text_slices`` of ``column``, preserving row order."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch]) if pending else batch
        pending = [
            combined[row_slice]
            for row_slice in text_slices(combined[column], most_bytes)
        ]
        while len(pending) > 1:
            yield pending.pop(0)
    yield from pending
