"""NumPy helpers for hashing and flattened ragged arrays, used inside Spark tasks."""

import numpy as np
import pyarrow as pa

from gristwork.operators.batches import ArrowColumn, list_offsets

# SplitMix64 generator constants (Steele, Lea and Flood 2014).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    return np.repeat(starts - list_offsets(lengths), lengths) + np.arange(lengths.sum())


def list_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the sum of each list. Booleans count as 0 or 1, and empty lists sum to zero."""
    sums = np.zeros(len(lengths), np.int64 if values.dtype == bool else values.dtype)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, list_offsets(lengths)[non_empty], dtype=sums.dtype
    )
    return sums


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def run_length_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the value and length of each run of equal values."""
    starts = np.flatnonzero(is_run_start(values))
    return values[starts], np.diff(starts, append=len(values))


def find_sorted(
    sorted_values: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's insertion index in a sorted array, and a mask of the values found."""
    indices = sorted_values.searchsorted(values)
    return indices, (
        sorted_values.take(indices, mode="clip") == values
        if len(sorted_values)
        else np.zeros(len(values), bool)
    )


def to_binary(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack each list into one binary value, which is much cheaper for Spark to transfer than a numeric array."""
    offsets = pa.array(np.append(0, np.cumsum(lengths)) * values.itemsize, pa.int32())
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets.buffers()[1], data_buffer]
    )


def from_binary(
    column: ArrowColumn, dtype: type | str
) -> tuple[np.ndarray, np.ndarray]:
    """Return a read-only numeric view of a binary or string column, and each row's length. Nulls count as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.empty(0, np.int64)
    _, offsets, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data_buffer[offsets[0] : offsets[-1]], dtype)
    return values, np.diff(offsets) // values.itemsize
