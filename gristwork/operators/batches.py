"""Conversions between Arrow columns and NumPy arrays, for code that runs inside Spark tasks."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def to_numpy(column: ArrowColumn) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def list_values(column: ArrowColumn) -> np.ndarray:
    """Flatten a list column into a single NumPy array."""
    return to_numpy(pc.list_flatten(column))


def list_lengths(column: ArrowColumn) -> np.ndarray:
    return to_numpy(pc.list_value_length(column).fill_null(0))


def list_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def list_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list in the flattened array, given the list lengths."""
    return np.cumsum(lengths) - lengths


def split_batch(
    batch: pa.RecordBatch, sizes: np.ndarray, target_size: int
) -> list[pa.RecordBatch]:
    """Split a batch into contiguous slices whose row ``sizes`` sum to approximately ``target_size``."""
    boundaries = np.flatnonzero(np.diff(list_offsets(sizes) // target_size)) + 1
    return [batch[start:end] for start, end in pairwise([0, *boundaries, len(batch)])]


def to_lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def to_matrix(column: ArrowColumn, width: int) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    return list_values(column).reshape(len(column), width)


class ChunkedMatrix:
    """Like ``to_matrix``, but keeps chunks separate so that only the requested rows are read and copied."""

    def __init__(self, column: pa.ChunkedArray, width: int):
        self._parts = [to_matrix(chunk, width) for chunk in column.chunks]
        self._starts = list_offsets(np.array([len(part) for part in self._parts]))

    def distinct(self, row_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows at the unique ``row_indices``, and the inverse indices that restore the requested order."""
        unique_indices, inverse = np.unique(row_indices, return_inverse=True)
        chunks = zip(
            self._parts,
            self._starts,
            np.split(unique_indices, unique_indices.searchsorted(self._starts[1:])),
        )
        return (
            np.concatenate(
                [
                    part[indices - start]
                    for part, start, indices in chunks
                    if len(indices)
                ]
            ),
            inverse,
        )

    def __getitem__(self, row_indices: np.ndarray) -> np.ndarray:
        unique_rows, inverse = self.distinct(row_indices)
        return unique_rows[inverse]


def from_matrix(matrix: np.ndarray) -> pa.Array:
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Serialize each row as a binary value, which is much cheaper for Spark to transfer than a numeric array."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * (
        matrix.shape[1] * matrix.itemsize
    )
    return pa.Array.from_buffers(
        pa.binary(),
        len(matrix),
        [None, pa.py_buffer(offsets), pa.py_buffer(matrix.tobytes())],
    )


def unpack_rows(column: ArrowColumn, dtype: type, width: int) -> np.ndarray:
    """Deserialize the output of ``pack_rows`` into a writable matrix."""
    return np.frombuffer(bytearray().join(to_numpy(column)), dtype).reshape(
        len(column), width
    )
