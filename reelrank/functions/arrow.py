"""Conversions between Arrow list columns and NumPy arrays for executor-side kernels."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ListColumn = pa.Array | pa.ChunkedArray


def flatten_values(column: ListColumn) -> np.ndarray:
    """Flatten a list column into a 1-D array in row order."""
    return pc.list_flatten(column).to_numpy(zero_copy_only=False)


def list_lengths(column: ListColumn) -> np.ndarray:
    return pc.list_value_length(column).fill_null(0).to_numpy(zero_copy_only=False)


def parent_row_indices(column: ListColumn) -> np.ndarray:
    """Return the source row index of each element of `flatten_values(column)`."""
    return np.repeat(np.arange(len(column)), list_lengths(column))


def to_rows(column: ListColumn) -> list[np.ndarray]:
    return split_rows(flatten_values(column), list_lengths(column))


def split_rows(values: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    ends = np.cumsum(lengths, dtype=np.int64).tolist()
    return [values[start:end] for start, end in zip([0, *ends], ends)]


def to_matrix(column: ListColumn, dtype: type = np.float64) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix."""
    return flatten_values(column).astype(dtype, copy=False).reshape(len(column), -1)


def list_array_from_lengths(
    values: np.ndarray, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def list_array_from_rows(rows: Sequence[np.ndarray]) -> pa.ListArray:
    return list_array_from_lengths(np.concatenate(rows), [len(row) for row in rows])


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    return list_array_from_lengths(
        matrix.ravel(), np.full(len(matrix), matrix.shape[1])
    )


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ranges [start, start + length)."""
    return np.arange(lengths.sum()) + np.repeat(
        starts + lengths - lengths.cumsum(), lengths
    )


def search_sorted_keys(
    sorted_keys: np.ndarray, lookup_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of `lookup_keys` in non-empty `sorted_keys` and a mask of matches."""
    positions = np.minimum(
        np.searchsorted(sorted_keys, lookup_keys), len(sorted_keys) - 1
    )
    return positions, sorted_keys[positions] == lookup_keys
