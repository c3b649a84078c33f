"""Exact nearest-codeword search on integer vectors in the Walsh-Hadamard domain.

The transform uses only additions and subtractions, and scales every squared distance by the
transform size. In sequency order the leading coefficients capture a vector's coarse shape, so a
partial distance accumulated in that order exceeds a known upper bound early and the codeword can
be pruned (Lu, Pan and Sun, "Efficient codeword search algorithm based on Hadamard transform",
2000).
"""

import numpy as np


def sequency_transform(vectors: np.ndarray) -> np.ndarray:
    """Zero-pad each row to a power of two and return its unscaled transform in sequency order."""
    num_rows, width = vectors.shape
    bits = (width - 1).bit_length()
    values = np.zeros((1 << bits, num_rows), vectors.dtype)
    values[:width] = vectors.T
    for level in range(bits):
        pairs = values.reshape(1 << bits - level - 1, 2, num_rows << level)
        values = np.stack(
            [pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]], axis=1
        )
    # The index of the row with k sign changes is the bit-reversed Gray code of k.
    order = [int(f"{k ^ k >> 1:0{bits}b}"[::-1], 2) for k in range(1 << bits)]
    return values.reshape(1 << bits, num_rows)[order].T


def select_integer_dtype(max_value: int) -> type:
    """Return int64 if it can hold `max_value`, otherwise object for arbitrary-precision integers."""
    return np.int64 if max_value < 2**63 else object


def nearest_entries(
    parts: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of the nearest of `entries` and its squared distance for each row of `parts`.

    Ties go to the lowest index.
    """
    max_abs_diff = int(np.abs(parts).max(initial=0)) + int(np.abs(entries).max())
    dtype = select_integer_dtype(2 * (max_abs_diff * parts.shape[1]) ** 2 + 1)
    parts, entries = (
        sequency_transform(rows.astype(dtype)).T for rows in (parts, entries)
    )

    # The full distance to the entry nearest in the first coefficient is the initial upper bound.
    first_coeff_dists = (parts[0][:, None] - entries[0]) ** 2
    bounds = ((parts - entries[:, first_coeff_dists.argmin(axis=1)]) ** 2).sum(axis=0)
    part_idx, entry_idx = np.nonzero(first_coeff_dists <= bounds[:, None])
    partial_dists = first_coeff_dists[part_idx, entry_idx]
    for part_coeffs, entry_coeffs in zip(parts[1:], entries[1:]):
        partial_dists += (
            part_coeffs.take(part_idx) - entry_coeffs.take(entry_idx)
        ) ** 2
        active = np.flatnonzero(partial_dists <= bounds.take(part_idx))
        part_idx = part_idx.take(active)
        entry_idx = entry_idx.take(active)
        partial_dists = partial_dists.take(active)

    np.minimum.at(bounds, part_idx, partial_dists)
    best = np.flatnonzero(partial_dists == bounds[part_idx])
    return entry_idx[best[np.diff(part_idx[best], prepend=-1) > 0]], bounds // len(
        parts
    )
