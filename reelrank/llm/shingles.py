"""Weighted word shingles, probability Jaccard similarity and ProbMinHash sketches.

Each text is represented as a bag of shingles. A shingle that occurs n times has weight 1 + ln n, so
repeated phrases count for more without dominating. Probability Jaccard similarity (Moulton and
Jiang, 2018) reduces to standard Jaccard similarity when all weights are equal.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.functions.hashing import SPLITMIX_STEP, splitmix64
from reelrank.llm.words import rolling_hashes, split_words

# Batch sizes: arrivals sampled per sketch iteration, and shingles per matrix product block.
_ARRIVALS_PER_STEP = 1 << 16
_SHINGLES_PER_BLOCK = 2048

# Conservative tolerance for rounding error in the float32 matrix products.
_PRODUCT_ERROR = 1e-4

_TAG_MASK = np.uint64(0xFF)


class ShingleBag(NamedTuple):
    """Sorted hashes of a text's distinct shingles, with their weights."""

    shingles: np.ndarray
    weights: np.ndarray


def build_shingle_bags(texts: pa.Array, width: int) -> list[ShingleBag]:
    """Build a bag of lowercased `width`-word shingles per text. Shorter texts yield one shingle."""
    words = split_words(pc.utf8_lower(texts))
    # Zero-pad each text so that a short text's only shingle does not extend into the next text.
    padded = np.insert(words.hashes(), np.repeat(words.counts.cumsum(), width), 0)
    shingles = rolling_hashes(padded, width)
    starts = (words.counts + width).cumsum() - words.counts - width
    ends = starts + np.maximum(words.counts - width + 1, 1)
    value_counts = (
        np.unique(shingles[slice(*span)], return_counts=True)
        for span in zip(starts, ends)
    )
    return [
        ShingleBag(distinct, 1 + np.log(counts)) for distinct, counts in value_counts
    ]


def _flatten_bags(
    bags: Sequence[ShingleBag],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of the bag index, hash and weight of every shingle."""
    rows = np.repeat(np.arange(len(bags)), [len(bag.shingles) for bag in bags])
    shingles, weights = map(np.concatenate, zip(*bags))
    return rows, shingles, weights


def prob_min_hash(bags: Sequence[ShingleBag], size: int) -> np.ndarray:
    """Compute a `size`-byte signature per bag. The fraction of matching bytes estimates similarity.

    Implements ProbMinHash1 with interleaved arrivals (Ertl, 2020). Each shingle is a Poisson
    process with its weight as the rate. Each arrival is assigned to a random register, which stores
    a one-byte tag of its earliest arrival. Sampling for a shingle stops once its arrival time passes
    the maximum register value, so a long text needs about one arrival per shingle instead of `size`.
    """
    rows, shingles, weights = _flatten_bags(bags)
    # Positive doubles sort like their bit patterns, so the tag is packed into the time's low byte.
    registers = np.full((len(bags), size), np.inf).view(np.uint64)
    last_elapsed, n_drawn = np.zeros(len(rows)), 0
    while len(rows):
        n_steps = min(max(_ARRIVALS_PER_STEP // len(rows), 1), size)
        counters = np.arange(n_drawn + 1, n_drawn + n_steps + 1, dtype=np.uint64)[
            :, None
        ]
        # Bit layout of each draw: 40 for the waiting time, 16 for the register and 8 for the tag.
        draws = splitmix64(shingles + counters * SPLITMIX_STEP)
        wait_times = -np.log(((draws >> np.uint64(24)).view(np.int64) + 0.5) / 2**40)
        register_idx = ((draws.view(np.int64) >> 8 & 0xFFFF) * size >> 16) + rows * size
        wait_times[0] += last_elapsed
        elapsed = wait_times.cumsum(axis=0) if n_steps > 1 else wait_times
        arrivals = (elapsed / weights).view(np.uint64) & ~_TAG_MASK | draws & _TAG_MASK
        np.minimum.at(registers.ravel(), register_idx.ravel(), arrivals.ravel())
        active = np.flatnonzero(arrivals[-1] < registers.max(axis=1)[rows])
        rows = rows[active]
        shingles = shingles[active]
        weights = weights[active]
        last_elapsed = elapsed[-1, active]
        n_drawn = n_drawn + n_steps
    return registers.astype(np.uint8)


def probability_jaccard(left: ShingleBag, right: ShingleBag) -> float:
    """Compute the probability Jaccard similarity of two bags with weights x and y.

    This is the sum over shared shingles i of 1 / sum over all j of max(x_j / x_i, y_j / y_i).
    """
    _, left_idx, right_idx = np.intersect1d(
        left.shingles, right.shingles, assume_unique=True, return_indices=True
    )
    x = left.weights[left_idx]
    y = right.weights[right_idx]
    # When sorted by x / y, the maximum is the y term for j <= i and the x term for j > i.
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_suffix_sum = left.weights.sum() - x.cumsum()
    y_prefix_sum = right.weights.sum() - y.sum() + y.cumsum()
    return float((1 / (x_suffix_sum / x + y_prefix_sum / y)).sum())


def similarity_upper_bounds(
    bags: Sequence[ShingleBag], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise similarity upper bounds between the bags indexed by `left` and `right`.

    If p and q are the fractions of each bag's weight on shared shingles, the similarity is at most
    pq / (p + q - pq), with equality when no shingle repeats. Two matrix products give p and q.
    """
    rows, shingles, weights = _flatten_bags(bags)
    total_weights = np.bincount(rows, weights)
    _, columns, doc_freq = np.unique(shingles, return_inverse=True, return_counts=True)
    is_shared = doc_freq[columns] > 1
    rows = rows[is_shared]
    weights = weights[is_shared]
    columns = (doc_freq > 1).cumsum()[columns[is_shared]] - 1

    p, q = np.zeros((2, len(left), len(right)))
    n_shared = int((doc_freq > 1).sum())
    for start in range(0, n_shared, _SHINGLES_PER_BLOCK):
        block = np.zeros(
            (len(bags), min(_SHINGLES_PER_BLOCK, n_shared - start)), np.float32
        )
        in_block = (columns >= start) & (columns < start + _SHINGLES_PER_BLOCK)
        block[rows[in_block], columns[in_block] - start] = weights[in_block]
        p += block[left] @ np.sign(block[right]).T
        q += np.sign(block[left]) @ block[right].T
    p /= total_weights[left, None]
    q /= total_weights[right]
    return p * q / np.maximum(p + q - p * q, 1e-30) + _PRODUCT_ERROR
