"""Longest common prefix (LCP) arrays from the Burrows-Wheeler transform (BWT) of one task's text.

The suffixes that share a prefix form an interval of the suffix array, and backward search on the
BWT maps that interval to the intervals of the prefix's one-symbol left extensions. Extending all
intervals breadth-first therefore visits the boundaries between adjacent suffixes in increasing LCP
order (Beller, Gog, Ohlebusch and Schnattinger, 2013). The search stops at a threshold, and any
unvisited boundaries lie inside repeats of at least that length.

Texts are treated as cyclic, so no sentinel is needed.
"""

from math import ceil

import numpy as np

from reelrank.functions.arrow import expand_ranges


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix start positions, sorted by at least the first `depth` symbols.

    `symbols` must be non-empty. Each pass packs as many ranks from the previous pass as fit into
    one sort key.
    """
    ranks, prefix_length = symbols.astype(np.int64), 1
    while True:
        rank_bits = int(ranks.max()).bit_length() or 1
        ranks_per_key = min(63 // rank_bits, ceil(depth / prefix_length))
        keys = ranks.copy()
        for i in range(1, ranks_per_key):
            keys <<= rank_bits
            keys |= np.roll(ranks, -i * prefix_length)
        order = np.argsort(keys)
        prefix_length = prefix_length * ranks_per_key
        if prefix_length >= depth:
            return order
        keys = keys[order]
        ranks[order] = np.append(0, np.cumsum(keys[1:] != keys[:-1]))


class _BackwardIndex:
    """Run-length BWT index for backward search. Each run maps to a contiguous range of suffixes."""

    def __init__(self, bwt: np.ndarray):
        is_run_start = np.append(True, bwt[1:] != bwt[:-1])
        self._run_at = np.cumsum(is_run_start) - 1
        run_bounds = np.flatnonzero(np.append(is_run_start, True))
        symbols = bwt[is_run_start]
        num_runs = len(run_bounds) - 1

        by_symbol = np.argsort(symbols, kind="stable")
        self._ends = np.empty(num_runs, np.int32)
        self._ends[by_symbol] = np.diff(run_bounds)[by_symbol].cumsum()
        self._shifts = (self._ends - run_bounds[1:]).astype(np.int32)
        self._starts = (run_bounds[:-1] + self._shifts).astype(np.int32)

        # Link each run to the previous and next run of the same symbol.
        same_symbol = np.flatnonzero(np.diff(symbols[by_symbol]) == 0)
        self._before = np.full(num_runs, -1, np.int32)
        self._after = np.full(num_runs, num_runs, np.int32)
        self._before[by_symbol[same_symbol + 1]] = by_symbol[same_symbol]
        self._after[by_symbol[same_symbol]] = by_symbol[same_symbol + 1]

    def extend(
        self, lows: np.ndarray, highs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the intervals of all left extensions of the disjoint intervals [low, high).

        An extension spans from its symbol's first run in the interval to its last. Extensions are
        also disjoint, so sorting the starts and ends separately pairs them up.
        """
        first_run = self._run_at.take(lows)
        last_run = self._run_at.take(highs - 1)
        run_counts = last_run - first_run + 1
        runs = expand_ranges(first_run, run_counts)
        last_indices = run_counts.cumsum() - 1
        starts = self._starts.take(runs)
        ends = self._ends.take(runs)
        starts[last_indices - run_counts + 1] = lows + self._shifts.take(first_run)
        ends[last_indices] = highs + self._shifts.take(last_run)
        is_first_of_symbol = self._before.take(runs) < first_run.repeat(run_counts)
        is_last_of_symbol = self._after.take(runs) > last_run.repeat(run_counts)
        return np.sort(starts.compress(is_first_of_symbol)), np.sort(
            ends.compress(is_last_of_symbol)
        )


def compute_lcp_array(bwt: np.ndarray, threshold: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix with its predecessor, capped at `threshold`."""
    index, size = _BackwardIndex(bwt), len(bwt)
    lcp = np.full(size + 1, threshold, np.min_scalar_type(threshold))
    lcp[[0, size]] = 0
    lows, highs = np.array([0]), np.array([size])
    for length in range(threshold):
        lows, highs = index.extend(lows, highs)
        # Prune intervals with a visited right boundary; they only lead to visited boundaries.
        unvisited = lcp.take(highs) == threshold
        lows = lows.compress(unvisited)
        highs = highs.compress(unvisited)
        lcp[highs] = length
    return lcp[:size]


def seen_earlier(
    symbols: np.ndarray, order_keys: np.ndarray, length: int
) -> np.ndarray:
    """Flag positions whose substring of `length` symbols also occurs with a smaller order key."""
    suffix_array = build_suffix_array(symbols, length)
    group_starts = np.flatnonzero(
        compute_lcp_array(symbols[suffix_array - 1], length) < length
    )
    order_keys = order_keys[suffix_array]
    min_keys = np.minimum.reduceat(order_keys, group_starts).repeat(
        np.diff(group_starts, append=len(suffix_array))
    )
    seen = np.empty(len(suffix_array), bool)
    seen[suffix_array] = order_keys > min_keys
    return seen
