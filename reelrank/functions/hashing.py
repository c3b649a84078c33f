"""Deterministic hash-based random bits for executor-side kernels."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
SPLITMIX_STEP = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_FACTORS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to pseudorandom 64-bit values with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _SPLITMIX_FACTORS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values


def random_bits(*keys: np.ndarray | int) -> np.ndarray:
    """Return 64 pseudorandom bits per element, determined only by the integer `keys`.

    Keys are combined using NumPy broadcasting.
    """
    bits = np.zeros(1, np.uint64)
    for key in keys:
        bits = splitmix64(bits + SPLITMIX_STEP + np.atleast_1d(key).astype(np.uint64))
    return bits
