"""Deterministic random numbers derived from ids and a seed, independent of partitioning."""

import numpy as np


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing step to unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def random_bits(*keys: np.ndarray | int) -> np.ndarray:
    """Hash integer or array keys to 64 pseudorandom bits per element, with NumPy broadcasting."""
    bits = np.zeros(1, np.uint64)
    for key in keys:
        bits = splitmix64(bits + np.asarray(key, np.int64).astype(np.uint64))
    return bits
