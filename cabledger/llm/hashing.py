"""Vectorised 64-bit hashing that is deterministic across machines."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values bijectively, mapping sequential inputs to pseudorandom outputs."""
    mixed = (values + np.uint64(1)) * _GAMMA
    mixed = (mixed ^ (mixed >> np.uint64(30))) * _FIRST_MULTIPLIER
    mixed = (mixed ^ (mixed >> np.uint64(27))) * _SECOND_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(31))


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every window of ``length`` consecutive hashes by repeatedly doubling the window size."""
    window_size = 1
    while window_size < length:
        step = min(window_size, length - window_size)
        combined = hashes[:-step] * _FIRST_MULTIPLIER
        combined ^= combined >> np.uint64(29)
        combined += hashes[step:]
        hashes, window_size = combined, window_size + step
    return hashes
