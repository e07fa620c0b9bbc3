"""Vectorized 64-bit hash functions for integers and words."""

import numpy as np
import pyarrow as pa

from freshet.llm.words import get_segment_positions, get_bytes_and_offsets, sum_segments

# 2**64 divided by the golden ratio, the standard multiplier for spreading small integers.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def word_hashes(words: pa.Array) -> np.ndarray:
    """Hash each word by summing the hashes of its (position, byte) pairs."""
    data, offsets = get_bytes_and_offsets(words)
    terms = (
        get_segment_positions(offsets) + 1 << 8 | np.frombuffer(data, np.uint8)
    ).astype(np.uint64)
    return mix64(sum_segments(mix64(terms * GOLDEN_GAMMA), offsets))
