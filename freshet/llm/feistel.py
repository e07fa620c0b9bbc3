"""A keyed, invertible permutation of 0..n-1 with random access."""

import hashlib

import numpy as np

from freshet.llm.hashing import mix64

ROUNDS = 8


class FeistelPermutation:
    """A pseudorandom permutation of `size` indices that needs no lookup table or sort.

    A balanced Feistel network operates on the smallest even bit width that covers the range.
    Out-of-range results are fed back through the network until they are in range (cycle-walking,
    Black and Rogaway, 2002), which takes fewer than four passes on average.
    """

    def __init__(self, size: int, key: str):
        self.size = size
        self._half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
        self._round_keys = np.frombuffer(
            hashlib.shake_128(key.encode()).digest(8 * ROUNDS), "<u8"
        )

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Return the permuted position of each index."""
        return self._walk(indices, self._round_keys)

    def inverse(self, positions: np.ndarray) -> np.ndarray:
        """Return the original index for each permuted position."""
        return self._walk(positions, self._round_keys[::-1])

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Numbers must lie between 0 and {self.size - 1}")
        mask = np.uint64(2**self._half_bits - 1)
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> self._half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (mix64(right ^ key) & mask)
            # Leaving the halves swapped makes the network its own inverse under reversed keys.
            values[pending] = right << self._half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)
