"""Word shingle sets: construction, MinHash signatures and exact Jaccard comparison."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from freshet.llm.hashing import GOLDEN_GAMMA, mix64, word_hashes
from freshet.llm.words import (
    ASCII_SPACE,
    lengths_to_offsets,
    get_segment_positions,
    split_words,
    sum_segments,
)

# Maximum number of membership matrix cells held in memory at once.
_MATRIX_CELLS = 2**22


class ShingleSets(NamedTuple):
    """Sorted 64-bit hashes of the distinct shingles of each text in a batch."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Shingle non-null texts. A text with fewer than `width` words forms a single shingle."""
        words = split_words(texts, ASCII_SPACE)
        lengths = np.diff(words.firsts)
        padding = width - 1
        # Pad each text with zeros so that shingles never cross text boundaries.
        hashes = word_hashes(words.distinct)[words.codes]
        padded = np.insert(hashes, np.repeat(words.firsts[1:], padding), 0)
        window_hashes = np.zeros(max(0, len(padded) - padding), np.uint64)
        for shift in range(width):
            window_hashes = (
                window_hashes ^ window_hashes >> 29
            ) * GOLDEN_GAMMA + padded[shift : shift + len(window_hashes)]

        counts = np.maximum(lengths - padding, lengths > 0)
        offsets = lengths_to_offsets(counts)
        starts = words.firsts[:-1] + padding * np.arange(len(texts))
        values = mix64(
            window_hashes[np.repeat(starts, counts) + get_segment_positions(offsets)]
        )
        for start, end in pairwise(offsets.tolist()):
            values[start:end].sort()
        is_new = np.ones(len(values) + 1, np.bool_)
        is_new[1:-1] = values[1:] != values[:-1]
        is_new[offsets] = True
        return cls(values[is_new[:-1]], lengths_to_offsets(is_new)[offsets])

    def each(self) -> list[np.ndarray]:
        return [
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        ]

    def fingerprints(self) -> np.ndarray:
        """Return a 128-bit fingerprint per set, used to detect identical sets."""
        sums = [
            sum_segments(terms, self.offsets)
            for terms in (self.values, mix64(self.values))
        ]
        return np.column_stack(sums)

    def signatures(self, n_hashes: int) -> np.ndarray:
        """Return `n_hashes` one-byte MinHash values per set (Li and König, 2010)."""
        multipliers = mix64(
            np.arange(1, n_hashes + 1, dtype=np.uint64) * GOLDEN_GAMMA
        ).astype(np.uint32)
        hashes32 = self.values.astype(np.uint32)
        non_empty = np.flatnonzero(np.diff(self.offsets))
        signatures = np.zeros((len(self.offsets) - 1, n_hashes), np.uint8)
        permuted = np.empty_like(hashes32)
        starts = self.offsets[non_empty]
        for i, multiplier in enumerate(multipliers | 1):
            np.multiply(hashes32, multiplier, out=permuted)
            signatures[non_empty, i] = np.minimum.reduceat(permuted, starts) & 0xFF
        return signatures


def similar_pairs(
    deltas: list[np.ndarray], sizes: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of sets in a block whose Jaccard similarity is at least `percent`.

    Each set is represented by its size and its delta, the symmetric difference from a shared
    reference set. Two sets differ exactly where their deltas do, and near-duplicates have small
    deltas.
    """
    counts = np.array([len(delta) for delta in deltas])
    _, codes, frequencies = np.unique(
        np.concatenate(deltas), return_inverse=True, return_counts=True
    )
    is_shared = frequencies[codes] > 1
    rows = np.repeat(np.arange(len(deltas)), counts)[is_shared]
    columns = (np.cumsum(frequencies > 1) - 1)[codes[is_shared]]

    overlaps = np.zeros((len(deltas), len(deltas)), np.int64)
    width = np.count_nonzero(frequencies > 1)
    chunk_size = max(1, _MATRIX_CELLS // len(deltas))
    for start in range(0, width, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        matrix = np.zeros((len(deltas), min(chunk_size, width - start)), np.float32)
        matrix[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (matrix @ matrix.T).astype(np.int64)

    diff_sizes = counts[:, None] + counts - 2 * overlaps
    size_sums = sizes[:, None] + sizes
    return np.nonzero(
        np.triu(100 * (size_sums - diff_sizes) >= percent * (size_sums + diff_sizes), 1)
    )
