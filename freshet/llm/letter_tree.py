"""K-d trees (Bentley, 1975) over letter-count vectors, for finding words at edit distance 1.

One edit removes at most one letter and adds at most one, so the count vectors of matching words
are within L1 distance 2. The search prunes nodes whose bounding box exceeds either limit. Counts
ignore letter order, so the remaining candidates are verified separately.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from freshet.llm.hashing import GOLDEN_GAMMA, mix64
from freshet.llm.words import lengths_to_offsets, concat_ranges, get_bytes_and_offsets

# Code points are bucketed modulo this value, which gives each of a-z its own dimension. Bucket
# collisions and clipping counts at 255 can only reduce the distance between words.
LETTER_DIMENSIONS = 32


def code_points(words: pa.Array) -> np.ndarray:
    """Return the concatenated code points of `words`."""
    return np.frombuffer(
        get_bytes_and_offsets(words)[0].decode().encode("utf-32-le"), np.uint32
    )


def letter_counts(words: pa.Array) -> np.ndarray:
    """Return one row of `LETTER_DIMENSIONS` letter counts per word."""
    rows = np.repeat(np.arange(len(words)), pc.utf8_length(words).to_numpy())
    counts = np.bincount(
        rows * LETTER_DIMENSIONS + code_points(words) % LETTER_DIMENSIONS,
        minlength=len(words) * LETTER_DIMENSIONS,
    )
    return counts.clip(max=255).astype(np.uint8).reshape(-1, LETTER_DIMENSIONS)


def row_hashes(matrix: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each row in a matrix of small integers."""
    return matrix @ mix64(
        np.arange(1, matrix.shape[1] + 1, dtype=np.uint64) * GOLDEN_GAMMA
    )


class LetterTree(NamedTuple):
    """A k-d tree storing each node's bounding box, vector count and left child (0 for a leaf)."""

    low: np.ndarray
    high: np.ndarray
    sizes: np.ndarray
    children: np.ndarray

    @classmethod
    def build(
        cls, vectors: np.ndarray, leaf_size: int = 1, tight: bool = True
    ) -> "LetterTree":
        """Build the tree level by level, splitting each node at the mean of its most balanced axis.

        A leaf holds at most `leaf_size` vectors, unless they are all equal. If `tight`, bounding
        boxes are fitted to their vectors. Otherwise the leaf boxes partition the whole space, which
        is required for a tree built from a sample.
        """
        low, high = np.zeros((1, LETTER_DIMENSIONS), np.uint8), np.full(
            (1, LETTER_DIMENSIONS), 255, np.uint8
        )
        sizes = np.array([len(vectors)])
        levels = []
        num_nodes = 0
        while len(sizes):
            starts, nodes = lengths_to_offsets(sizes)[:-1], np.repeat(
                np.arange(len(sizes)), sizes
            )
            if tight:
                low, high = (
                    ufunc.reduceat(vectors, starts)
                    for ufunc in (np.minimum, np.maximum)
                )
            means = (
                np.add.reduceat(vectors, starts, dtype=int) // sizes[:, None]
            ).astype(np.uint8)
            is_above = vectors > means[nodes]
            num_above = np.add.reduceat(is_above, starts, dtype=int)
            min_child_sizes = np.minimum(num_above, sizes[:, None] - num_above)
            axes = min_child_sizes.argmax(axis=1)
            is_split = (sizes > leaf_size) & min_child_sizes.any(axis=1)
            left_children = 2 * is_split.cumsum() - 2
            num_nodes = num_nodes + len(sizes)
            levels.append(
                (low, high, sizes, np.where(is_split, num_nodes + left_children, 0))
            )

            active_idx = np.flatnonzero(is_split[nodes])
            child_idx = (
                left_children[nodes[active_idx]]
                + is_above[active_idx, axes[nodes[active_idx]]]
            )
            vectors, sizes = vectors[
                active_idx[np.argsort(child_idx, kind="stable")]
            ], np.bincount(child_idx)
            low, high = (np.repeat(bound[is_split], 2, axis=0) for bound in (low, high))
            left_children = left_children[is_split]
            axes = axes[is_split]
            high[left_children, axes] = means[is_split, axes]
            low[left_children + 1, axes] = means[is_split, axes] + 1
        return cls(*map(np.concatenate, zip(*levels)))

    def search(
        self, vectors: np.ndarray, max_deletions: int, max_insertions: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the leaves whose box is within `max_deletions` and `max_insertions` of each vector.

        Returns parallel arrays of query indices, in ascending order, and matching leaves.
        """
        query_idx = np.arange(len(vectors))
        nodes = np.zeros(len(vectors), int)
        matches = [np.empty((2, 0), int)]
        while len(query_idx):
            queries = vectors.take(query_idx, axis=0)
            deletions = queries - np.minimum(queries, self.high.take(nodes, axis=0))
            insertions = np.maximum(queries, self.low.take(nodes, axis=0)) - queries
            in_range = (_row_sums(deletions) <= max_deletions) & (
                _row_sums(insertions) <= max_insertions
            )
            query_idx = query_idx[in_range]
            nodes = nodes[in_range]
            is_leaf = self.children[nodes] == 0
            matches.append(np.stack([query_idx[is_leaf], nodes[is_leaf]]))
            left_children = self.children[nodes[~is_leaf]]
            query_idx = np.repeat(query_idx[~is_leaf], 2)
            nodes = (left_children[:, None] + (0, 1)).ravel()
        query_idx, leaves = np.hstack(matches)
        order = np.argsort(query_idx, kind="stable")
        return query_idx[order], leaves[order]


class WordIndex:
    """A k-d tree index of distinct, equal-length words, with one anagram group per leaf."""

    def __init__(self, words: pa.Array):
        self._letters = code_points(words).reshape(len(words), -1)
        vectors = letter_counts(words)
        self._tree = LetterTree.build(vectors)
        _, leaves = self._tree.search(vectors, 0, 0)
        keys_by_half = [
            half_hashes + leaves.astype(np.uint64)
            for half_hashes in self._halves(self._letters)
        ]
        self._by_half = [(np.sort(keys), np.argsort(keys)) for keys in keys_by_half]

    def near(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs at edit distance 1, as positions in `words` and in the index.

        The query words must all be the same length as the indexed words, or all one letter longer.
        """
        letters = code_points(words).reshape(len(words), -1)
        query_idx, candidate_idx = self.candidates(letters, letter_counts(words))
        queries = letters[query_idx]
        candidates = self._letters[candidate_idx]
        if queries.shape == candidates.shape:
            is_match = (queries != candidates).sum(axis=1) == 1
        else:
            affix_masks = (
                queries[:, :-1] == candidates,
                (queries[:, 1:] == candidates)[:, ::-1],
            )
            num_matched = sum(
                np.logical_and.accumulate(mask, axis=1).sum(axis=1)
                for mask in affix_masks
            )
            is_match = num_matched >= candidates.shape[1]
        return query_idx[is_match], candidate_idx[is_match]

    def candidates(self, letters: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Return the candidate pairs whose letter order needs to be verified.

        Consecutive anagrams share one tree search. A leaf may hold thousands of anagrams, but one
        edit leaves a word's first or last half unchanged, so only words sharing a half are kept.
        """
        is_group_start = np.append(True, (vectors[1:] != vectors[:-1]).any(axis=1))
        max_insertions = int(letters.shape[1] == self._letters.shape[1])
        matched_groups, leaves = self._tree.search(
            vectors[is_group_start], 1, max_insertions
        )
        group_ids = is_group_start.cumsum() - 1
        starts, ends = (
            np.searchsorted(matched_groups, group_ids, side)
            for side in ("left", "right")
        )
        query_idx = np.repeat(np.arange(len(letters)), ends - starts)
        leaves = leaves[concat_ranges(starts, ends - starts)].astype(np.uint64)

        pairs, index_size = [], len(self._letters)
        for half_hashes, (keys, order) in zip(self._halves(letters), self._by_half):
            query_keys = half_hashes[query_idx] + leaves
            starts, ends = (
                np.searchsorted(keys, query_keys, side) for side in ("left", "right")
            )
            candidate_idx = order[concat_ranges(starts, ends - starts)]
            pairs.append(
                np.repeat(query_idx, ends - starts) * index_size + candidate_idx
            )
        return np.stack(np.divmod(np.union1d(*pairs), index_size))

    def _halves(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        length = self._letters.shape[1]
        return row_hashes(letters[:, : length // 2]), row_hashes(
            letters[:, length // 2 - length :]
        )


def _row_sums(counts: np.ndarray) -> np.ndarray:
    """Sum each row in uint8 for speed. Sums are exact up to 2, which is all the search needs."""
    return np.einsum("ij->i", (counts > 0).view(np.uint8) + (counts > 1))
