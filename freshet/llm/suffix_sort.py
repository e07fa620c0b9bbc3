"""Vectorized multikey quicksort (Bentley and Sedgewick, 1997) for suffixes."""

import numpy as np

from freshet.llm.words import lengths_to_offsets

# Width in bytes of the sort keys used to compare suffixes.
KEY_BYTES = 8


def prefix_sort_keys(data: bytes) -> np.ndarray:
    """Return the `KEY_BYTES` bytes at each offset as integers that preserve lexicographic order."""
    return np.ndarray(len(data), ">u8", data + bytes(KEY_BYTES), strides=1)


def suffix_ranks(
    data: bytes, starts: np.ndarray, length: int, group_ids: np.ndarray | None = None
) -> np.ndarray:
    """Rank suffixes by their first `length` bytes.

    `length` must be at least `KEY_BYTES`, and every suffix must have at least `length` bytes. A
    suffix's rank is the number of smaller suffixes, so ties share their lowest suffix array index.
    Pass ascending `group_ids` to pre-partition suffixes that are already known to differ.

    Each pass splits every active partition three ways around a random pivot. Only suffixes equal
    to the pivot advance to their next key, so matched prefixes are not compared again.
    """
    prefix_keys = prefix_sort_keys(data)
    ranks = np.zeros(len(starts), np.int64)
    indices = np.random.default_rng(0).permutation(len(starts))
    partition_ids = np.zeros_like(indices) if group_ids is None else group_ids[indices]
    keys = prefix_keys[starts[indices]].astype(np.uint64)
    base_ranks = lengths_to_offsets(np.bincount(partition_ids))[:-1]
    depths = np.zeros(len(base_ranks), np.int32)
    while len(indices):
        pivots = np.empty(len(base_ranks), np.uint64)
        pivots[partition_ids] = keys
        pivots = pivots[partition_ids]
        child_ids = 3 * partition_ids + (keys >= pivots) + (keys > pivots)
        sizes = np.bincount(child_ids, minlength=3 * len(base_ranks))
        base_ranks = np.repeat(base_ranks, 3)
        depths = np.repeat(depths, 3)
        base_ranks[1::3] += sizes[::3]
        base_ranks[2::3] += sizes[::3] + sizes[1::3]
        depths[1::3] += KEY_BYTES

        ties = np.flatnonzero(keys == pivots)
        # The last key overlaps the previous one so that it ends exactly at `length`.
        key_offsets = np.minimum(depths[child_ids[ties]], length - KEY_BYTES)
        keys[ties] = prefix_keys[starts[indices[ties]] + key_offsets]

        is_active = (sizes > 1) & (depths < length)
        pending = is_active[child_ids]
        done = np.flatnonzero(~pending)
        ranks[indices[done]] = base_ranks[child_ids[done]]
        indices = indices[pending]
        keys = keys[pending]
        partition_ids = is_active.cumsum()[child_ids[pending]] - 1
        base_ranks = base_ranks[is_active]
        depths = depths[is_active]
    return ranks
