"""Median slope selection in expected O(n log^2 n) time by counting inversions (Matousek, 1991).

When points are sorted by ``y - t * x``, the pairs inverted with respect to ``x`` are those with a
slope below ``t``. The inversions between two such orderings are therefore exactly the pairs whose
slopes lie between the two thresholds, and they can be counted and sampled without enumeration.
"""

from fractions import Fraction

import numpy as np

# Candidate slopes are materialized once at most this many remain.
MAX_SLOPES_IN_MEMORY = 2**17


def median_slope(
    days: np.ndarray, means: np.ndarray, at_once: int = MAX_SLOPES_IN_MEMORY
) -> float | None:
    """Return the exact median of all pairwise slopes. Points must be sorted by day."""
    num_pairs = len(days) * (len(days) - 1) // 2
    if not num_pairs or not np.isfinite(means).all():
        return None
    if num_pairs <= at_once:
        return float(
            np.median(
                _compute_pairwise_slopes(days, means, *np.triu_indices(len(days), 1))
            )
        )
    median_ranks = {(num_pairs - 1) // 2, num_pairs // 2}
    return float(
        np.mean(
            [_select_kth_slope(days, means, rank, at_once) for rank in median_ranks]
        )
    )


class _Inversions:
    """The inversions between two orderings of the points, indexed in merge sort order."""

    def __init__(self, first: np.ndarray, second: np.ndarray):
        size = len(first)
        ranks = np.argsort(second)[first]
        levels = []
        for level in range((size - 1).bit_length()):
            run_ids = np.arange(size) >> level
            keys = np.sort(run_ids * size + ranks)
            right_indices = np.flatnonzero(run_ids & 1)
            left_starts = np.searchsorted(keys, keys[right_indices] - size)
            counts = (run_ids[right_indices] << level) - left_starts
            offset = level * size
            levels.append(
                (
                    second[keys % size],
                    right_indices + offset,
                    left_starts + offset,
                    counts,
                )
            )
        self._points, self._right, self._left, counts = map(
            np.concatenate, zip(*levels)
        )
        self._offsets = np.append(0, counts.cumsum())

    def __len__(self) -> int:
        return int(self._offsets[-1])

    def take(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the pair of point indices for each inversion in `indices`."""
        group_indices = np.searchsorted(self._offsets, indices, "right") - 1
        left_indices = (
            self._left[group_indices] + indices - self._offsets[group_indices]
        )
        return self._points[left_indices], self._points[self._right[group_indices]]


def _select_kth_slope(
    days: np.ndarray, means: np.ndarray, rank: int, at_once: int
) -> float:
    """Select the slope at `rank` by narrowing its bounds with randomly sampled candidate pivots."""
    # Scale to integers so that orderings stay exact even when slopes are equal or nearly equal.
    exact_means = [Fraction(mean) for mean in means.tolist()]
    scale = max(mean.denominator for mean in exact_means)
    x = days.astype(object)
    y = np.array([int(mean * scale) for mean in exact_means], object)

    day_order = np.arange(len(days))
    rng = np.random.default_rng(0)
    low = day_order
    high = day_order[::-1]
    low_rank = 0
    while len(candidates := _Inversions(low, high)) > at_once:
        start_indices, end_indices = candidates.take(
            rng.integers(len(candidates), size=4 * len(days))
        )
        sample = _compute_pairwise_slopes(days, means, start_indices, end_indices)
        sample_rank = (rank - low_rank) * len(sample) // len(candidates)
        margin = int(len(sample) ** 0.5)
        pivot_ranks = np.clip(
            [sample_rank - margin, sample_rank + margin], 0, len(sample) - 1
        )
        for pivot in np.argsort(sample)[pivot_ranks]:
            a, b = start_indices[pivot], end_indices[pivot]
            _, intercept_ranks = np.unique(
                y * (x[b] - x[a]) - x * (y[b] - y[a]), return_inverse=True
            )
            order_below, order_above = (
                np.lexsort((tiebreaker, intercept_ranks))
                for tiebreaker in (day_order, -day_order)
            )
            if rank < len(_Inversions(day_order, order_below)):
                high = order_below
                break
            if rank < (count_through_pivot := len(_Inversions(day_order, order_above))):
                return sample[pivot]
            low, low_rank = order_above, count_through_pivot
    remaining_slopes = _compute_pairwise_slopes(
        days, means, *candidates.take(np.arange(len(candidates)))
    )
    return np.partition(remaining_slopes, rank - low_rank)[rank - low_rank]


def _compute_pairwise_slopes(
    days: np.ndarray,
    means: np.ndarray,
    start_indices: np.ndarray,
    end_indices: np.ndarray,
):
    return (means[end_indices] - means[start_indices]) / (
        days[end_indices] - days[start_indices]
    )
