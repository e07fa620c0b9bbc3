"""Building blocks for a vector index: a sharded kd-tree over a few Gaussian random projections.

Search follows SRS (Sun et al., 2014). The squared distance under m Gaussian projections is the true
squared distance times a chi-square variable with m degrees of freedom. Once the projected search
radius is large relative to the current k-th best distance, a better vector is therefore unlikely
to lie outside it.
"""

import io
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

LEAF_SIZE = 48

# Well above the floating-point error of inner products of unit vectors.
_ROUNDING_TOLERANCE = 1e-11


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Return the inverse chi-square CDF at `probability`, computed by bisection."""

    def cdf(x: float) -> float:
        exponents = (degrees_of_freedom / 2 + n for n in range(int(x) + 50))
        return sum(
            math.exp(a * math.log(x / 2) - x / 2 - math.lgamma(a + 1))
            for a in exponents
        )

    low, high = 0.0, 100.0 + 4 * degrees_of_freedom
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (mid, high) if cdf(mid) < probability else (low, mid)
    return high


class TopKCandidates:
    """Tracks the top `k` verified candidates per query, breaking ties by the smaller id.

    ``floors`` holds each query's score threshold: the minimum score a candidate needs to qualify.
    """

    def __init__(self, thresholds: np.ndarray, k: int):
        self.floors = thresholds.copy()
        self._k = k
        self._waiting = 0
        self._parts = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        self._parts.append((query_idx, ids, scores))
        self._waiting += len(ids)
        if self._waiting > self._k * len(self.floors):
            self.settle()

    def settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Prune to the top k, update the thresholds, and return query indices, ids and scores."""
        query_idx, ids, scores = map(np.concatenate, zip(*self._parts))
        order = np.lexsort((ids, -scores, query_idx))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        kth = order[ranks == self._k - 1]
        top_k = order[ranks < self._k]
        np.maximum.at(self.floors, query_idx[kth], scores[kth])
        self._parts, self._waiting = [(query_idx[top_k], ids[top_k], scores[top_k])], 0
        return self._parts[0]


class Projection(NamedTuple):
    """The Gaussian random projection shared by all shards of an index.

    Vectors are divided by the maximum norm (`longest`) and augmented with one coordinate that puts
    them on the unit sphere. This reduces maximum inner product search to Euclidean nearest
    neighbour search (Bachrach et al., 2014).
    """

    matrix: np.ndarray
    longest: float

    def points(self, vectors: np.ndarray) -> np.ndarray:
        """Scale, augment and project the vectors to be indexed."""
        scaled = vectors / self.longest
        extra_coord = np.sqrt((1 - (scaled**2).sum(axis=1)).clip(0))
        return np.column_stack([scaled, extra_coord]) @ self.matrix

    def centres(self, queries: np.ndarray) -> np.ndarray:
        """Normalize and project non-zero queries to get their search centres."""
        return queries / np.linalg.norm(queries, axis=1)[:, None] @ self.matrix[:-1]

    def scales(self, queries: np.ndarray) -> np.ndarray:
        """Return the upper bound on each query's score."""
        return np.linalg.norm(queries, axis=1) * self.longest


def stopping_radii(
    thresholds: np.ndarray, max_scores: np.ndarray, quantile: float
) -> np.ndarray:
    """Return each query's squared stopping radius: k-th best squared distance times `quantile`."""
    return quantile * ((2 - 2 * thresholds / max_scores).clip(0) + _ROUNDING_TOLERANCE)


def box_distances(boxes: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared distances from centres to bounding boxes given as (min, max) corners."""
    axis_distances = np.maximum(
        boxes[..., 0, :] - centres, centres - boxes[..., 1, :]
    ).clip(0)
    return (axis_distances**2).sum(axis=-1)


class TreeTop(NamedTuple):
    """The top levels of the kd-tree, which partition the space into *cells*.

    Split n separates cell n - 1 from cell n.
    """

    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def build(cls, sample: np.ndarray, num_cells: int) -> "TreeTop":
        """Partition sample points into evenly sized cells, always splitting on the widest axis."""
        tree = cls(np.zeros(num_cells, int), np.zeros(num_cells))
        stack = [(0, num_cells, sample)]
        while stack:
            start, end, node_points = stack.pop()
            if (mid := (start + end) // 2) > start and len(node_points):
                tree.axes[mid] = axis = np.ptp(node_points, axis=0).argmax()
                tree.cuts[mid] = np.quantile(
                    node_points[:, axis], (mid - start) / (end - start)
                )
                is_above = node_points[:, axis] > tree.cuts[mid]
                stack += [
                    (start, mid, node_points[~is_above]),
                    (mid, end, node_points[is_above]),
                ]
        return tree

    def cells(self, points: np.ndarray) -> np.ndarray:
        """Return the cell index of each point."""
        start = np.zeros(len(points), int)
        end = np.full(len(points), len(self.cuts))
        for _ in range(len(self.cuts).bit_length()):
            mid = (start + end) // 2
            is_above = points[np.arange(len(points)), self.axes[mid]] > self.cuts[mid]
            start = np.where(is_above, mid, start)
            end = np.where(is_above, end, mid)
        return start


class IndexShard(NamedTuple):
    """Vectors in the leaf order of a balanced kd-tree, where node n has children 2n and 2n + 1."""

    ids: np.ndarray
    vectors: np.ndarray
    points: np.ndarray
    boxes: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, projection: Projection
    ) -> "IndexShard":
        """Project the vectors and repeatedly split them at the median of the widest axis."""
        points = projection.points(vectors)
        order = np.arange(len(ids))
        boxes = np.zeros((4 * (len(ids) // LEAF_SIZE + 1), 2, points.shape[1]))
        stack = [(1, 0, len(ids))]
        while stack:
            node, start, end = stack.pop()
            node_points = points[order[start:end]]
            mid = (start + end) // 2
            boxes[node] = node_points.min(axis=0), node_points.max(axis=0)
            if end - start > LEAF_SIZE:
                axis_values = node_points[:, np.ptp(node_points, axis=0).argmax()]
                order[start:end] = order[start:end][
                    np.argsort(axis_values, kind="stable")
                ]
                stack += [(2 * node, start, mid), (2 * node + 1, mid, end)]
        return cls(ids[order], vectors[order], points[order], boxes)

    def to_bytes(self) -> bytes:
        np.savez(buffer := io.BytesIO(), **self._asdict())
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "IndexShard":
        return cls(**np.load(io.BytesIO(data)))

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        projection: Projection,
        top_k: TopKCandidates,
        quantile: float,
    ) -> int:
        """Update `top_k`, expanding each query's projected radius up to its stopping radius.

        A leaf is scored at most once per query, with a single matrix multiplication, when one of
        its points first falls within the radius. Vectors with the query's own id are skipped.
        Returns the number of query-vector pairs scored.
        """
        centres = projection.centres(queries)
        max_scores = projection.scales(queries)
        max_radii = (abs(self.boxes[1] - centres[:, None]).max(axis=1) ** 2).sum(axis=1)

        def get_radius_limits() -> np.ndarray:
            return np.minimum(
                stopping_radii(top_k.floors, max_scores, quantile),
                max_radii + _ROUNDING_TOLERANCE,
            )

        min_sample_distances = _squared_distances(
            centres, self.points[::LEAF_SIZE]
        ).min(axis=1)
        initial_radii = np.minimum(
            np.maximum(min_sample_distances / 16, max_radii / 4**8), get_radius_limits()
        )
        radii = (
            np.where(np.isfinite(top_k.floors), get_radius_limits(), initial_radii)
            + _ROUNDING_TOLERANCE
        )
        is_verified = np.zeros((len(self.boxes), len(query_ids)), np.bool_)
        active_idx = np.arange(len(query_ids))
        num_scored = 0
        while len(active_idx):
            for node, leaf, nearby_idx in self._leaves(centres, active_idx, radii):
                nearby_idx = nearby_idx[~is_verified[node, nearby_idx]]
                distances = _squared_distances(centres[nearby_idx], self.points[leaf])
                nearby_idx = nearby_idx[distances.min(axis=1) <= radii[nearby_idx]]
                is_verified[node, nearby_idx], scores = (
                    True,
                    queries[nearby_idx] @ self.vectors[leaf].T,
                )
                num_scored += scores.size
                thresholds = (
                    top_k.floors[nearby_idx]
                    - _ROUNDING_TOLERANCE * max_scores[nearby_idx]
                )
                rows, cols = np.nonzero(scores >= thresholds[:, None])
                is_not_self = query_ids[nearby_idx[rows]] != self.ids[leaf][cols]
                query_idx = nearby_idx[rows[is_not_self]]
                vector_idx = leaf.start + cols[is_not_self]
                # Sum from left to right so that identical vectors get exactly the same score.
                exact_scores = np.cumsum(
                    queries[query_idx] * self.vectors[vector_idx], axis=1
                )[:, -1]
                top_k.offer(query_idx, self.ids[vector_idx], exact_scores.copy())
            top_k.settle()
            limits = get_radius_limits()
            active_idx = active_idx[radii[active_idx] < limits[active_idx]]
            radii = np.minimum(4 * radii, limits)
        return num_scored

    def _leaves(
        self, centres: np.ndarray, active_idx: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[int, slice, np.ndarray]]:
        """Traverse the tree once, yielding each leaf with the queries in range of its bounding box."""
        stack = [(1, 0, len(self.ids), active_idx)]
        while stack:
            node, start, end, nearby_idx = stack.pop()
            nearby_idx = nearby_idx[
                box_distances(self.boxes[node], centres[nearby_idx])
                <= radii[nearby_idx]
            ]
            mid = (start + end) // 2
            if len(nearby_idx) and end - start > LEAF_SIZE:
                stack += [
                    (2 * node, start, mid, nearby_idx),
                    (2 * node + 1, mid, end, nearby_idx),
                ]
            elif len(nearby_idx):
                yield node, slice(start, end), nearby_idx


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return -2 * left @ right.T + (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1)
