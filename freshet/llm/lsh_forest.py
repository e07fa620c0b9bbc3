"""Near-duplicate candidate generation using a sort-based LSH forest (Bawa et al., 2005)."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, arrow_udf, concat, explode, lag, lit, substring

from freshet.llm.components import EDGES_SCHEMA
from freshet.llm.words import binary_to_matrix
from freshet.sources.scratch import Workspace

# Each tree sorts all documents, so prefixes are shortened if they would need more trees than this.
_TREE_BUDGET = 64

# The tree id must fit in the first byte of a path.
_MAX_TREES = 256


@dataclass(frozen=True)
class Forest:
    """An LSH forest in which each tree sorts documents by a path of `max_depth` MinHash values.

    The first `min_depth` values are specific to the tree, and candidates must share at least that
    prefix. Deeper levels reuse the values of subsequent trees. Two documents with similarity ``s``
    share no such prefix with probability ``(1 - s ** min_depth) ** trees``.
    """

    trees: int = 24
    min_depth: int = 6
    max_depth: int = 23
    leaf_size: int = 4

    @classmethod
    def reaching(cls, similarity: float, miss_rate: float) -> "Forest":
        """Create a forest with a false negative rate of at most `miss_rate` at `similarity`."""
        if not (0 < similarity <= 1 and 0 < miss_rate < 1):
            raise ValueError(
                "The similarity must lie in (0, 1] and the miss rate in (0, 1)"
            )
        for depth in range(cls.min_depth, 0, -1):
            collision_prob = similarity**depth
            num_trees = (
                math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
                if collision_prob < 1
                else 1
            )
            if num_trees <= _TREE_BUDGET:
                break
        if num_trees > _MAX_TREES:
            raise ValueError(
                f"Similarity {similarity} needs {num_trees} trees, over {_MAX_TREES}"
            )
        return cls(num_trees, depth)

    @property
    def signature_length(self) -> int:
        return self.trees * self.min_depth

    def neighbours(self, paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of candidate pairs in sorted `paths`, each prefixed by a tree id.

        Each row is paired with its adjacent rows, one of which shares its longest common prefix,
        and with the other rows in its leaf. A leaf is just deep enough to hold at most `leaf_size`
        rows, so dense regions require longer prefixes than sparse ones.
        """
        prefix_lengths = (
            np.logical_and.accumulate(paths[1:] == paths[:-1], axis=1).sum(axis=1) - 1
        )
        # Compute each row's common prefix length with each of the next `leaf_size` rows.
        lookahead = sliding_window_view(
            np.pad(prefix_lengths, (0, self.leaf_size)), self.leaf_size
        )
        shared_depths = np.minimum.accumulate(lookahead, axis=1)
        overflow_depths = np.pad(shared_depths[:, -1], (self.leaf_size, 0))
        overflow_windows = sliding_window_view(overflow_depths, self.leaf_size + 1)
        is_candidate = shared_depths >= self.min_depth
        is_candidate[:, 1:] &= (
            shared_depths[:, 1:] > overflow_windows.max(axis=1)[:, None]
        )
        rows, offsets = np.nonzero(is_candidate)
        return rows, rows + offsets + 1


def candidate_pairs(
    sketches: DataFrame, forest: Forest, workspace: Workspace
) -> DataFrame:
    """Return ``doc_id`` pairs (``a``, ``b``) that transitively connect documents sharing a prefix.

    ``agreement`` is the fraction of matching ``signature`` values. Pairs are returned even if it is
    low, because two near-duplicates may be connected only through dissimilar documents.

    All trees are sorted in one range shuffle with the id as a tiebreaker, so dense regions are
    spread across partitions and each document has a bounded number of neighbours. The first and
    last rows of the partitions are paired by prefix to reconnect regions that span partitions.
    """
    signature_length = forest.signature_length
    path_width = 1 + min(forest.max_depth, forest.signature_length)
    doubled_signature = concat("signature", "signature")
    paths = [
        concat(
            lit(bytes([tree])),
            substring(doubled_signature, 1 + tree * forest.min_depth, path_width - 1),
        )
        for tree in range(forest.trees)
    ]

    def make_boundary_row(ids: np.ndarray, path: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {"a": ids, "b": ids, "prefix": [path[: 1 + forest.min_depth].tobytes()]}
        )

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = np.empty(0, np.int64)
        path_matrix = np.empty((0, path_width), np.uint8)
        for batch_idx, batch in enumerate(batches):
            ids = np.concatenate([ids[-forest.leaf_size :], batch["doc_id"].to_numpy()])
            path_matrix = np.vstack(
                [
                    path_matrix[-forest.leaf_size :],
                    binary_to_matrix(batch["path"], path_width),
                ]
            )
            if batch_idx == 0:
                yield make_boundary_row(ids[:1], path_matrix[0])
            pairs = ids[np.stack(forest.neighbours(path_matrix))]
            null_prefixes = pa.nulls(pairs.shape[1], pa.binary())
            yield pa.record_batch(
                {
                    "a": pairs.max(axis=0),
                    "b": pairs.min(axis=0),
                    "prefix": null_prefixes,
                }
            )
        if len(ids):
            yield make_boundary_row(ids[-1:], path_matrix[-1])

    @arrow_udf("double")
    def compute_agreement(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            (
                binary_to_matrix(left, signature_length)
                == binary_to_matrix(right, signature_length)
            ).mean(axis=1)
        )

    candidates = workspace.table(
        sketches.select(explode(array(*paths)).alias("path"), "doc_id")
        .orderBy("path", "doc_id")
        .mapInArrow(generate_pairs, f"{EDGES_SCHEMA}, prefix binary")
        .repartition("a")
        .distinct()
    )
    previous_id = lag("a").over(Window.partitionBy("prefix").orderBy("a"))
    boundary_pairs = (
        candidates.filter("prefix IS NOT NULL")
        .select("a", previous_id.alias("b"))
        .dropna()
    )
    pairs = candidates.filter("prefix IS NULL").select("a", "b").union(boundary_pairs)
    for side in "ab":
        pairs = pairs.join(
            sketches.selectExpr(f"doc_id AS {side}", f"signature AS of_{side}"), side
        )
    return pairs.select("a", "b", compute_agreement("of_a", "of_b").alias("agreement"))
