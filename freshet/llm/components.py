"""Distributed connected components for graphs too large for a single task."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    when,
    xxhash64,
)

from freshet.operators.tasks import TASKS_PER_CORE, get_partition_count
from freshet.sources.scratch import Workspace

EDGES_SCHEMA = "a long, b long"

# Each task contracts this many Arrow batches of edges at a time, which bounds its memory use.
_BATCHES_PER_CONTRACTION = 200


def connected_components(edges: DataFrame, output_workspace: Workspace) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, the minimum reachable id.

    `edges` follows `EDGES_SCHEMA`. In each iteration, tasks contract their partition into stars,
    and each edge is relinked to the minimum id known to its lower endpoint. This halves path
    lengths, so few iterations are needed. Edges are partitioned by their higher endpoint, which
    spreads a large star across all tasks; its centre is a key only in a partial aggregate and a
    salted join. Each iteration is materialized in the shared directory, and the result is written
    to `output_workspace`.
    """
    edges = edges.filter("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
    salt = pmod(xxhash64("a"), lit(get_partition_count(edges, TASKS_PER_CORE))).cast(
        "int"
    )
    with Workspace(edges.sparkSession, "components") as workspace:
        while True:
            stars = workspace.table(
                edges.repartition("a").mapInArrow(_contract_edges, EDGES_SCHEMA)
            )
            stars = stars.withColumn("salt", salt)
            node_centres = workspace.table(_aggregate_centres(stars))
            if node_centres.filter("component <> rival").isEmpty():
                return output_workspace.table(node_centres.select("node", "component"))
            edges = _relink_to_min_centre(stars, node_centres)


def min_reachable_ids(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each id's minimum reachable id. Edge endpoints `left` and `right` index into `ids`."""
    nodes, node_indices = np.unique(ids, return_inverse=True)
    labels = np.arange(len(nodes))
    left = node_indices[left]
    right = node_indices[right]
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels = parent_labels
        is_unmerged = labels[left] != labels[right]
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
    return nodes[labels[node_indices]]


def build_star_edges(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Build the minimal `EDGES_SCHEMA` batch that connects each id to its minimum reachable id."""
    nodes, first_indices = np.unique(ids, return_index=True)
    centres = min_reachable_ids(ids, left, right)[first_indices]
    return pa.record_batch(
        {"a": nodes[nodes != centres], "b": centres[nodes != centres]}
    )


def _aggregate_centres(stars: DataFrame) -> DataFrame:
    """Per ``node``, compute the minimum and maximum centre and the ``salts`` of incoming edges.

    There are only a few salts per core, regardless of star size.
    """
    endpoints = stars.select(explode(array("a", "b")).alias("node"), "b", "salt")
    return endpoints.groupBy("node").agg(
        F.min("b").alias("component"),
        F.max("b").alias("rival"),
        collect_set(when(col("node") == col("b"), col("salt"))).alias("salts"),
    )


def _relink_to_min_centre(stars: DataFrame, node_centres: DataFrame) -> DataFrame:
    """Relink each edge to its centre's minimum known id. Centres are replicated once per salt."""
    centres = node_centres.selectExpr(
        "node AS b", "component", "explode(salts) AS salt"
    )
    return stars.join(centres.hint("merge"), ["b", "salt"]).selectExpr(
        "a", "component AS b"
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in batched(batches, _BATCHES_PER_CONTRACTION):
        ids = np.concatenate(
            [batch[endpoint].to_numpy() for endpoint in "ab" for batch in group]
        )
        yield build_star_edges(ids, *np.arange(len(ids)).reshape(2, -1))
