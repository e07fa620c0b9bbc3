"""Approximate nearest neighbour search by inner product over a sharded index."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    transform,
    xxhash64,
)

from freshet.functions.numbers import is_finite
from freshet.llm.columns import nested_literal, array_sum
from freshet.llm.hashing import mix64
from freshet.llm.projection_index import (
    IndexShard,
    TopKCandidates,
    Projection,
    TreeTop,
    box_distances,
    chi_square_quantile,
    stopping_radii,
)
from freshet.llm.words import matrix_to_binary, binary_to_matrix
from freshet.llm.workers import cache_per_worker
from freshet.operators.tasks import repartition_by_keys
from freshet.sources.scratch import Workspace, kept

# Caps the sample used to build the top of the kd-tree and the number of bounding boxes sent to
# every task. In a larger index, each cell holds multiple shards.
MAX_CELLS = 2**14
SAMPLES_PER_CELL = 64

_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double"
_SHARDS_SCHEMA = (
    "cell long, part long, content binary, low array<double>, high array<double>"
)

# Factor by which the cumulative number of cells searched grows in each round.
_WAVE_GROWTH = 16


@dataclass(frozen=True)
class VectorIndex:
    """A materialized table with one `IndexShard` per row, reusable across searches.

    Each kd-tree cell is split into `parts` shards. `boxes` holds the bounding box of each cell.
    """

    table: DataFrame
    projection: Projection
    boxes: np.ndarray
    parts: int

    @property
    def shards(self) -> int:
        return len(self.boxes) * self.parts


def build_index(
    df: DataFrame,
    num_projections: int = 8,
    values_per_shard: int = 2**19,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> VectorIndex:
    """Index all valid vectors in shards of about `values_per_shard` vector components.

    Shards are the top-level cells of one kd-tree, built from a sample of `SAMPLES_PER_CELL` points
    per cell. Points get a small id-based jitter for partitioning, so that large groups of identical
    vectors are also split across cells.

    A row is skipped if its id is null, or its vector is null, all zeros or has a null or non-finite
    component. Rows with the same id are deduplicated, keeping the vector that sorts last. Shorter
    vectors are zero-padded to the largest dimension. Other columns are ignored.
    """
    with Workspace(df.sparkSession, "vectors") as workspace:
        valid_vectors = workspace.table(_select_valid_vectors(df, id_col, vector_col))
        norm = sqrt(
            array_sum(transform("vector", lambda value: value * value), "double")
        )
        stats = valid_vectors.agg(F.count("*"), F.max(size("vector")), F.max(norm))
        num_vectors, dim, max_norm = stats.first()
        gaussian = np.random.default_rng(seed).standard_normal(
            ((dim or 0) + 1, num_projections)
        )
        projection = Projection(gaussian, max_norm)
        num_shards = -(-num_vectors * (dim or 0) // values_per_shard)
        shards_per_cell = max(1, -(-num_shards // MAX_CELLS))
        num_cells = -(-num_shards // shards_per_cell)

        def build_shard(key: tuple, group: pa.Table) -> pa.Table:
            group = group.sort_by("id")
            vectors = _to_matrix(group["vector"].combine_chunks(), projection)
            shard = IndexShard.build(group["id"].to_numpy(), vectors, projection)
            row = [
                *(scalar.as_py() for scalar in key),
                shard.to_bytes(),
                *shard.boxes[1].tolist(),
            ]
            return pa.table(
                [[value] for value in row], ["cell", "part", "content", "low", "high"]
            )

        assigned = _with_cells(valid_vectors, projection, num_vectors, num_cells)
        partitioned = repartition_by_keys(
            assigned.withColumn("part", _hash_bucket(lit(shards_per_cell))),
            "cell",
            "part",
        )
        shards = partitioned.groupBy("cell", "part").applyInArrow(
            build_shard, _SHARDS_SCHEMA
        )
        table = Workspace(df.sparkSession, "index").table(shards, maxRecordsPerFile=1)
    return VectorIndex(
        table,
        projection,
        _cell_boxes(table, num_cells, num_projections),
        shards_per_cell,
    )


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    confidence: float = 0.97,
    queries_per_block: int = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's top `k` by inner product as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Each true neighbour is found with probability at least `confidence`, and scores are exact in
    double precision. Ties go to the smaller id. A query never matches its own id, and returns all
    other vectors if there are fewer than `k`. Queries are validated as in `build_index`. The result
    is empty if there are no queries or no indexed vectors.

    Cells are probed nearest first, in rounds of increasing size. In each round, a query's k-th best
    score so far sets its stopping radius, and it is routed only to cells within that radius. A task
    searches one shard for one block of queries, so a hot cell is spread over many tasks.
    """
    spark = queries.sparkSession
    projection = index.projection
    boxes = index.boxes
    quantile = chi_square_quantile(confidence, projection.matrix.shape[1])
    get_boxes = cache_per_worker(spark, lambda: boxes)

    def search_shard(shard_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
        query_ids = query_rows["id"].to_numpy()
        top_k = TopKCandidates(query_rows["floor"].to_numpy(), k)
        if len(shard_rows) and len(query_rows):
            shard = IndexShard.from_bytes(shard_rows["content"][0].as_py())
            vectors = _to_matrix(query_rows["vector"].combine_chunks(), projection)
            shard.search(query_ids, vectors, projection, top_k, quantile)
        query_idx, neighbour_ids, scores = top_k.settle()
        return pa.table(
            {"query_id": query_ids[query_idx], "vec_id": neighbour_ids, "score": scores}
        )

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    neighbours = (
        spark.createDataFrame([], _NEIGHBOURS_SCHEMA).limit(0).withColumn("rank", rank)
    )
    with Workspace(spark, "search") as workspace:
        truncated_vector = F.slice("vector", 1, len(projection.matrix) - 1)
        truncated_queries = _select_valid_vectors(
            queries, id_col, vector_col
        ).withColumn("vector", truncated_vector)
        valid_queries, cell_ranks = workspace.table(
            truncated_queries.filter(_is_nonzero(col("vector")))
        ), slice(0, 1)
        while cell_ranks.start < len(boxes):
            thresholds = neighbours.filter(col("rank") == k).selectExpr(
                "query_id AS id", "score AS floor"
            )
            with_thresholds = valid_queries.join(thresholds, "id", "left").fillna(
                -np.inf, "floor"
            )
            cells = _candidate_cells(projection, get_boxes, quantile, cell_ranks)
            routed_queries = workspace.table(with_thresholds.withColumn("cells", cells))
            if (
                cogrouped := _cogroup_shards_with_queries(
                    index, routed_queries, queries_per_block
                )
            ) is None:
                break
            candidates = cogrouped.applyInArrow(
                search_shard, _NEIGHBOURS_SCHEMA
            ).unionByName(neighbours.drop("rank"))
            neighbours = workspace.table(
                candidates.withColumn("rank", rank).filter(col("rank") <= k)
            )
            cell_ranks = slice(cell_ranks.stop, cell_ranks.stop * _WAVE_GROWTH)
        return kept(
            neighbours.select("query_id", "rank", "vec_id", "score"), "neighbours"
        )


def _with_cells(
    df: DataFrame, projection: Projection, num_vectors: int, num_cells: int
) -> DataFrame:
    def project_with_jitter(ids: pa.Array, vectors: pa.Array) -> np.ndarray:
        jitter = mix64(ids.to_numpy().astype(np.uint64)) * 2.0**-84
        return projection.points(_to_matrix(vectors, projection)) + jitter[:, None]

    @arrow_udf("binary")
    def project_to_binary(ids: pa.Array, vectors: pa.Array) -> pa.Array:
        return matrix_to_binary(project_with_jitter(ids, vectors))

    sampled_df = df.filter(
        _hash_bucket(lit(max(1, num_vectors)))
        < (num_cells > 1) * num_cells * SAMPLES_PER_CELL
    )
    sample = (
        sampled_df.select(project_to_binary("id", "vector"))
        .toArrow()[0]
        .combine_chunks()
    )
    tree = TreeTop.build(
        binary_to_matrix(sample, 8 * projection.matrix.shape[1]).view(float), num_cells
    )

    @arrow_udf("long")
    def assign_cell(ids: pa.Array, vectors: pa.Array) -> pa.Array:
        return pa.array(tree.cells(project_with_jitter(ids, vectors)))

    return df.withColumn("cell", assign_cell("id", "vector"))


def _cell_boxes(shards: DataFrame, num_cells: int, num_projections: int) -> np.ndarray:
    """Return the bounding box of each cell. Empty cells get a box at infinity."""
    corners = [
        array(*(agg_func(col(name)[axis]) for axis in range(num_projections)))
        for name, agg_func in (("low", F.min), ("high", F.max))
    ]
    boxes = np.full((num_cells, 2, num_projections), np.inf)
    for cell, *box in shards.groupBy("cell").agg(*corners).collect():
        boxes[cell] = box
    return boxes


def _candidate_cells(
    projection: Projection,
    get_boxes: Callable[[], np.ndarray],
    quantile: float,
    cell_ranks: slice,
) -> Column:
    """Return the cells to probe for each query.

    Sorts cells by distance, takes the `cell_ranks` slice, and keeps those within the stopping
    radius for the query's score threshold (``floor``).
    """

    @arrow_udf("array<long>")
    def select_cells(vectors: pa.Array, thresholds: pa.Array) -> pa.Array:
        queries = _to_matrix(vectors, projection)
        cells_per_query = []
        radii = stopping_radii(
            thresholds.to_numpy(), projection.scales(queries), quantile
        )
        for centre, radius in zip(projection.centres(queries), radii):
            distances = box_distances(get_boxes(), centre)
            candidates = np.argsort(distances, kind="stable")[cell_ranks]
            cells_per_query.append(candidates[distances[candidates] <= radius])
        return pa.array(cells_per_query, pa.list_(pa.int64()))

    return select_cells("vector", "floor")


def _cogroup_shards_with_queries(
    index: VectorIndex, routed_queries: DataFrame, queries_per_block: int
):
    """Cogroup each shard with every query block routed to it, or return None if none are routed."""
    probes = routed_queries.withColumn("cell", explode("cells")).drop("cells")
    query_counts = dict(probes.groupBy("cell").count().collect())
    if not query_counts:
        return None
    block_counts = [
        -(-query_counts.get(cell, 0) // queries_per_block)
        for cell in range(len(index.boxes))
    ]
    num_blocks = nested_literal(block_counts, "array<long>")[col("cell").cast("int")]
    keys = ("cell", "part", "block")
    shards = index.table.filter(col("cell").isin(*query_counts)).withColumn(
        "block", _explode_range(num_blocks)
    )
    queries = probes.withColumn("block", _hash_bucket(num_blocks)).withColumn(
        "part", _explode_range(lit(index.parts))
    )
    shards, queries = (
        repartition_by_keys(df, *keys).groupBy(*keys) for df in (shards, queries)
    )
    return shards.cogroup(queries)


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vector = col(vector_col).cast("array<double>")
    all_finite = forall(vector, lambda value: value.isNotNull() & is_finite(value))
    valid_df = df.filter(col(id_col).isNotNull() & all_finite & _is_nonzero(vector))
    return valid_df.groupBy(col(id_col).cast("long").alias("id")).agg(
        F.max(vector).alias("vector")
    )


def _is_nonzero(vector: Column) -> Column:
    return exists(vector, lambda value: value != 0)


def _hash_bucket(num_buckets: Column) -> Column:
    return pmod(xxhash64("id"), num_buckets)


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0).cast("long"), count - 1))


def _to_matrix(vectors: pa.Array, projection: Projection) -> np.ndarray:
    dim = len(projection.matrix) - 1
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    return matrix
