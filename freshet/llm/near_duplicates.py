"""Detect and group exact and near-duplicate documents.

1. Compute a sketch of every text in one pass, and deduplicate documents with identical shingle
   sets.
2. Generate candidate pairs with an LSH forest. Their connected components are called *families*.
   Documents that share a prefix in any tree are in the same family, regardless of bucket size.
3. Partition each family into blocks of bounded size and verify matches on the full shingle sets.
   The family's most central member, its *anchor*, is replicated to every block. Every other text
   goes to one task, and a large near-duplicate cluster is connected via its anchor in linear time.
4. Members of a multi-block family that are not connected to the anchor are *stragglers*. Counting
   the shingles unique to each member identifies, in linear time, *distinctive* members that cannot
   match each other, such as pages that share only a template.
5. Split families that are still oversized by their members' rarest shingles; see `crowds`.
6. Within each group, compare pairs that have a straggler and at most one distinctive member, block
   by block. This is superlinear only for a large cluster that no shingle can split.
7. Compute the connected components of the verified edges.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    posexplode,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from freshet.functions.numbers import zero_if_null
from freshet.llm.columns import by_name, text_or_empty, unique_column_name
from freshet.llm.components import (
    EDGES_SCHEMA,
    connected_components,
    min_reachable_ids,
    build_star_edges,
)
from freshet.llm.crowds import assign_candidate_groups
from freshet.llm.lsh_forest import Forest, candidate_pairs
from freshet.llm.shingles import ShingleSets, similar_pairs
from freshet.llm.words import matrix_to_binary, iter_slices
from freshet.llm.workers import limit_arrow_batch_size
from freshet.operators.joins import can_broadcast, lookup_join, semi_join
from freshet.operators.tasks import repartition_by_keys
from freshet.sources.scratch import Workspace, kept

_SKETCHES_SCHEMA = "doc_id long, n_shingles long, fingerprint binary, signature binary"

# Block verification output per member: the minimum reachable id and, in multi-block families, the
# symmetric difference between its shingles and the anchor's.
_MEMBERS_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["family", "doc_id", "n_shingles", "reached"], pa.int64()),
        "is_anchored": pa.bool_(),
        "changes": pa.list_(pa.int64()),
    }
)

_SLICE_BYTES = 2**20


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and block size limits for near-duplicate detection.

    Documents match if the Jaccard similarity of their shingle sets is at least `percent` percent.
    The false negative rate is at most `miss_rate` at the threshold, and lower above it. A block
    holds about `block_shingles` shingles or `block_documents` documents, whichever is hit first.
    """

    percent: int = 80
    shingle_words: int = 5
    miss_rate: float = 1e-5
    block_shingles: int = 2**20
    block_documents: int = 256

    @property
    def forest(self) -> Forest:
        return Forest.reaching(self.percent / 100, self.miss_rate)

    def blocks(self, shingle_count: Column) -> Column:
        """Return an aggregate for the number of blocks a group needs, ignoring null counts."""
        row_weight = greatest(
            shingle_count, lit(self.block_shingles // self.block_documents)
        )
        return ceil(
            F.sum(when(shingle_count.isNotNull(), row_weight).otherwise(0))
            / self.block_shingles
        )


def find_duplicate_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the
    shingle width yields one shingle. A null or blank text yields none and never matches. The
    component id is the minimum id in the connected component, and that document is the one kept.

    Rows with the same id count as one document, which can match on any of its texts and reports
    the largest shingle count. Rows with a null id are dropped, other columns are ignored, and empty
    input returns no rows. A worker needs memory of about 20 times the size of the longest text.
    """
    texts = docs.select(
        col(id_col).cast("long").alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    texts = texts.where("doc_id IS NOT NULL")
    limit_arrow_batch_size(docs.sparkSession)
    with Workspace(docs.sparkSession, "duplicates") as workspace:
        sketches = workspace.table(_compute_sketches(texts, config))
        non_empty = sketches.where("n_shingles > 0")
        distinct_sketches = workspace.table(
            non_empty.groupBy("fingerprint").agg(
                *(
                    F.min(name).alias(name)
                    for name in ("doc_id", "n_shingles", "signature")
                ),
                count("*").alias("copies"),
            )
        )
        canonical_ids = distinct_sketches.where("copies > 1").selectExpr(
            "fingerprint", "doc_id AS b"
        )
        fingerprints = non_empty.selectExpr("fingerprint", "doc_id AS a")
        exact_edges = lookup_join(
            fingerprints, canonical_ids, "fingerprint", salt_on="a"
        ).select("a", "b")

        families = _build_candidate_families(distinct_sketches, config, workspace)
        # Broadcast the families if possible, to avoid shuffling texts that have no candidates.
        families = families.hint("broadcast" if can_broadcast(families) else "merge")
        members = workspace.table(
            _verify_within_blocks(texts.join(families, "doc_id"), config)
        )
        edges = exact_edges.union(members.select("doc_id", "reached"))
        unresolved = workspace.table(_prune_members(members, config.percent, workspace))
        if not unresolved.isEmpty():
            assignments = assign_candidate_groups(
                unresolved, config.percent, config.block_documents, workspace
            )
            grouped_members = workspace.table(
                unresolved.drop("slack").join(assignments, "key")
            )
            edges = edges.union(
                workspace.table(
                    _find_straggler_edges(grouped_members, config, workspace)
                )
            )
        components = connected_components(edges, workspace).withColumnRenamed(
            "node", "doc_id"
        )

        shingle_counts = sketches.groupBy("doc_id").agg(
            F.max("n_shingles").alias("n_shingles")
        )
        groups = shingle_counts.join(components, "doc_id", "left").selectExpr(
            "doc_id", "n_shingles", "coalesce(component, doc_id) AS component_id"
        )
        return kept(groups.withColumn("kept", expr("doc_id = component_id")), "groups")


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the documents that `find_duplicate_groups` marks as kept, with all their columns.

    Rows with a null id pass through. Rows with the same id are deduplicated, keeping the one whose
    text sorts last.
    """
    row_col = unique_column_name(docs, "row")
    id_key = col(id_col).cast("long").alias("doc_id")
    kept_ids = (
        find_duplicate_groups(docs, config, id_col, text_col)
        .where("kept")
        .select("doc_id")
    )
    row_struct = struct(*map(by_name, docs.columns))
    unique_docs = docs.groupBy(id_key).agg(
        max_by(row_struct, text_or_empty(text_col)).alias(row_col)
    )
    deduplicated = unique_docs.join(kept_ids, "doc_id", "left_semi").select(
        f"{row_col}.*"
    )
    return deduplicated.union(docs.where(col(id_col).isNull()))


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, shingle_sets in _iter_shingle_sets(batches, config.shingle_words):
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": np.diff(shingle_sets.offsets),
                    "fingerprint": matrix_to_binary(shingle_sets.fingerprints()),
                    "signature": matrix_to_binary(
                        shingle_sets.signatures(config.forest.signature_length)
                    ),
                }
            )

    return docs.mapInArrow(sketch_partition, _SKETCHES_SCHEMA)


def _build_candidate_families(
    sketches: DataFrame, config: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Return each document in a candidate pair with its ``family``, anchor and block count."""
    pairs = workspace.table(candidate_pairs(sketches, config.forest, workspace))
    labels = connected_components(pairs, workspace).toDF("doc_id", "family")
    endpoints = pairs.select(explode(array("a", "b")).alias("doc_id"), "agreement")
    # Adding one to the denominator biases the mean agreement towards high-degree members.
    centrality = (F.sum("agreement") / (count("*") + 1)).alias("centrality")
    family_plans = (
        labels.join(endpoints.groupBy("doc_id").agg(centrality), "doc_id")
        .join(sketches.select("doc_id", "n_shingles"), "doc_id")
        .groupBy("family")
        .agg(
            max_by("doc_id", "centrality").alias("anchor"),
            config.blocks(col("n_shingles")).alias("blocks"),
        )
    )
    return workspace.table(
        lookup_join(labels, workspace.table(family_plans), "family", salt_on="doc_id")
    )


def _verify_within_blocks(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compare the full shingle sets within each block and return `_MEMBERS_SCHEMA` rows."""

    def verify_block(block: list[tuple[dict, np.ndarray]]) -> Iterator[tuple]:
        block = list(
            {
                (row["doc_id"], shingles.tobytes()): (row, shingles)
                for row, shingles in block
            }.values()
        )
        plan = block[0][0]
        shingle_sets = [shingles for _, shingles in block]
        ids, sizes = np.array(
            [(row["doc_id"], len(shingles)) for row, shingles in block]
        ).T
        anchor_idx = np.argmax(ids == plan["anchor"])
        diffs = [
            np.setxor1d(shingles, shingle_sets[anchor_idx], assume_unique=True)
            for shingles in shingle_sets
        ]
        min_ids = min_reachable_ids(
            ids, *similar_pairs(diffs, sizes, config.percent)
        ).tolist()
        for doc_id, size, min_id, diff in zip(
            ids.tolist(), sizes.tolist(), min_ids, diffs
        ):
            stored_diff = diff.view(np.int64) if plan["blocks"] > 1 else None
            yield plan["family"], doc_id, size, min_id, min_id == min_ids[
                anchor_idx
            ], stored_diff

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (row, shingles)
            for chunk, shingle_sets in _iter_shingle_sets(batches, config.shingle_words)
            for row, shingles in zip(
                chunk.drop_columns("text").to_pylist(), shingle_sets.each()
            )
            if len(shingles)
        )
        blocks = groupby(rows, lambda entry: (entry[0]["family"], entry[0]["block"]))
        results = (
            result for _, block in blocks for result in verify_block(list(block))
        )
        for chunk in batched(results, 1024):
            yield pa.record_batch(list(zip(*chunk)), _MEMBERS_SCHEMA)

    block_ids_sql = "if(doc_id = anchor, sequence(0L, blocks - 1), array(pmod(xxhash64(doc_id), blocks)))"
    partitioned = repartition_by_keys(
        members.withColumn("block", explode(expr(block_ids_sql))), "family", "block"
    )
    sorted_members = partitioned.sortWithinPartitions(
        "family", "block", "doc_id", "text"
    )
    return sorted_members.mapInArrow(
        verify_partition, from_arrow_schema(_MEMBERS_SCHEMA)
    )


def _prune_members(
    members: DataFrame, threshold_pct: int, workspace: Workspace
) -> DataFrame:
    """Return the members of multi-block families that could be in a match involving a straggler.

    The symmetric difference of two matching sets is at most a fixed fraction of their combined
    size, and it includes every ``changes`` entry unique to either one within the family. A member's
    ``slack`` is its share of that budget minus its unique entries, so a pair with negative total
    slack is safe to prune. A member with negative slack is distinctive. The anchor is excluded
    because it has already been compared with every member.
    """
    with_diffs = members.where("size(changes) > 0").withColumn(
        "key", xxhash64("doc_id", "changes")
    )
    unresolved_families = workspace.table(
        with_diffs.where("NOT is_anchored").select("family").distinct()
    )
    candidates = semi_join(with_diffs, unresolved_families, "family", salt_on="key")
    unique_counts = (
        candidates.select("family", "key", explode("changes").alias("shingle"))
        .groupBy("family", "shingle")
        .agg(F.min("key").alias("key"), F.max("key").alias("last_key"))
        .where("key = last_key")
        .groupBy("key")
        .agg(count("*").alias("alone"))
    )
    slack = (100 - threshold_pct) * col("n_shingles") - (
        100 + threshold_pct
    ) * zero_if_null("alone")
    with_counts = candidates.join(unique_counts, "key", "left")
    member_slack = workspace.table(
        with_counts.select("family", "key", "is_anchored", slack.alias("slack"))
    )
    max_slack = member_slack.groupBy("family").agg(
        F.max("slack").alias("of_any"),
        F.max(when(~col("is_anchored"), col("slack"))).alias("of_straggler"),
    )
    with_max_slack = lookup_join(
        member_slack, workspace.table(max_slack), "family", salt_on="key"
    )
    eligible = with_max_slack.where(
        "slack + if(is_anchored, of_straggler, of_any) >= 0"
    )
    return with_diffs.join(eligible.select("key", "slack"), "key")


def _find_straggler_edges(
    members: DataFrame, config: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Compare each group's blocks pairwise, unless both are anchored or both are distinctive."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in batch.to_pandas().itertuples(False, None)
        )
        for _, tile in groupby(rows, lambda row: row[:3]):
            *_, min_ids, sizes, diffs = zip(*tile)
            pairs = similar_pairs(list(diffs), np.array(sizes), config.percent)
            yield build_star_edges(np.array(min_ids), *pairs)

    # `kind` is a bitmask (1 = anchored, 2 = distinctive) that also forms a block id's low two bits.
    members = members.withColumn("kind", expr("int(is_anchored) + 2 * int(slack < 0)"))
    sizes_by_kind = (when(col("kind") == kind, F.size("changes")) for kind in range(4))
    # A group that fits in two blocks is compared as a single block.
    is_small = config.blocks(F.size("changes")) <= 2
    block_counts = when(is_small, lit([1])).otherwise(
        array(*map(config.blocks, sizes_by_kind))
    )
    group_plans = members.groupBy("group").agg(block_counts.alias("blocks"))
    tiles = (
        lookup_join(members, workspace.table(group_plans), "group", salt_on="key")
        .withColumn("kind", expr("if(size(blocks) = 1, 0, kind)"))
        .withColumn("own", expr("4 * pmod(hash(doc_id), blocks[kind]) + kind"))
        .select("*", posexplode("blocks").alias("other_kind", "other_blocks"))
        .where("other_blocks > 0 AND kind & other_kind = 0")
        .withColumn(
            "other", expr("explode(sequence(other_kind, 4 * other_blocks - 1, 4))")
        )
    )
    tiles = tiles.withColumns(
        {"low": least("own", "other"), "high": greatest("own", "other")}
    )
    tile_keys = ["group", "low", "high"]
    partitioned = repartition_by_keys(
        tiles.select(*tile_keys, "reached", "n_shingles", "changes"), *tile_keys
    )
    return partitioned.sortWithinPartitions(*tile_keys).mapInArrow(
        compare_tiles, EDGES_SCHEMA
    )


def _iter_shingle_sets(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[tuple[pa.RecordBatch, ShingleSets]]:
    """Yield batch slices that fit in the CPU cache, each with the shingle sets of its texts."""
    for batch in batches:
        offset = 0
        for texts in iter_slices(batch["text"], _SLICE_BYTES):
            yield batch.slice(offset, len(texts)), ShingleSets.of(texts, shingle_words)
            offset += len(texts)
