"""Exact substring deduplication across documents using a suffix array (Lee et al., 2022).

1. Sort a sample of all suffixes to choose splitters for evenly sized buckets.
2. Range-partition the suffixes by their leading bytes; see `suffix_bundles` for the encoding.
3. Sort each bucket with multikey quicksort, which makes equal suffixes adjacent.
4. Compare suffixes across bucket boundaries. A splitter may fall among equal suffixes, so a
   passage that occurs in a third of all documents is spread over many buckets.

All comparisons use the actual bytes. Hashes only affect where a suffix is sorted, never equality.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from freshet.llm.columns import (
    let,
    merge_spans,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)
from freshet.llm.suffix_bundles import (
    BLOCKS_SCHEMA,
    SPANS_SCHEMA,
    Bundles,
    as_strings,
    lead_bytes,
)
from freshet.llm.suffix_sort import KEY_BYTES
from freshet.llm.words import matrix_to_binary, binary_to_matrix
from freshet.llm.workers import group_sorted_batches, cache_per_worker
from freshet.operators.tasks import get_partition_count
from freshet.sources.scratch import Workspace, kept

# Caps the broadcast splitters at about 40 MB. Larger corpora get larger buckets instead.
MAX_BUCKETS = 2**20

# Maximum buckets a task writes to. Above this, partitioning takes two stages to keep blocks large.
FAN_OUT = 2**10

_SAMPLES_PER_BUCKET = 32


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Minimum repeat length (`min_bytes`) and approximate suffixes per bucket (`bucket_suffixes`).

    A task needs about 10 bytes of memory per suffix in its bucket, and 100 per repeated suffix.
    Bucket size does not affect the results.
    """

    min_bytes: int = 50
    bucket_suffixes: int = 2**21

    def __post_init__(self):
        if self.min_bytes < KEY_BYTES or self.bucket_suffixes < _SAMPLES_PER_BUCKET:
            minimums = f"{KEY_BYTES} and {_SAMPLES_PER_BUCKET}"
            raise ValueError(
                f"min_bytes and bucket_suffixes must be at least {minimums}"
            )


def find_repeats(
    docs: DataFrame,
    config: RepeatSearchConfig = RepeatSearchConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Mark substrings of `config.min_bytes` bytes that also occur in a document with a smaller id.

    Adds ``repeats``, the maximal spans of marked bytes as ``start`` and exclusive ``end`` offsets
    in the UTF-8 text, and ``kept``, the remaining bytes. Substrings are matched against the
    original input, may overlap, and never cross document boundaries. The first document to contain
    a passage therefore keeps all of its occurrences.

    Null text is treated as empty. Rows with the same id are processed independently and not
    compared with each other. Rows with a null id are excluded from matching. All rows are
    preserved, existing output columns are overwritten, and empty input returns no rows. Texts of
    any length are distributed across buckets, but reading one takes about 15x its size in memory.
    """
    id_col = col(doc_id).cast("long")
    content = text_or_empty(text).cast("binary")
    docs_with_id = docs.where(id_col.isNotNull())
    ids_are_unique = (
        docs_with_id.groupBy(id_col.alias("id")).count().where("count > 1").isEmpty()
    )
    # Distinguishes texts that share an id. With unique ids, a constant avoids shuffle overhead.
    variant = lit(0).cast("long") if ids_are_unique else xxhash64(content)
    texts = docs_with_id.select(
        id_col.alias("doc_id"), variant.alias("variant"), content.alias("text")
    )
    with Workspace(docs.sparkSession, "suffixes") as workspace:
        texts = texts if ids_are_unique else workspace.table(texts.distinct())
        candidate_spans = workspace.table(
            _bucket_sort_suffixes(
                texts, _sample_splitters(texts, config, workspace), config
            )
        )
        spans_per_text = kept(
            _merge_spans_per_text(_resolve_boundary_spans(candidate_spans)), "repeats"
        )

    temp_cols = [
        unique_column_name(docs, name) for name in ("repeating_id", "variant", "found")
    ]
    join_condition = (id_col == col(temp_cols[0])) & (variant == col(temp_cols[1]))
    joined = docs.join(
        spans_per_text.toDF(*temp_cols).hint("merge"), join_condition, "left"
    )
    spans = coalesce(temp_cols[2], array())
    remaining = array_join(_slices_outside_spans(content, spans), "").cast("binary")
    return with_struct_fields(
        joined, struct(spans.alias("repeats"), remaining.alias("kept"))
    ).drop(*temp_cols)


def remove_repeats(text: str = "text") -> Column:
    """Remove the spans found by `find_repeats`, dropping partial characters to keep UTF-8 valid."""
    slices = _slices_outside_spans(col(text).cast("binary"), col("repeats"))
    valid_slices = transform(
        slices, lambda part: btrim(make_valid_utf8(part), lit("�"))
    )
    return when(size("repeats") > 0, array_join(valid_slices, "")).otherwise(col(text))


def _sample_splitters(
    texts: DataFrame, config: RepeatSearchConfig, workspace: Workspace
) -> np.ndarray:
    """Sample suffixes at regular intervals and return sort keys that bound evenly sized ranges."""
    window_size = config.min_bytes
    interval = config.bucket_suffixes // _SAMPLES_PER_BUCKET
    first = pmod(xxhash64("doc_id", "variant"), lit(interval)) + 1
    last = octet_length("text") - window_size + 1
    positions = explode(when(first <= last, sequence(first, last, lit(interval))))
    windows = texts.withColumn("place", positions).selectExpr(
        "doc_id",
        "xxhash64(variant, place) AS variant",
        f"substr(text, place, {window_size}) AS text",
    )

    def compute_sort_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"key": matrix_to_binary(Bundles.of(batch, window_size).sort_keys())}
            )

    sample = workspace.table(windows.mapInArrow(compute_sort_keys, "key binary"))
    n_samples = sample.count()
    step = max(
        1,
        min(_SAMPLES_PER_BUCKET, n_samples // get_partition_count(texts)),
        -(-n_samples // MAX_BUCKETS),
    )
    splitters = sample.orderBy("key").where(monotonically_increasing_id() % step == 0)
    keys = splitters.toArrow()["key"].combine_chunks()
    return np.sort(
        as_strings(binary_to_matrix(keys, lead_bytes(window_size) + KEY_BYTES))
    )


def _bucket_sort_suffixes(
    texts: DataFrame, splitters: np.ndarray, config: RepeatSearchConfig
) -> DataFrame:
    """Partition suffixes into buckets, sort each bucket and return rows of `SPANS_SCHEMA`."""
    get_splitters = cache_per_worker(texts.sparkSession, lambda: splitters)
    window_size = config.min_bytes
    n_buckets = len(splitters) + 1
    stride = -(-n_buckets // FAN_OUT)

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield Bundles.of(batch, window_size).dealt(get_splitters(), stride)

    def refine_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield Bundles.unpacked([batch], window_size).dealt(get_splitters(), 1)

    def sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, blocks in group_sorted_batches(batches, "bucket"):
            yield from Bundles.unpacked(blocks, window_size).repeats()

    def range_partition(blocks: DataFrame, bucket_count: int) -> DataFrame:
        n_partitions = min(bucket_count, get_partition_count(blocks))
        partition_id = expr(f"int(bucket * {n_partitions} DIV {bucket_count})")
        return blocks.repartitionById(n_partitions, partition_id).sortWithinPartitions(
            "bucket"
        )

    blocks = range_partition(
        texts.mapInArrow(assign_buckets, from_arrow_schema(BLOCKS_SCHEMA)),
        -(-n_buckets // stride),
    )
    if stride > 1:
        blocks = range_partition(
            blocks.mapInArrow(refine_buckets, blocks.schema), n_buckets
        )
    return blocks.mapInArrow(sort_buckets, from_arrow_schema(SPANS_SCHEMA))


def _resolve_boundary_spans(spans: DataFrame) -> DataFrame:
    """Return repeated spans, resolving boundary windows from each bucket's earliest document."""
    first_id = F.min("doc_id").over(Window.partitionBy("window"))
    boundary_spans = spans.where("window IS NOT NULL").withColumn("first_id", first_id)
    duplicates = boundary_spans.where("doc_id > first_id").drop("first_id")
    return spans.where("window IS NULL").unionByName(duplicates)


def _merge_spans_per_text(spans: DataFrame) -> DataFrame:
    """Return one row per text with its merged spans. Text length bounds the collected lists."""
    bounds = (collect_list(name).alias(name) for name in ("start", "end"))
    spans_per_text = spans.groupBy("doc_id", "variant").agg(*bounds)
    merged_spans = merge_spans(col("start"), col("end")).alias("repeats")
    return spans_per_text.select("doc_id", "variant", merged_spans)


def _slices_outside_spans(content: Column, spans: Column) -> Column:
    """Return the byte slices outside sorted, disjoint spans as possibly invalid UTF-8 strings."""

    def extract_slices(data: Column) -> Column:
        starts = array_prepend(spans["end"].cast("array<int>"), 0)
        ends = array_append(spans["start"].cast("array<int>"), octet_length(data))
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )

    return let(content, extract_slices)
