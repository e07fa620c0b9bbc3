"""Benchmark decontamination: detect and remove training passages that overlap benchmark items."""

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    flatten,
    isnotnull,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sequence,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from freshet.llm.benchmark_matcher import (
    MATCHES_TYPE,
    BenchmarkMatcher,
    OverlapThresholds,
)
from freshet.llm.columns import (
    by_name,
    merge_spans,
    text_or_empty,
    array_sum,
    unique_column_name,
    with_struct_fields,
    replace_spans,
)
from freshet.llm.window_filter import build_filter, windows_of
from freshet.llm.words import map_slices
from freshet.llm.workers import group_sorted_batches, cache_per_worker
from freshet.operators.joins import lookup_join, salted_join
from freshet.operators.tasks import repartition_by_keys
from freshet.sources.scratch import Workspace, kept

# A shard's automaton needs about 150 times this much worker memory.
SHARD_BYTES = 2 * 2**20

# Target text volume per lane (one replica of a shard's automaton), as a multiple of the shard size.
_SHARDS_PER_LANE = 16

_HITS_SCHEMA = pa.schema([("digest", pa.string()), MATCHES_TYPE.field("hits")])


def find_overlaps(
    docs: DataFrame,
    items: DataFrame,
    limits: OverlapThresholds = OverlapThresholds(),
    shard_bytes: int = SHARD_BYTES,
    text: str = "text",
) -> DataFrame:
    """Match each text against a suffix automaton of the benchmark items (``item_id``, ``text``).

    Words are runs of ASCII alphanumerics and characters of other scripts, with A-Z lowercased. A
    word counts as a hit if it is part of a match that meets one of the thresholds in `limits`. Adds
    ``n_words``, ``n_hit``, ``longest_match`` (the longest run of consecutive hits), ``item_ids``
    (sorted, distinct strings) and ``spans`` (``start`` and exclusive ``end``, in code points).

    The items' total size is computed first to split them into shards of about `shard_bytes`. The
    first shard is broadcast and needs one scan of the documents and no shuffle. All remaining
    shards share one more scan and are never collected to the driver: a text is routed only to the
    shards it may share a window with. The shard size does not affect the result.

    Null texts have no words, and items without words match nothing. An item with a null id produces
    hits but is omitted from ``item_ids``. All rows are preserved, existing columns with the output
    names are overwritten, and empty input returns no rows. Worker memory usage is about 20 times
    the size of the longest text.
    """
    overlap_df, overlap_col = _with_overlap(docs, items, limits, shard_bytes, text)
    return with_struct_fields(overlap_df, col(overlap_col)).drop(overlap_col)


def remove_overlaps(
    docs: DataFrame,
    items: DataFrame,
    limits: OverlapThresholds = OverlapThresholds(),
    max_hit_ratio: float = 0.5,
    placeholder: str = "<removed>",
    shard_bytes: int = SHARD_BYTES,
    text: str = "text",
) -> DataFrame:
    """Redact the spans from `find_overlaps` and drop texts with a hit ratio above `max_hit_ratio`.

    Each span is replaced by `placeholder`, which counts as a word, so the surrounding words cannot
    form a new match. Rows without hits (including null texts) and all other columns are unchanged.
    """
    overlap_df, overlap_col = _with_overlap(docs, items, limits, shard_bytes, text)
    overlap = col(overlap_col)
    redacted = replace_spans(make_valid_utf8(text), overlap.spans, placeholder)
    return (
        overlap_df.where(overlap.n_hit <= max_hit_ratio * overlap.n_words)
        .withColumn(text, when(overlap.n_hit > 0, redacted).otherwise(col(text)))
        .drop(overlap_col)
    )


def _with_overlap(
    docs: DataFrame,
    items: DataFrame,
    limits: OverlapThresholds,
    shard_bytes: int,
    text: str,
) -> tuple[DataFrame, str]:
    """Add a struct column of overlap results and return the DataFrame and the column's name."""
    items = items.select(
        col("item_id").cast("string"), text_or_empty("text").alias("text")
    ).distinct()
    total_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 1
    )
    num_shards = -(-total_bytes // shard_bytes)
    shard = pmod(xxhash64("item_id", "text"), lit(num_shards))
    content = make_valid_utf8(text_or_empty(text))
    overlap_col, other_hits_col = (
        unique_column_name(docs, name) for name in ("overlap", "other_hits")
    )

    df = docs
    hits = array_compact(array(col(overlap_col).hits))
    if num_shards > 1:
        remaining_items = items.withColumn("shard", shard).where("shard > 0")
        texts = docs.select(content.alias("text"))
        hits_df = _find_sharded_hits(
            texts, remaining_items, limits, shard_bytes, total_bytes
        )
        df = _join_hits(docs, content, hits_df, other_hits_col)
        hits = concat(hits, coalesce(other_hits_col, array()))
    match_first_shard = _matcher(items.where(shard == 0), limits)
    df = with_struct_fields(df, struct(match_first_shard(content).alias(overlap_col)))

    merged_spans = _merge_hit_spans(flatten(hits["spans"]))
    lengths = transform(merged_spans, lambda span: span.end.word - span.start.word)
    spans = transform(
        merged_spans, lambda span: struct(span.start.place, span.end.place)
    )
    overlap = struct(
        col(overlap_col).n_words.alias("n_words"),
        array_sum(lengths).alias("n_hit"),
        coalesce(array_max(lengths), lit(0)).alias("longest_match"),
        sort_array(array_distinct(flatten(hits["item_ids"]))).alias("item_ids"),
        spans.cast("array<struct<start: long, end: long>>").alias("spans"),
    )
    return (
        with_struct_fields(df, struct(overlap.alias(overlap_col))).drop(other_hits_col),
        overlap_col,
    )


def _join_hits(
    docs: DataFrame, content: Column, hits_df: DataFrame, output_col: str
) -> DataFrame:
    """Left-join `hits_df` on the digest of `content`, adding the hits as `output_col`.

    Duplicate documents may be identical in every column, so the join is salted by partition id.
    """
    keyed_df = docs.select(
        struct(*map(by_name, docs.columns)).alias("row"),
        sha2(content, 256).alias("digest"),
        spark_partition_id().alias("origin"),
    )
    joined_df = salted_join(
        keyed_df, hits_df.toDF("digest", "hits"), "digest", "left", salt_on="origin"
    )
    return joined_df.select("row.*", col("hits").alias(output_col))


def _merge_hit_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent word spans across all shards.

    A merged span's ``start`` and ``end`` each hold a word index (``word``) and a code point offset
    (``place``). Starts sort before ends at the same word index, so adjacent spans are merged.
    """

    def get_boundaries(word_field: str, offset_field: str, is_end: bool) -> Column:
        end_flag = lit(is_end).alias("is_end")
        return transform(
            spans,
            lambda span: struct(
                span[word_field].alias("word"),
                end_flag,
                span[offset_field].alias("place"),
            ),
        )

    return merge_spans(
        get_boundaries("first_word", "start", False),
        get_boundaries("end_word", "end", True),
    )


def _matcher(items: DataFrame, limits: OverlapThresholds) -> Callable[[Column], Column]:
    table = items.toArrow()
    get_matcher = cache_per_worker(
        items.sparkSession, lambda: BenchmarkMatcher(table, limits)
    )

    @arrow_udf(from_arrow_type(MATCHES_TYPE))
    def find_matches(texts: pa.Array) -> pa.Array:
        return map_slices(get_matcher().match, texts)

    return find_matches


def _find_sharded_hits(
    texts: DataFrame,
    items: DataFrame,
    limits: OverlapThresholds,
    shard_bytes: int,
    filter_bytes: int,
) -> DataFrame:
    """Return the ``digest`` and hits of each text that matches items in any ``shard``.

    A `WindowFilter` prefilters the texts, and the candidates are deduplicated. Window hashes that
    pass the filter are joined to the items' window hashes to route each text to its shards.
    """
    spark = texts.sparkSession
    with Workspace(spark, "suspects") as workspace:
        items = workspace.table(items)
        window_filter = build_filter(items, limits, filter_bytes)
        get_filter = cache_per_worker(spark, lambda: window_filter)

        @arrow_udf("boolean")
        def may_match(batch: pa.Array) -> pa.Array:
            return map_slices(get_filter().may_match, batch)

        candidates = texts.where(may_match("text")).withColumn(
            "digest", sha2("text", 256)
        )
        candidates = workspace.table(candidates.dropDuplicates(["digest"]))
        sized_df = candidates.withColumn("bytes", octet_length("text"))
        text_hashes = workspace.table(
            _explode_window_hashes(sized_df, lambda batch: get_filter().passing(batch))
        )
        item_hashes = _explode_window_hashes(
            items.drop("item_id"), partial(windows_of, limits=limits)
        ).distinct()
        shard_routes = salted_join(
            text_hashes, item_hashes, "window", salt_on="digest"
        ).drop("window")
        shard_routes = workspace.table(shard_routes.distinct())

        num_lanes = ceil(F.sum("bytes") / (_SHARDS_PER_LANE * shard_bytes)).alias(
            "lanes"
        )
        lane_counts = workspace.table(shard_routes.groupBy("shard").agg(num_lanes))
        partitioned_df = _in_lanes(items, candidates, shard_routes, lane_counts)
        hits_df = partitioned_df.mapInArrow(
            partial(_match_lanes, limits), from_arrow_schema(_HITS_SCHEMA)
        )
        return kept(
            hits_df.groupBy("digest").agg(collect_list("hits").alias("hits")),
            "overlaps",
        )


def _explode_window_hashes(
    df: DataFrame, hash_fn: Callable[[pa.Array], pa.Array]
) -> DataFrame:
    """Explode each row into one row per distinct ``window`` hash of ``text``, and drop ``text``."""

    @arrow_udf("array<long>")
    def hash_windows(texts: pa.Array) -> pa.Array:
        return map_slices(hash_fn, texts)

    return df.withColumn("window", explode(array_distinct(hash_windows("text")))).drop(
        "text"
    )


def _in_lanes(
    items: DataFrame, texts: DataFrame, visits: DataFrame, lanes: DataFrame
) -> DataFrame:
    """Partition a shard's texts into ``lanes``, each starting with a copy of the shard's items."""
    lane_ids = explode(sequence(lit(0), col("lanes") - 1))
    replicated_items = items.join(lanes, "shard").withColumn("lane", lane_ids)
    routes = lookup_join(visits, lanes, "shard", salt_on="digest")
    routes = routes.select(
        "digest", "shard", pmod(xxhash64("digest"), "lanes").alias("lane")
    )
    union_df = replicated_items.drop("lanes").unionByName(
        texts.join(routes, "digest"), allowMissingColumns=True
    )
    union_df = union_df.withColumn("is_text", isnotnull("digest").cast("long"))
    return repartition_by_keys(union_df, "shard", "lane").sortWithinPartitions(
        "shard", "lane", "is_text"
    )


def _match_lanes(
    limits: OverlapThresholds, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build each lane's automaton from its items, and stream its texts through it."""
    for (_, _, is_text), group in group_sorted_batches(
        batches, "shard", "lane", "is_text"
    ):
        if not is_text:
            # Release the previous lane's automaton first so only one is in memory at a time.
            matcher = None
            matcher = BenchmarkMatcher(pa.Table.from_batches(list(group)), limits)
            continue
        for batch in group:
            hits = map_slices(matcher.match, batch["text"]).field("hits")
            yield pa.record_batch([batch["digest"], hits], _HITS_SCHEMA).drop_null()
