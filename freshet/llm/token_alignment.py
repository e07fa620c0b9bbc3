"""Align the output of two tokenizers, A and B, on the same texts.

Model distillation and embedding transfer to a new vocabulary both require knowing which tokens
cover the same bytes. A *group* ends wherever both tokenizations have a token boundary. A *link* is
a pair of an A token and a B token whose byte ranges overlap.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    col,
    expr,
    split,
    struct,
    transform,
)

from freshet.llm.columns import text_or_empty
from freshet.llm.token_bytes import ByteTokenizer, Tokens
from freshet.llm.words import concat_segments, map_slices, iter_slices, sum_segments
from freshet.llm.workers import cache_per_worker
from freshet.operators.joins import can_broadcast, salted_join
from freshet.sources.scratch import Workspace, kept

# Intermediate arrays take on the order of 100 times the size of a slice.
_SLICE_BYTES = 2**17
_TEXT_SLICE_BYTES = 2 * 2**20
_ROW_GROUP_BYTES = 16 * 2**20

# Size of one row: a packed id pair, its count and the `is_best` flag.
_PAIR_BYTES = 17

_ROW_FIELD = "row struct<file_name: string, row_index: long>"
_SIZES_SCHEMA = f"{_ROW_FIELD}, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string"
_SUPPORT_COLUMNS = ("n_best", "count_sum")

# Delimiter after an id: within one side of a group, between sides, between groups, at the end.
_DELIMITERS = (",", "|", ";", "")


class Alignment(NamedTuple):
    """Token alignment for a batch of texts. Tokens are referenced by index into `a` and `b`."""

    a: Tokens
    b: Tokens
    groups: np.ndarray  # indices of the first A token and first B token of each group
    links: np.ndarray  # indices of the A token and B token of each link

    @classmethod
    def of(
        cls, a: Tokens, a_lengths: np.ndarray, b: Tokens, b_lengths: np.ndarray
    ) -> "Alignment":
        """Merge the intervals of two tokenizations of the same bytes, given token byte lengths.

        With all tokens sorted by start offset, a group begins where a start reaches the running
        maximum end. Each later token in the group overlaps the latest token from the other side.
        """
        ends = np.concatenate([a_lengths.cumsum(), b_lengths.cumsum()])
        starts = ends - np.concatenate([a_lengths, b_lengths])
        is_b = np.arange(len(ends)) >= len(a_lengths)
        order = np.lexsort((is_b, starts))
        is_group_start = np.ones(len(order), np.bool_)
        is_group_start[1:] = starts[order[1:]] >= np.maximum.accumulate(
            ends[order[:-1]]
        )
        latest_b = is_b[order].cumsum() - 1
        latest_indices = np.stack([np.arange(len(order)) - latest_b - 1, latest_b])
        groups = latest_indices.compress(is_group_start, axis=1) + [[0], [1]]
        return cls(a, b, groups, latest_indices.compress(~is_group_start, axis=1))

    def link_offsets(self) -> np.ndarray:
        """Return each text's start offset into `links`, followed by the total link count."""
        return np.searchsorted(self.links[0], self.a.offsets)

    def id_pairs(self) -> np.ndarray:
        """Pack each link into one integer: the A id in the high 32 bits, the B id in the low."""
        return self.a.ids[self.links[0]] << 32 | self.b.ids[self.links[1]]

    def spelled(self, id_strings: pa.Array) -> pa.Array:
        """Serialize each text's groups as ``a1,a2|b1;a3|b2,b3`` using `_build_id_strings` output."""
        a_ids = self.a.ids
        b_ids = self.b.ids
        offsets = self.a.offsets + self.b.offsets
        side_sizes = np.diff(self.groups, append=[[len(a_ids)], [len(b_ids)]]).T.ravel()
        is_b = np.repeat(np.arange(len(side_sizes)) & 1 == 1, side_sizes)
        indices = np.empty(len(is_b), np.int64)
        indices[~is_b], indices[is_b] = a_ids * len(_DELIMITERS), b_ids * len(
            _DELIMITERS
        )
        side_ends = side_sizes.cumsum() - 1
        indices[side_ends[::2]] += _DELIMITERS.index("|")
        indices[side_ends[1::2]] += _DELIMITERS.index(";")
        indices[offsets[1:][np.diff(offsets) > 0] - 1] += _DELIMITERS.index(
            ""
        ) - _DELIMITERS.index(";")
        return concat_segments(id_strings.take(indices), offsets).cast(pa.string())


def _build_id_strings(vocab_size: int) -> pa.Array:
    """Build a lookup table of every decimal id below `vocab_size` with each of `_DELIMITERS`."""
    return pa.array(
        [f"{n}{delimiter}" for n in range(vocab_size) for delimiter in _DELIMITERS],
        pa.large_binary(),
    )


class _TokenizerPair:
    """Both tokenizers and their id strings, cached on each worker across tasks."""

    def __init__(self, a: ByteTokenizer, b: ByteTokenizer):
        self._a, self._b = a, b
        self.numerals = _build_id_strings(max(len(a.pieces), len(b.pieces)))

    def encode(self, texts: pa.Array) -> pa.StructArray:
        a = self._a.encode(texts)
        b = self._b.encode(texts)
        is_valid = self._a.spells(a, texts) & self._b.spells(b, texts)
        is_valid &= pc.binary_length(texts).to_numpy() > 0
        columns = [self._a.packed(a.only(is_valid)), self._b.packed(b.only(is_valid))]
        return pa.StructArray.from_arrays(columns, ["a_ids", "b_ids"])

    def align(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[pa.RecordBatch, Alignment]]:
        offset = 0
        for size in map(len, iter_slices(batch["a_ids"], _SLICE_BYTES)):
            chunk = batch.slice(offset, size)
            offset = offset + size
            a = self._a.unpacked(chunk["a_ids"])
            b = self._b.unpacked(chunk["b_ids"])
            yield chunk, Alignment.of(
                a, self._a.lengths[a.ids], b, self._b.lengths[b.ids]
            )


@dataclass(frozen=True)
class DualTokenizedTable:
    """A materialized table with the token ids from both tokenizers for each input ``row``."""

    table: DataFrame
    tokenizers: Callable[[], _TokenizerPair]


def tokenize_with_both(
    docs: DataFrame,
    a_file: str,
    b_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DualTokenizedTable:
    """Encode each full text, with a leading space, using both tokenizers and materialize the ids.

    Each file is a byte-level ``tokenizers`` model or a SentencePiece model. Special token strings
    are treated as plain text. Texts that are null, empty, or do not round-trip byte for byte
    through both tokenizers get no tokens. Rows are processed independently, even with null or
    duplicate ids, and other columns are ignored. Worker memory use is on the order of 100 times
    the size of the longest text.
    """
    load_a = ByteTokenizer.loader(a_file)
    load_b = ByteTokenizer.loader(b_file)
    get_tokenizers = cache_per_worker(
        docs.sparkSession, lambda: _TokenizerPair(load_a(), load_b())
    )

    @arrow_udf("struct<a_ids: binary, b_ids: binary>")
    def encode(texts: pa.Array) -> pa.Array:
        return map_slices(get_tokenizers().encode, texts, _TEXT_SLICE_BYTES)

    encoded_df = docs.select(
        col(id_col).cast("long").alias("doc_id"),
        encode(text_or_empty(text_col).cast("binary")).alias("ids"),
    )
    workspace = Workspace(docs.sparkSession, "tokens")
    write_options = {"parquet.block.size": _ROW_GROUP_BYTES}
    stored_df = workspace.table(encoded_df.select("doc_id", "ids.*"), **write_options)
    row_key = struct("_metadata.file_name", "_metadata.row_index").alias("row")
    return DualTokenizedTable(stored_df.select(row_key, "*"), get_tokenizers)


def count_links(tokens: DualTokenizedTable) -> DataFrame:
    """Count the ``links`` for every linked pair of ``a_id`` and ``b_id``.

    ``is_best`` marks the highest count for each B id, including ties. Tasks pre-aggregate before
    the shuffle, so the row count is bounded by the vocabulary sizes regardless of pair frequency.
    """
    get_tokenizers = tokens.tokenizers

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [
                alignment.id_pairs() for _, alignment in get_tokenizers().align(batch)
            ]
            pairs, counts = np.unique(np.concatenate(pairs), return_counts=True)
            yield pa.record_batch(
                {"a_id": pairs >> 32, "b_id": pairs & 0xFFFFFFFF, "links": counts}
            )

    ids_df = tokens.table.select("a_ids", "b_ids")
    partial_counts_df = ids_df.mapInArrow(
        count_pairs, "a_id long, b_id long, links long"
    )
    counts_df = partial_counts_df.groupBy("a_id", "b_id").agg(
        F.sum("links").alias("links")
    )
    max_links = F.max("links").over(Window.partitionBy("b_id"))
    return kept(counts_df.withColumn("is_best", col("links") == max_links), "links")


def align_documents(tokens: DualTokenizedTable, counts_df: DataFrame) -> DataFrame:
    """Return one row per text with its ``doc_id``, ``groups`` and support metrics from `counts_df`.

    ``groups`` lists the ids as ``a1,a2|b1;a3|b2,b3`` and can be read with `parse_groups`. ``n_a``,
    ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups and links. ``count_sum`` sums the
    pair counts over the text's links, and ``n_best`` counts the links marked ``is_best``. A text
    without tokens gets zeros and no groups, and an empty input returns no rows.

    `counts_df` is the `count_links` output for this or another corpus; missing pairs count as 0.
    It is broadcast if small enough, and otherwise joined with the hot keys salted.
    """
    get_tokenizers = tokens.tokenizers
    schema = _SIZES_SCHEMA
    pairs_df = counts_df.selectExpr(
        "shiftleft(a_id, 32) | b_id AS pair", "links", "is_best"
    )
    get_lookup = None
    if can_broadcast(pairs_df, _PAIR_BYTES):
        pairs_table = pairs_df.toArrow()
        get_lookup = cache_per_worker(
            counts_df.sparkSession, lambda: _PairCounts(pairs_table)
        )
        schema += "".join(f", {name} long" for name in _SUPPORT_COLUMNS)

    def summarize_alignments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk, alignment in (
            item for batch in batches for item in get_tokenizers().align(batch)
        ):
            columns = {
                "row": chunk["row"],
                "doc_id": chunk["doc_id"],
                "n_a": np.diff(alignment.a.offsets),
                "n_b": np.diff(alignment.b.offsets),
                "n_groups": np.diff(
                    np.searchsorted(alignment.groups[0], alignment.a.offsets)
                ),
                "n_links": np.diff(alignment.link_offsets()),
                "groups": alignment.spelled(get_tokenizers().numerals),
            }
            yield pa.record_batch(
                columns | (get_lookup().support(alignment) if get_lookup else {})
            )

    aligned_df = tokens.table.mapInArrow(summarize_alignments, schema)
    if not get_lookup:
        support_df = _join_support(tokens, pairs_df)
        aligned_df = aligned_df.join(support_df, "row", "left").fillna(
            0, _SUPPORT_COLUMNS
        )
    return aligned_df.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", *_SUPPORT_COLUMNS, "groups"
    )


def parse_groups(groups: Column) -> Column:
    """Parse a ``groups`` string into an array of structs with id arrays ``a`` and ``b``."""

    def parse_side(group: Column, index: int) -> Column:
        return (
            split(split(group, r"\|")[index], ",").cast("array<int>").alias("ab"[index])
        )

    group_strings = array_remove(split(groups, ";"), "")
    return transform(
        group_strings, lambda group: struct(parse_side(group, 0), parse_side(group, 1))
    )


class _PairCounts:
    """Sorted-array lookup of id pair counts, with a trailing sentinel for missing pairs."""

    def __init__(self, pairs: pa.Table):
        pairs = pairs.sort_by("pair")
        self._pairs = np.append(pairs["pair"].to_numpy(), np.iinfo(np.int64).max)
        self._values = [
            np.append(pairs[name].to_numpy(), 0) for name in ("is_best", "links")
        ]

    def support(self, alignment: Alignment) -> dict[str, np.ndarray]:
        encoded = pa.array(alignment.id_pairs()).dictionary_encode()
        distinct = encoded.dictionary.to_numpy()
        offsets = alignment.link_offsets()
        indices = np.searchsorted(self._pairs, distinct)
        indices = np.where(self._pairs[indices] == distinct, indices, -1)[
            encoded.indices.to_numpy()
        ]
        return dict(
            zip(
                _SUPPORT_COLUMNS,
                (sum_segments(values[indices], offsets) for values in self._values),
            )
        )


def _join_support(tokens: DualTokenizedTable, pairs_df: DataFrame) -> DataFrame:
    """Compute `_SUPPORT_COLUMNS` per ``row`` with a salted join on each text's pair frequencies."""
    get_tokenizers = tokens.tokenizers

    def count_row_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, alignment in (
            item for batch in batches for item in get_tokenizers().align(batch)
        ):
            row_indices = np.repeat(
                np.arange(len(chunk)), np.diff(alignment.link_offsets())
            )
            links = pa.table({"row": row_indices, "pair": alignment.id_pairs()})
            counts = links.group_by(["row", "pair"], use_threads=False).aggregate(
                [([], "count_all")]
            )
            columns = [
                chunk["row"].take(counts["row"]),
                counts["pair"],
                counts["count_all"],
            ]
            yield from pa.table(columns, ["row", "pair", "times"]).to_batches()

    with Workspace(pairs_df.sparkSession, "tallies") as workspace:
        row_pairs_df = workspace.table(
            tokens.table.mapInArrow(
                count_row_pairs, f"{_ROW_FIELD}, pair long, times long"
            )
        )
        grouped_by_row = salted_join(
            row_pairs_df, pairs_df, "pair", salt_on="row"
        ).groupBy("row")
        agg_exprs = (
            "sum(times * int(is_best)) AS n_best",
            "sum(times * links) AS count_sum",
        )
        return kept(grouped_by_row.agg(*map(expr, agg_exprs)), "support")
