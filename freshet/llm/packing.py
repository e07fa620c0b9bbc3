"""Pack documents into training sequences of multiple context lengths."""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from freshet.llm.columns import text_or_empty
from freshet.llm.lanes import LANE_BYTES, iter_lanes, partition_into_lanes
from freshet.llm.tokenization import broadcast_encoder
from freshet.llm.words import iter_slices

PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "ids": pa.binary(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "window": pa.int32(),
        "step_id": pa.int64(),
        "rank": pa.int32(),
    }
)

# Sequence and step ids store a counter in this many low bits and the lane in the high bits.
_LANE_SHIFT = 36


@dataclass(frozen=True)
class PackingPlan:
    """Context lengths (`tiers`) and batch shape for sequence packing.

    In each training step, each of `ranks` devices receives as many tokens as the longest tier
    holds, in sequences of a single tier. Documents are partitioned into lanes of about
    `lane_bytes`, and each lane buffers about `pool_tokens` tokens at a time for packing.
    """

    tiers: tuple[int, ...] = (512, 1024, 2048)
    ranks: int = 8
    pool_tokens: int = 4 * 2**20
    lane_bytes: int = LANE_BYTES

    def __post_init__(self):
        if list(self.tiers) != sorted(set(self.tiers)) or self.tiers[0] < 1:
            raise ValueError("Tiers must be positive and ascending")
        if any(self.tiers[-1] % tier for tier in self.tiers):
            raise ValueError("Every tier must divide the longest")

    def step_size(self, tier: int) -> int:
        """Return the number of sequences in a full step of the given tier."""
        return self.ranks * self.tiers[-1] // tier


class Piece(NamedTuple):
    """A contiguous span of token ids from one document."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def part(self, begin: int, end: int | None = None) -> "Piece":
        return Piece(
            self.doc_id, self.doc_tokens, self.start + begin, self.ids[begin:end]
        )


class _TierBuffer:
    """Pending pieces for one tier, indexed by length."""

    def __init__(self):
        self.lengths: list[int] = []
        self._pieces: dict[int, list[Piece]] = {}

    def put(self, piece: Piece) -> None:
        if len(piece.ids) not in self._pieces:
            insort(self.lengths, len(piece.ids))
        self._pieces.setdefault(len(piece.ids), []).append(piece)

    def take(self, capacity: int) -> Piece | None:
        """Pop the longest piece of at most `capacity` tokens, or return None if none fits."""
        idx = bisect_right(self.lengths, capacity) - 1
        if idx < 0:
            return None
        pieces = self._pieces[self.lengths[idx]]
        if len(pieces) == 1:
            del self._pieces[self.lengths.pop(idx)]
        return pieces.pop()


class LanePacker:
    """Packs one stream of documents, buffering about `pool_tokens` tokens at a time."""

    def __init__(self, plan: PackingPlan, lane: int = 0):
        self._plan = plan
        self._shelves = [_TierBuffer() for _ in plan.tiers]
        self._windows: dict[int, list[list[Piece]]] = {tier: [] for tier in plan.tiers}
        self._sequence_ids = count(lane << _LANE_SHIFT)
        self._step_ids = count(lane << _LANE_SHIFT)

    def pack(
        self, documents: Iterable[tuple[int | None, np.ndarray]]
    ) -> Iterator[tuple]:
        """Pack ``(doc_id, token_ids)`` pairs into rows matching `PIECES_SCHEMA`."""
        max_length = self._plan.tiers[-1]
        buffered_tokens = 0
        for doc_id, token_ids in documents:
            for start in range(0, len(token_ids), max_length):
                self._route(
                    Piece(
                        doc_id,
                        len(token_ids),
                        start,
                        token_ids[start : start + max_length].copy(),
                    )
                )
            buffered_tokens += len(token_ids)
            if buffered_tokens >= self._plan.pool_tokens:
                for piece in self._pack_tiers():
                    self._route(piece)
                yield from self._steps(whole_only=True)
                buffered_tokens = 0
        if remainder := self._pack_tiers():
            self._windows[max_length].append(remainder)
        yield from self._steps(whole_only=False)

    def _route(self, piece: Piece) -> None:
        self._shelves[bisect_left(self._plan.tiers, len(piece.ids))].put(piece)

    def _pack_tiers(self) -> list[Piece]:
        """Fill context windows, longest tier first, and return the leftover pieces."""
        for tier, buffer in reversed(list(zip(self._plan.tiers, self._shelves))):
            while buffer.lengths:
                window, capacity = [], tier
                while capacity:
                    piece = self._best_fit(capacity) or self._cut_to_fit(capacity)
                    if piece is None:
                        return window
                    window.append(piece)
                    capacity -= len(piece.ids)
                self._windows[tier].append(window)
        return []

    def _best_fit(self, capacity: int) -> Piece | None:
        """Pop the longest piece that fits without splitting, from the current or a shorter tier."""
        return next(
            filter(None, (buffer.take(capacity) for buffer in reversed(self._shelves))),
            None,
        )

    def _cut_to_fit(self, capacity: int) -> Piece | None:
        """Split the shortest pending piece at `capacity`, return its head and requeue its tail."""
        for buffer in self._shelves:
            if buffer.lengths:
                piece = buffer.take(buffer.lengths[0])
                self._route(piece.part(capacity))
                return piece.part(0, capacity)
        return None

    def _steps(self, whole_only: bool) -> Iterator[tuple]:
        """Batch windows of similar attention cost into steps to balance load across devices."""
        for tier, windows in self._windows.items():
            step_size = self._plan.step_size(tier)
            num_ready = (
                len(windows) - len(windows) % step_size if whole_only else len(windows)
            )
            for step in batched(
                sorted(windows[:num_ready], key=_attention_cost, reverse=True),
                step_size,
            ):
                yield from self._step_rows(tier, step)
            del windows[:num_ready]

    def _step_rows(self, tier: int, windows: Iterable[list[Piece]]) -> Iterator[tuple]:
        """Yield a step's rows, assigning windows to ranks in snake order, highest cost first."""
        step_id = next(self._step_ids)
        num_ranks = self._plan.ranks
        for idx, window in enumerate(windows):
            rank = min(idx % (2 * num_ranks), (-1 - idx) % (2 * num_ranks))
            sequence_id, offset = next(self._sequence_ids), 0
            for doc_id, doc_tokens, start, token_ids in window:
                piece_fields = (
                    doc_id,
                    start,
                    len(token_ids),
                    doc_tokens,
                    token_ids.astype("<u4").tobytes(),
                )
                yield *piece_fields, sequence_id, offset, tier, step_id, rank
                offset += len(token_ids)


def _attention_cost(window: list[Piece]) -> int:
    return sum(len(piece.ids) ** 2 for piece in window)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    plan: PackingPlan = PackingPlan(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize and pack documents, returning one `PIECES_SCHEMA` row per piece.

    `eos_token_id` is appended to every document. A document that exceeds the longest tier is split
    into full windows and a remainder, and each piece is routed to the smallest tier that fits it.
    Tiers are packed in descending order, longest piece first. Gaps are filled with whole pieces
    from shorter tiers, and a piece is split only when none fits. Each tier's sequences are then
    batched into steps of equal token count and similar attention cost, and assigned to ranks.

    ``ids`` holds little-endian uint32 token ids. ``start`` is the piece's position in its document,
    ``offset`` is its position in its sequence, and ``window`` is the sequence's tier.

    Documents are hash-partitioned into lanes, which are packed in parallel. Only a lane's last
    sequence needs padding, to the longest tier, and only its last step of each tier may be partial.
    The result is deterministic for the same rows and plan, regardless of input partitioning and
    session settings.

    A null or empty text yields only `eos_token_id`. Rows with a null or duplicate id are packed as
    usual, other columns are ignored, and empty input returns no rows. A worker needs memory of
    about 20 times the size of the longest text.
    """
    input_df = docs.select(
        col(id_col).cast("bigint").alias("doc_id"),
        text_or_empty(text_col).alias("text"),
    )
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def tokenize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        for batch in batches:
            doc_ids = iter(batch["doc_id"].to_pylist())
            for texts in iter_slices(batch["text"]):
                token_ids, offsets = get_encoder().documents(texts, eos_token_id)
                for start, end in pairwise(offsets.tolist()):
                    yield next(doc_ids), token_ids[start:end]

    def pack_lanes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lane, lane_batches in iter_lanes(batches):
            for pieces in batched(
                LanePacker(plan, lane).pack(tokenize_batches(lane_batches)), 1024
            ):
                yield pa.record_batch(list(zip(*pieces)), PIECES_SCHEMA)

    return partition_into_lanes(input_df, plan.lane_bytes).mapInArrow(
        pack_lanes, from_arrow_schema(PIECES_SCHEMA)
    )
