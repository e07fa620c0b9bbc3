"""Write token sequences as binary shards in training read order."""

import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr
from tokenizers import Tokenizer

from freshet.llm.columns import text_or_empty
from freshet.llm.feistel import FeistelPermutation
from freshet.llm.lanes import LANE_BYTES, iter_lanes, partition_into_lanes
from freshet.llm.tokenization import broadcast_encoder
from freshet.llm.words import (
    matrix_to_binary,
    lengths_to_offsets,
    get_bytes_and_offsets,
    iter_slices,
)
from freshet.operators.tasks import get_partition_count
from freshet.sources.files import resolve_arrow_path
from freshet.sources.scratch import Workspace

MANIFEST_FILE = "manifest.json"

_READ_BYTES = 8 * 2**20


@dataclass(frozen=True)
class ShardSet:
    """A completed directory of shards, which contain only raw sequences of `stride` bytes each.

    Slot ``s`` is stored in shard ``s // per_shard`` at byte offset ``s % per_shard * stride``, so a
    trainer only needs to checkpoint the number of sequences consumed in order to resume.
    """

    location: str
    sequences: int
    sequence_length: int
    per_shard: int
    dtype: str
    key: str
    pad_id: int

    @classmethod
    def open(cls, location: str) -> "ShardSet":
        """Load a shard set from its manifest, which is written last as a completion marker."""
        filesystem, directory = resolve_arrow_path(location)
        with filesystem.open_input_stream(f"{directory}/{MANIFEST_FILE}") as manifest:
            return cls(**{**json.loads(manifest.read()), "location": location})

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.per_shard)

    @property
    def order(self) -> FeistelPermutation:
        """The permutation that maps a sequence's index in the corpus to its slot."""
        return FeistelPermutation(self.sequences, self.key)

    def read(
        self, from_slot: int = 0, to_slot: int | None = None
    ) -> Iterator[np.ndarray]:
        """Read a range of slots in order, yielding 2D arrays with one sequence per row."""
        filesystem, directory = resolve_arrow_path(self.location)
        slot = from_slot
        end = self.sequences if to_slot is None else min(to_slot, self.sequences)
        while slot < end:
            shard, row = divmod(slot, self.per_shard)
            shard_end = min(end, (shard + 1) * self.per_shard)
            with filesystem.open_input_file(
                f"{directory}/{_shard_name(shard)}"
            ) as file:
                file.seek(row * self.stride)
                while slot < shard_end:
                    num_rows = min(shard_end - slot, max(1, _READ_BYTES // self.stride))
                    block = np.frombuffer(file.read(num_rows * self.stride), self.dtype)
                    yield block.reshape(num_rows, self.sequence_length)
                    slot += num_rows


def write_training_order(
    docs: DataFrame,
    location: str,
    tokenizer_file: str,
    end_id: int,
    key: str,
    sequence_length: int = 2048,
    per_shard: int = 4096,
    waves: int = 4,
    lane_bytes: int = LANE_BYTES,
    doc_id: str = "doc_id",
    text: str = "text",
) -> ShardSet:
    """Tokenize documents and write the sequences to a new directory, shuffled by `key`.

    Documents are hash-partitioned into lanes of about `lane_bytes`. Within a lane, each document is
    terminated with `end_id`, and the tokens are packed into fixed-length sequences. Only the lane's
    last sequence is padded, using the maximum value of the token dtype. Token IDs use 16 bits if
    they fit and 32 otherwise. A keyed Feistel permutation assigns each sequence a slot. Slots are
    contiguous, so they are range-partitioned evenly without sampling, and each task writes whole
    shards. The same documents and key produce identical bytes regardless of input partitioning, so
    a trainer can resume on rebuilt shards.

    Shards are written in `waves`, each of which reads and shuffles only its own sequences. Task
    retries are idempotent, and a shard is moved to its final path only once it is complete.

    A null or empty text produces only `end_id`, and special token strings in a text are encoded as
    ordinary text. Document IDs may be null, duplicate rows are preserved, and other columns are
    ignored. Empty input produces a manifest and no shards. A worker needs about 20 times the size
    of the longest text in memory.
    """
    filesystem, directory = resolve_arrow_path(location)
    if filesystem.get_file_info(fs.FileSelector(directory, allow_not_found=True)):
        raise FileExistsError(f"{location} is not empty")
    max_token_id = max(
        end_id, *Tokenizer.from_file(tokenizer_file).get_vocab().values()
    )
    dtype = "<u2" if max_token_id < 2**16 - 1 else "<u4"
    filesystem.create_dir(directory)

    spark = docs.sparkSession
    texts = docs.select(
        col(doc_id).cast("bigint").alias("doc_id"), text_or_empty(text).alias("text")
    )
    with Workspace(spark, "sequences") as staging, Workspace(
        spark, "waves"
    ) as workspace:
        packed = _build_sequences(
            partition_into_lanes(texts, lane_bytes),
            tokenizer_file,
            end_id,
            sequence_length,
            dtype,
        )
        sequences = staging.table(packed)
        offsets = _compute_lane_offsets(sequences)
        pad_id = int(np.iinfo(dtype).max)
        shards = ShardSet(
            location, int(offsets[-1]), sequence_length, per_shard, dtype, key, pad_id
        )

        @arrow_udf("bigint")
        def assign_slot(lane: pa.Array, position: pa.Array) -> pa.Array:
            return pa.array(
                shards.order.forward(offsets[lane.to_numpy()] + position.to_numpy())
            )

        shards_per_wave = max(1, -(-shards.shards // waves))
        with_slots = sequences.select(
            assign_slot("lane", "place").alias("slot"), "tokens"
        ).selectExpr(
            "*",
            f"slot div {per_shard} AS shard",
            f"slot div {per_shard * shards_per_wave} AS wave",
        )
        with_slots = workspace.table(with_slots, "wave")
        staging.release()
        for wave, start in enumerate(range(0, shards.shards, shards_per_wave)):
            wave_df, end = with_slots.filter(col("wave") == wave), min(
                start + shards_per_wave, shards.shards
            )
            workspace.table(_write_shards(wave_df, shards, start, end))

    with filesystem.open_output_stream(f"{directory}/{MANIFEST_FILE}") as manifest:
        manifest.write(json.dumps(asdict(shards), indent=2).encode())
    return shards


def read_training_order(
    spark: SparkSession, location: str, from_slot: int = 0
) -> DataFrame:
    """Read shards in parallel, starting at `from_slot`.

    Returns the columns ``slot``, ``sequence_id`` (the index before shuffling), ``shard``,
    ``byte_offset``, ``n_tokens`` (excluding padding) and ``tokens`` (the sequence's raw bytes).
    """
    shards = ShardSet.open(location)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            slot = max(from_slot, shard * shards.per_shard)
            for block in shards.read(slot, (shard + 1) * shards.per_shard):
                slots = slot + np.arange(len(block))
                slot += len(block)
                yield pa.record_batch(
                    {
                        "slot": slots,
                        "sequence_id": shards.order.inverse(slots),
                        "shard": slots // shards.per_shard,
                        "byte_offset": slots % shards.per_shard * shards.stride,
                        "n_tokens": (block != shards.pad_id).sum(axis=1),
                        "tokens": matrix_to_binary(block),
                    }
                )

    metadata_schema = (
        "slot long, sequence_id long, shard long, byte_offset long, n_tokens long"
    )
    shard_ids = spark.range(from_slot // shards.per_shard, shards.shards)
    return shard_ids.mapInArrow(read_partition, f"{metadata_schema}, tokens binary")


def _build_sequences(
    texts: DataFrame, tokenizer_file: str, end_id: int, length: int, dtype: str
) -> DataFrame:
    """Pack each ``lane``'s tokens into sequences, with ``place`` as the index within the lane."""
    encoder = broadcast_encoder(
        texts.sparkSession, tokenizer_file, specials_as_text=True
    )

    def pack_lane(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        remainder = np.empty(0, dtype)
        for chunk in (
            chunk for batch in batches for chunk in iter_slices(batch["text"])
        ):
            ids = np.concatenate(
                [remainder, encoder().documents(chunk, end_id)[0].astype(dtype)]
            )
            full_sequences, remainder = np.split(ids, [len(ids) - len(ids) % length])
            yield full_sequences.reshape(-1, length)
        if len(remainder):
            yield np.pad(
                remainder,
                (0, length - len(remainder)),
                constant_values=np.iinfo(dtype).max,
            )[None]

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lane, lane_batches in iter_lanes(batches):
            offset = 0
            for block in pack_lane(lane_batches):
                positions = offset + np.arange(len(block))
                offset = offset + len(block)
                columns = [
                    np.full_like(positions, lane),
                    positions,
                    matrix_to_binary(block),
                ]
                yield pa.record_batch(columns, ["lane", "place", "tokens"])

    return texts.mapInArrow(pack_partition, "lane long, place long, tokens binary")


def _compute_lane_offsets(sequences: DataFrame) -> np.ndarray:
    """Return the index of each lane's first sequence, followed by the total sequence count."""
    lane_sizes = sequences.groupBy("lane").count().toArrow()
    counts = np.bincount(lane_sizes["lane"].to_numpy(), lane_sizes["count"].to_numpy())
    return lengths_to_offsets(counts.astype(np.int64))


def _write_shards(
    sequences: DataFrame, shards: ShardSet, start: int, end: int
) -> DataFrame:
    """Return a lazy DataFrame that writes shards ``[start, end)`` and outputs their IDs."""

    def iter_shard_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, bytes]]:
        for batch in batches:
            shard_ids, offsets = np.unique(batch["shard"].to_numpy(), return_index=True)
            for shard, (row_start, row_end) in zip(
                shard_ids.tolist(), pairwise([*offsets, len(batch)])
            ):
                yield shard, get_bytes_and_offsets(batch["tokens"][row_start:row_end])[
                    0
                ]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, directory = resolve_arrow_path(shards.location)
        for shard, chunks in groupby(
            iter_shard_chunks(batches), key=lambda chunk: chunk[0]
        ):
            temp_path = f"{directory}/_draft-{uuid.uuid4().hex}"
            with filesystem.open_output_stream(temp_path) as file:
                for _, data in chunks:
                    file.write(data)
            filesystem.move(temp_path, f"{directory}/{_shard_name(shard)}")
            yield pa.record_batch({"shard": [shard]})

    num_partitions = min(end - start, get_partition_count(sequences))
    partition_id = expr(f"(shard - {start}) * {num_partitions} div {end - start}").cast(
        "int"
    )
    sorted_df = sequences.repartitionById(
        num_partitions, partition_id
    ).sortWithinPartitions("slot")
    return sorted_df.mapInArrow(write_partition, "shard long")


def _shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"
