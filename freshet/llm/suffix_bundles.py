"""Compact representation of corpus suffixes for shuffling and sorting.

Only a fixed-length prefix of each suffix, its *window*, is compared. Shuffling 50-byte windows
individually would move 50 times the corpus size, so windows are grouped by *minimizer*: the
fixed-length substring with the smallest hash (Schleimer et al., 2003). The minimizer's position is
the *anchor*. A minimizer depends only on the window's content, so equal windows have equal
minimizers and fall in the same minimizer range. Consecutive windows that share a minimizer are
shuffled as one *bundle*, which stores their overlapping bytes once.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from freshet.llm.hashing import GOLDEN_GAMMA, mix64
from freshet.llm.suffix_sort import KEY_BYTES, prefix_sort_keys, suffix_ranks
from freshet.llm.words import (
    matrix_to_binary,
    lengths_to_offsets,
    concat_ranges,
    get_bytes_and_offsets,
)

BLOCKS_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["bucket", "bundles", "bytes"], pa.int64()),
        **dict.fromkeys(["labels", "data"], pa.binary()),
    }
)

# `window` is null for a confirmed duplicate; otherwise it holds bytes to compare across buckets.
SPANS_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["doc_id", "variant", "start", "end"], pa.int64()),
        "window": pa.binary(),
    }
)

# Bundle metadata: source text, offset in that text, size in bytes, and anchor offset in the bundle.
_LABEL_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("variant", "<i8"),
        ("start", "<i4"),
        ("size", "<i4"),
        ("anchor", "<i4"),
    ]
)

# Number of windows per chunk when computing anchors, sized to fit in the CPU cache.
_CHUNK_SIZE = 2**15


def lead_bytes(window_size: int) -> int:
    """Return the minimizer length. Longer ones are more often unique but give smaller bundles."""
    return min(32, max(KEY_BYTES, 2 * window_size // 5))


class Bundles(NamedTuple):
    """Bundles of `window`-byte windows, stored as metadata labels and concatenated bytes."""

    labels: np.ndarray
    data: bytes
    window: int

    @classmethod
    def of(cls, batch: pa.RecordBatch, window_size: int) -> "Bundles":
        """Assign each window in a batch of ``doc_id``, ``variant`` and ``text`` to one bundle."""
        data, offsets = get_bytes_and_offsets(batch["text"])
        run_starts, anchors = _anchored_runs(data, window_size)
        start_limits = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
        bounds = np.sort(np.concatenate([run_starts, offsets, start_limits]))
        rows = np.searchsorted(offsets[:-1], bounds[:-1], "right") - 1
        is_valid = (bounds[:-1] < start_limits[rows]) & (np.diff(bounds) > 0)
        starts = bounds[:-1][is_valid]
        sizes = np.diff(bounds)[is_valid] + window_size - 1

        labels = np.empty(len(starts), _LABEL_DTYPE)
        rows = rows[is_valid]
        for name in ("doc_id", "variant"):
            labels[name] = batch[name].to_numpy()[rows]
        labels["start"], labels["size"] = starts - offsets[rows], sizes
        labels["anchor"] = (
            _anchors_from(starts, run_starts, anchors, data, window_size) - starts
        )
        return cls(labels, _gather_bytes(data, starts, sizes), window_size)

    @classmethod
    def unpacked(cls, batches: Iterable[pa.RecordBatch], window_size: int) -> "Bundles":
        """Decompress and deserialize bundles from `BLOCKS_SCHEMA` rows."""
        codec, labels, data = pa.Codec("zstd"), [], []
        for block in (row for batch in batches for row in batch.to_pylist()):
            planes = codec.decompress(
                block["labels"], block["bundles"] * _LABEL_DTYPE.itemsize
            )
            labels.append(
                np.frombuffer(planes, np.uint8)
                .reshape(_LABEL_DTYPE.itemsize, -1)
                .T.tobytes()
            )
            data.append(codec.decompress(block["data"], block["bytes"], asbytes=True))
        return cls(
            np.frombuffer(b"".join(labels), _LABEL_DTYPE), b"".join(data), window_size
        )

    def sort_keys(self) -> np.ndarray:
        """Return each bundle's minimizer, salted with a hash of its position to split hot keys."""
        labels = self.labels
        starts = lengths_to_offsets(self.labels["size"])[:-1]
        minimizers = _bytes_at(
            self.data, starts + labels["anchor"], lead_bytes(self.window)
        )
        text_hashes = mix64((labels["doc_id"] ^ labels["variant"]).astype(np.uint64))
        salts = mix64(text_hashes + labels["start"].astype(np.uint64))
        return np.hstack([minimizers, salts.view(np.uint8).reshape(-1, salts.itemsize)])

    def dealt(self, splitters: np.ndarray, stride: int) -> pa.RecordBatch:
        """Range-partition bundles into one compressed `BLOCKS_SCHEMA` row per `stride` ranges."""
        buckets = np.searchsorted(splitters, as_strings(self.sort_keys())) // stride
        order = np.argsort(
            buckets.astype(np.min_scalar_type(len(splitters))), kind="stable"
        )
        bounds = np.flatnonzero(np.diff(buckets[order], prepend=-1, append=-1))
        codec = pa.Codec("zstd")
        starts = lengths_to_offsets(self.labels["size"])
        rows = []
        for indices in (order[start:end] for start, end in pairwise(bounds)):
            labels = self.labels[indices]
            data = _gather_bytes(self.data, starts[indices], labels["size"])
            # Transpose the labels into byte planes, which compress much better.
            planes = labels.view(np.uint8).reshape(len(labels), -1).T.tobytes()
            compressed = (
                codec.compress(buffer, asbytes=True) for buffer in (planes, data)
            )
            rows.append((buckets[indices[0]], len(labels), len(data), *compressed))
        return pa.RecordBatch.from_pylist(
            [dict(zip(BLOCKS_SCHEMA.names, row)) for row in rows], BLOCKS_SCHEMA
        )

    def repeats(self) -> Iterator[pa.RecordBatch]:
        """Yield `SPANS_SCHEMA` rows for a bucket's windows that also occur under a lower doc id.

        Sorts the minimizers first, then all windows whose minimizer occurs in multiple documents.
        The first and last minimizers may extend into other buckets, so any of their windows that
        are not duplicates locally are emitted with their bytes for a cross-bucket comparison.
        """
        labels = self.labels
        offsets = lengths_to_offsets(self.labels["size"])[:-1]
        anchor_ranks = suffix_ranks(
            self.data, offsets + labels["anchor"], lead_bytes(self.window)
        )
        is_boundary = (anchor_ranks == 0) | (anchor_ranks == anchor_ranks.max())
        is_shared = (
            np.bincount(
                anchor_ranks, _has_smaller_id_in_rank(labels["doc_id"], anchor_ranks)
            )[anchor_ranks]
            > 0
        )
        candidates = np.flatnonzero(is_shared | is_boundary).astype(np.int32)

        counts = labels["size"][candidates] - self.window + 1
        bundle_ids = np.repeat(candidates, counts)
        starts = concat_ranges(offsets[candidates], counts)
        ranks = suffix_ranks(self.data, starts, self.window, anchor_ranks[bundle_ids])
        is_duplicate = _has_smaller_id_in_rank(labels["doc_id"][bundle_ids], ranks)

        def build_spans(indices: np.ndarray, unresolved: bool) -> pa.RecordBatch:
            is_span_start = np.ones(len(indices) + 1, np.bool_)
            is_span_start[1:-1] = np.diff(starts[indices]) >= self.window
            if unresolved:
                is_span_start[1:-1] |= np.diff(ranks[indices]) > 0
            first = indices[is_span_start[:-1]]
            last = indices[is_span_start[1:]]
            span_labels = labels[bundle_ids[first]]
            shift = span_labels["start"] - offsets[bundle_ids[first]]
            window_bytes = pa.nulls(len(first), pa.binary())
            if unresolved:
                window_bytes = matrix_to_binary(
                    _bytes_at(self.data, starts[first], self.window)
                )
            ends = starts[last] + shift + self.window
            columns = [
                span_labels["doc_id"].copy(),
                span_labels["variant"].copy(),
                starts[first] + shift,
                ends,
            ]
            return pa.record_batch([*columns, window_bytes], SPANS_SCHEMA)

        yield build_spans(np.flatnonzero(is_duplicate), unresolved=False)
        pending = np.flatnonzero(is_boundary[bundle_ids] & ~is_duplicate)
        yield build_spans(
            pending[np.argsort(ranks[pending], kind="stable")], unresolved=True
        )


def as_strings(matrix: np.ndarray) -> np.ndarray:
    """View the rows of a byte matrix as fixed-width strings that NumPy can search."""
    return np.ascontiguousarray(matrix).view(f"S{matrix.shape[1]}").ravel()


def _anchors(data: bytes, window_size: int) -> np.ndarray:
    """Return the offset in `data` of each window's minimizer, taking the leftmost on ties."""
    minimizer_size = lead_bytes(window_size)
    prefix_keys = prefix_sort_keys(data).astype(np.uint64)
    hashes = np.zeros(len(data) - minimizer_size + 1, np.uint64)
    for shift in (
        *range(0, minimizer_size - KEY_BYTES, KEY_BYTES),
        minimizer_size - KEY_BYTES,
    ):
        hashes ^= prefix_keys[shift : shift + len(hashes)]
        hashes *= GOLDEN_GAMMA
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while step := min(width, window_size - minimizer_size + 1 - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return minima.astype(np.uint32)


def _anchored_runs(data: bytes, window_size: int) -> np.ndarray:
    """Return the offset and anchor of the first window in each run that shares a minimizer."""
    runs = [np.empty((2, 0), np.int64)]
    for start in range(0, len(data) - window_size + 1, _CHUNK_SIZE):
        chunk = data[start : start + _CHUNK_SIZE + window_size - 1]
        anchors = _anchors(chunk, window_size)
        run_starts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
        minimizers = as_strings(
            _bytes_at(chunk, anchors[run_starts], lead_bytes(window_size))
        )
        run_starts = run_starts[np.append(True, minimizers[1:] != minimizers[:-1])]
        runs.append(start + np.stack([run_starts, anchors[run_starts]]))
    return np.hstack(runs)


def _anchors_from(
    starts: np.ndarray,
    run_starts: np.ndarray,
    run_anchors: np.ndarray,
    data: bytes,
    window_size: int,
) -> np.ndarray:
    """Return the anchors of the windows at `starts`, recomputing them for texts starting mid-run."""
    run_indices = np.searchsorted(run_starts, starts, "right") - 1
    anchors = run_anchors[run_indices]
    mid_run = np.flatnonzero(starts != run_starts[run_indices])
    if len(mid_run):
        windows = _bytes_at(data, starts[mid_run], window_size).tobytes()
        anchors[mid_run] = (
            starts[mid_run]
            + _anchors(windows, window_size)[::window_size] % window_size
        )
    return anchors


def _bytes_at(data: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    return sliding_window_view(np.frombuffer(data.ljust(length), np.uint8), length)[
        starts
    ]


def _gather_bytes(
    data: bytes, starts: np.ndarray, sizes: np.ndarray, batch_size: int = 1024
) -> bytes:
    source = np.frombuffer(data, np.uint8)
    batches = (slice(i, i + batch_size) for i in range(0, len(starts), batch_size))
    return b"".join(
        source.take(concat_ranges(starts[batch], sizes[batch])) for batch in batches
    )


def _has_smaller_id_in_rank(ids: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return a mask of the ids that exceed the minimum id for their rank."""
    min_ids = np.full(len(ranks), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, ranks, np.ascontiguousarray(ids))
    return ids > min_ids[ranks]
