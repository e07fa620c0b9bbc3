"""Hash the windows (word n-grams) of benchmark items and prefilter texts with a Bloom filter."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from freshet.llm.benchmark_matcher import OverlapThresholds
from freshet.llm.hashing import GOLDEN_GAMMA, mix64, word_hashes
from freshet.llm.words import ASCII_NON_ALPHANUMERIC, Words, iter_slices, split_words

MAX_FILTER_BYTES = 128 * 2**20

_NUM_PROBES = 8

# Tasks emit their bit arrays in stripes of this size, which are merged in parallel.
_STRIPE_BYTES = 2**14
_STRIPE_SCHEMA = "stripe long, bits binary"


@dataclass(frozen=True)
class WindowFilter:
    """A Bloom filter of windows. It has no false negatives; false positives rise as it fills."""

    bits: np.ndarray
    limits: OverlapThresholds

    def add(self, items: pa.Array) -> None:
        """Add the windows of non-null items, plus a marker key for each window length."""
        words = split_words(items, ASCII_NON_ALPHANUMERIC)
        for length, _, hashes in _iter_item_windows(words, self.limits):
            keys = np.append(hashes, np.uint64(length))
            for _ in range(_NUM_PROBES):
                keys = mix64(keys)
                np.bitwise_or.at(self.bits, *self._places(keys))

    def may_match(self, texts: pa.Array) -> pa.BooleanArray:
        """Return whether each non-null text may contain a window in the filter."""
        return pa.array(self.passing(texts).value_lengths().to_numpy() > 0)

    def passing(self, texts: pa.Array) -> pa.ListArray:
        """Return the hashes of the n-grams that pass the filter, for each non-null text."""
        words = split_words(texts, ASCII_NON_ALPHANUMERIC)
        max_length = min(self.limits.words, np.diff(words.firsts).max(initial=0))
        lengths = 1 + self._held(np.arange(1, max_length + 1, dtype=np.uint64))
        hits = (
            (self._held(hashes), hashes)
            for _, hashes in _iter_window_hashes(words, lengths)
        )
        return _group_hashes_by_text(
            words, ((starts, hashes[starts]) for starts, hashes in hits)
        )

    def _held(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of keys whose bits are all set. Most keys fail the first probe."""
        indices = np.arange(len(keys))
        for _ in range(_NUM_PROBES):
            keys = mix64(keys)
            byte_offsets, masks = self._places(keys)
            is_set = self.bits[byte_offsets] & masks > 0
            keys, indices = keys[is_set], indices[is_set]
        return indices

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return ((keys >> 3) % len(self.bits)).astype(np.intp), 1 << (keys & 7).astype(
            np.uint8
        )


def build_filter(
    items: DataFrame, limits: OverlapThresholds, size_bytes: int
) -> WindowFilter:
    """Build a Bloom filter of `size_bytes` from the items' non-null ``text`` column.

    The size is capped at `MAX_FILTER_BYTES`. A filter as large as the items' text has a false
    positive rate of about one per million windows.
    """
    num_stripes = max(1, min(size_bytes, MAX_FILTER_BYTES) // _STRIPE_BYTES)

    def build_partial_filter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_filter = WindowFilter(
            np.zeros(num_stripes * _STRIPE_BYTES, np.uint8), limits
        )
        for batch in batches:
            for texts in iter_slices(batch["text"]):
                partial_filter.add(texts)
        for stripe_id, stripe in enumerate(
            partial_filter.bits.reshape(num_stripes, -1)
        ):
            if stripe.any():
                yield pa.record_batch(
                    {"stripe": [stripe_id], "bits": [stripe.tobytes()]}
                )

    def merge_stripes(stripes: pa.Table) -> pa.Table:
        bits = np.bitwise_or.reduce(
            [_stripe_to_numpy(stripe) for stripe in stripes["bits"]]
        )
        return pa.table({"stripe": stripes["stripe"][:1], "bits": [bits.tobytes()]})

    partial_stripes = items.select("text").mapInArrow(
        build_partial_filter, _STRIPE_SCHEMA
    )
    merged = (
        partial_stripes.groupBy("stripe")
        .applyInArrow(merge_stripes, _STRIPE_SCHEMA)
        .toArrow()
    )
    bits = np.zeros((num_stripes, _STRIPE_BYTES), np.uint8)
    for stripe_id, stripe in zip(merged["stripe"].to_pylist(), merged["bits"]):
        bits[stripe_id] = _stripe_to_numpy(stripe)
    return WindowFilter(bits.ravel(), limits)


def windows_of(items: pa.Array, limits: OverlapThresholds) -> pa.ListArray:
    """Return each non-null item's window hashes, in the same form as `WindowFilter.passing`."""
    words = split_words(items, ASCII_NON_ALPHANUMERIC)
    return _group_hashes_by_text(
        words, (windows[1:] for windows in _iter_item_windows(words, limits))
    )


def _iter_item_windows(words: Words, limits: OverlapThresholds) -> Iterator[tuple]:
    """Yield ``(length, start word indices, hashes)`` for each window length the items use."""
    word_counts = np.diff(words.firsts)
    window_lengths = np.repeat(
        [limits.window(count) for count in word_counts.tolist()], word_counts
    )
    remaining_words = np.repeat(words.firsts[1:], word_counts) - np.arange(
        len(words.codes)
    )
    for length, hashes in _iter_window_hashes(words, np.unique(window_lengths)):
        starts = np.flatnonzero(
            (window_lengths == length) & (remaining_words >= length)
        )
        yield length, starts, hashes[starts]


def _group_hashes_by_text(
    words: Words, windows: Iterable[tuple[np.ndarray, np.ndarray]]
) -> pa.ListArray:
    """Group ``(start word indices, hashes)`` pairs into one list of hashes per text."""
    empty = (np.zeros(0, np.intp), np.zeros(0, np.uint64))
    starts, hashes = map(np.concatenate, zip(empty, *windows))
    order = np.argsort(starts, kind="stable")
    offsets = np.searchsorted(starts[order], words.firsts)
    return pa.ListArray.from_arrays(offsets, hashes[order].view(np.int64))


def _stripe_to_numpy(stripe: pa.Scalar) -> np.ndarray:
    return np.frombuffer(stripe.as_buffer(), np.uint8)


def _iter_window_hashes(
    words: Words, lengths: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each length with its n-gram hashes at every word position, ignoring text boundaries."""
    num_words = len(words.codes)
    max_length = int(lengths.max(initial=0))
    hashes = np.pad(word_hashes(words.distinct)[words.codes], (0, max_length))
    rolling = np.zeros(num_words, np.uint64)
    for shift in range(max_length):
        rolling = (rolling ^ rolling >> 29) * GOLDEN_GAMMA + hashes[
            shift : shift + num_words
        ]
        if shift + 1 in lengths:
            yield shift + 1, rolling
