"""Split Arrow batches of text into words without creating a Python object per word."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays use about 20 times as much memory as the slice itself.
SLICE_BYTES = 4 * 2**20

ASCII_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


class Words(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in order."""

    distinct: pa.Array
    codes: np.ndarray  # index of each word in `distinct`
    firsts: (
        np.ndarray
    )  # index of each text's first word, followed by the total word count


def map_slices(
    func: Callable[[pa.Array], pa.Array],
    texts: pa.Array,
    slice_bytes: int = SLICE_BYTES,
) -> pa.Array:
    """Apply `func` to a batch of texts one slice at a time to bound memory usage."""
    return pa.concat_arrays([func(chunk) for chunk in iter_slices(texts, slice_bytes)])


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield one or more consecutive slices of about `slice_bytes`, never splitting a text."""
    _, offsets = get_bytes_and_offsets(texts)
    split_points = np.flatnonzero(np.diff(offsets[:-1] // slice_bytes)) + 1
    for start, end in pairwise([0, *split_points.tolist(), len(texts)]):
        yield texts[start:end]


def get_bytes_and_offsets(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and their boundary offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def byte_membership_mask(data: bytes, members: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in `data` that are in `members`."""
    return np.frombuffer(
        data.translate(bytes(code in members for code in range(256))), np.bool_
    )


def split_at_mask(
    data: bytes | np.ndarray, offsets: np.ndarray, start_mask: np.ndarray
) -> Words:
    """Split texts before each byte set in `start_mask`, which is mutated to mark text starts too."""
    start_mask[offsets[offsets < len(data)]] = True
    bounds = np.append(np.flatnonzero(start_mask), len(data))
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, buffers
    ).dictionary_encode()
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(bounds, offsets)
    )


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Lowercase ASCII letters and split texts into words on ASCII `separators`."""
    data, offsets = get_bytes_and_offsets(texts)
    is_separator = byte_membership_mask(data, separators)
    sep_indices = np.flatnonzero(is_separator)
    # After the separators are removed, a word starts at each position where one used to be.
    start_mask = np.zeros(len(data) - len(sep_indices) + 1, np.bool_)
    start_mask[sep_indices - np.arange(len(sep_indices))] = True
    normalized = data.translate(bytes(range(256)).lower(), separators)
    return split_at_mask(
        normalized, offsets - np.searchsorted(sep_indices, offsets), start_mask[:-1]
    )


def sum_segments(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the rows of `values` between consecutive `bounds`, which span 0 to ``len(values)``."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.diff(bounds) > 0
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty])
    return sums


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the cumulative sum of `lengths` with a leading 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_segment_positions(offsets: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment, as delimited by `offsets`."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `sizes`."""
    offsets = lengths_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def concat_segments(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate the binary values between consecutive bounds."""
    data, offsets = get_bytes_and_offsets(values)
    buffers = [None, pa.py_buffer(offsets[bounds]), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a binary array with one value per row."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    buffers = [None, pa.py_buffer(matrix.tobytes())]
    return pa.Array.from_buffers(row_type, len(matrix), buffers).cast(pa.binary())


def binary_to_matrix(values: pa.Array, width: int) -> np.ndarray:
    """Convert binary values of `width` bytes each to a matrix with one row per value."""
    return np.frombuffer(get_bytes_and_offsets(values)[0], np.uint8).reshape(
        len(values), width
    )


def decode_words(words: pa.Array) -> list[str]:
    """Decode binary words as UTF-8, replacing invalid bytes with U+FFFD."""
    return [
        word.decode(errors="replace") for word in words.to_numpy(zero_copy_only=False)
    ]


class WordCache:
    """Caches the per-word results of an expensive function in two size-bounded Arrow arrays."""

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], max_bytes: int = 40 * 2**20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.binary())
        self._values = compute([])

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the value for each word, computing any cache misses. Words must be distinct."""
        words = words.cast(pa.binary())
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        self._values = pa.concat_arrays(
            [self._values, self._compute(decode_words(new_words))]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        values = self._values.take(cache_indices)
        # Frequent words tend to be cached early, so evict the newer half.
        while self._words.nbytes + self._values.nbytes > self._max_bytes and len(
            self._words
        ):
            half = len(self._words) // 2
            self._words, self._values = self._words[:half], self._values[:half]
        return values
