"""Encode texts with a ``tokenizers`` model, caching the token ids of each distinct word."""

import os
import string
from collections.abc import Callable
from itertools import batched, product
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from freshet.llm.words import (
    ASCII_SPACE,
    WordCache,
    byte_membership_mask,
    split_at_mask,
    decode_words,
    get_bytes_and_offsets,
)
from freshet.llm.workers import cache_per_worker

TOKEN_IDS_TYPE = pa.large_list(pa.uint32())

# UTF-8 lead bytes of the one-, two- and three-byte whitespace characters.
_WHITESPACE_LEAD_BYTES = (ASCII_SPACE + b"\x1c\x1d\x1e\x1f", b"\xc2", b"\xe1\xe2\xe3")
_LETTERS = string.ascii_letters.encode()
_CLOSING_PUNCTUATION = b'.,;:!?)"#$%&*'

# Cannot occur inside a word, because texts are split before the space.
_SEPARATOR = "\0 "
_WORDS_PER_CALL = 64

# Probe texts that cover each type of split point with each type of left and right context.
_PROBE_SEPARATORS = [" ", "\n", " \n ", ". ", ","]
_PROBES = [
    "".join(parts)
    for parts in product(
        ["The", "it's", "é7", "?"], _PROBE_SEPARATORS, ["en", "É", "("]
    )
]


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Produces the same ids as the tokenizer, without added special tokens, several times faster.

    BPE tokenizers pre-tokenize text into words before merging, so a text can be split before
    whitespace runs and closing punctuation, and each distinct word encoded once. Falls back to
    encoding whole texts if splitting changes the ids of the probe texts.
    """

    def __init__(self, tokenizer_json: str, specials_as_text: bool = False):
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = _load_tokenizer(tokenizer_json, specials_as_text)
        expected = self._encode_each(_PROBES)
        self._tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        self._memo = WordCache(self._encode_words)
        self._by_word = self._encode_by_word(pa.array(_PROBES)).equals(expected)
        if not self._by_word:
            self._tokenizer = _load_tokenizer(tokenizer_json, specials_as_text)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids for each text. Texts must be non-null."""
        if self._by_word:
            return self._encode_by_word(texts)
        return self._encode_each(decode_words(texts.cast(pa.large_binary())))

    def documents(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, append `eos_id` to each, and return flat ids and text offsets."""
        ids = self.encode(texts)
        offsets = ids.offsets.to_numpy()
        flat_ids = np.insert(ids.values.to_numpy(), offsets[1:], eos_id)
        return flat_ids, offsets + np.arange(len(offsets))

    def _encode_by_word(self, texts: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(texts)
        is_word_start = byte_membership_mask(data, ASCII_SPACE).copy()
        for length, lead_bytes in enumerate(_WHITESPACE_LEAD_BYTES, 1):
            is_word_start[length:] &= ~byte_membership_mask(data, lead_bytes)[:-length]
        is_word_start[1:] |= (
            byte_membership_mask(data, _LETTERS)[:-1]
            & byte_membership_mask(data, _CLOSING_PUNCTUATION)[1:]
        )
        words = split_at_mask(data, offsets, is_word_start)
        ids = self._memo(words.distinct).take(words.codes)
        return pa.ListArray.from_arrays(
            ids.offsets.take(words.firsts), ids.values
        ).cast(TOKEN_IDS_TYPE)

    def _encode_words(self, words: list[str]) -> pa.Array:
        """Encode many words per call. The text between separators is tokenized independently."""
        joined = [
            _SEPARATOR.join(batch) + _SEPARATOR
            for batch in batched(words, _WORDS_PER_CALL)
        ]
        ids = self._encode_each(joined).values.to_numpy()
        separator_id = self._tokenizer.token_to_id(_SEPARATOR)
        ends = np.flatnonzero(ids == separator_id)
        offsets = np.append(0, ends - np.arange(len(ends)))
        id_dtype = np.min_scalar_type(separator_id)
        return pa.ListArray.from_arrays(
            offsets, pa.array(np.delete(ids, ends), id_dtype.name)
        )

    def _encode_each(self, texts: list[str]) -> pa.Array:
        encode = self._tokenizer.encode_batch_fast
        chunks = [
            pa.array(
                [
                    encoding.ids
                    for encoding in encode(list(batch), add_special_tokens=False)
                ],
                TOKEN_IDS_TYPE,
            )
            for batch in batched(texts, 1024)
        ]
        return pa.concat_arrays([pa.array([], TOKEN_IDS_TYPE), *chunks])


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str, specials_as_text: bool = False
) -> Callable[[], Encoder]:
    """Broadcast a tokenizer file (a few megabytes) from the driver to the workers."""
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    return cache_per_worker(spark, lambda: Encoder(tokenizer_json, specials_as_text))


def _load_tokenizer(tokenizer_json: str, specials_as_text: bool) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = specials_as_text
    return tokenizer
