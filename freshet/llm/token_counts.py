"""Count tokens for a unigram tokenizer without materializing them."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, concat, lit, replace, when
from sentencepiece import SentencePieceProcessor

from freshet.llm.columns import text_or_empty
from freshet.llm.words import (
    WordCache,
    byte_membership_mask,
    split_at_mask,
    map_slices,
    get_bytes_and_offsets,
    sum_segments,
)
from freshet.llm.workers import cache_per_worker

# SentencePiece's space marker, and the unknown-character penalty relative to the lowest score.
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class UnigramVocabulary:
    """Pieces and their scores. Only leading spaces are allowed, so no piece spans two words.

    With `byte_fallback`, an unknown character counts as one token per UTF-8 byte. Otherwise, a run
    of unknown characters counts as a single token.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = True

    def __post_init__(self):
        if SPACE_MARK not in self.scores:
            raise ValueError(f"The vocabulary needs the piece {SPACE_MARK}")
        if multiword := [
            piece for piece in self.scores if SPACE_MARK in piece.lstrip(SPACE_MARK)
        ]:
            raise ValueError(f"Pieces may not span words, but {multiword[0]!r} does")

    @classmethod
    def from_sentencepiece(cls, model_file: str) -> "UnigramVocabulary":
        """Load the normal (non-reserved) pieces and scores from a SentencePiece model file."""
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        reserved_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = [
            id_ for id_ in ids if not any(check(id_) for check in reserved_checks)
        ]
        scores = {model.id_to_piece(id_): model.get_score(id_) for id_ in normal_ids}
        return cls(scores, byte_fallback=any(map(model.is_byte, ids)))


class ViterbiCounter:
    """Counts the pieces on the Viterbi path without storing the path."""

    def __init__(self, vocabulary: UnigramVocabulary):
        self._byte_fallback = vocabulary.byte_fallback
        self._unknown_score = min(vocabulary.scores.values()) - UNKNOWN_PENALTY
        self._matcher = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self._matcher.add_word(
                piece.replace(SPACE_MARK, " "), (len(piece), score, 1)
            )
        self._matcher.make_automaton()
        self._alphabet = {piece for piece in self._matcher.keys() if len(piece) == 1}
        self._memo = WordCache(
            lambda words: pa.array(map(self.count_word, words), pa.int64())
        )

    def count_texts(self, texts: pa.Array) -> pa.Array:
        """Count the tokens in each normalized text.

        Every segmentation splits before a run of spaces, so per-word counts can be summed.
        """
        data, offsets = get_bytes_and_offsets(texts)
        is_space = byte_membership_mask(data, b" ")
        words = split_at_mask(data, offsets, is_space & ~np.roll(is_space, 1))
        counts = self._memo(words.distinct).to_numpy()
        return pa.array(sum_segments(counts[words.codes], words.firsts))

    def count_word(self, word: str) -> int:
        """Return the number of tokens in the highest-scoring segmentation.

        Matches are ordered by end position, longest first, and only a strictly higher score
        replaces an earlier one. Ties therefore go to the longest final piece, as in the tokenizer.
        """
        matches = self._matcher.iter(word)
        if not self._alphabet.issuperset(word):
            matches = sorted(
                [*matches, *self._unknown_matches(word)], key=lambda match: match[0]
            )
        # State per prefix: best score, token count, and whether it ends in a run of unknowns.
        best = [(0.0, 0, False)] + [(-math.inf, 0, False)] * len(word)
        for end, (length, score, n_tokens) in matches:
            prefix_score, count, in_run = best[end + 1 - length]
            if prefix_score + score > best[end + 1][0]:
                best[end + 1] = (
                    prefix_score + score,
                    count + (n_tokens or not in_run),
                    not n_tokens,
                )
        return best[-1][1]

    def _unknown_matches(self, word: str) -> list[tuple[int, tuple[int, float, int]]]:
        """Return a match for each out-of-vocabulary character.

        A token count of 0 marks a character that merges into a run of unknowns.
        """
        return [
            (
                i,
                (
                    1,
                    self._unknown_score,
                    len(character.encode()) if self._byte_fallback else 0,
                ),
            )
            for i, character in enumerate(word)
            if character not in self._alphabet
        ]


def count_tokens(
    docs: DataFrame, vocabulary: UnigramVocabulary, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, each text's token count under a unigram tokenizer, without a shuffle.

    Aho-Corasick finds the pieces in each word, and a Viterbi pass over them tracks the best score
    and its piece count. As in SentencePiece, one space is prepended to each text; apply any other
    normalization beforehand. Null and empty texts have 0 tokens. Score ties go to the longest
    final piece. All rows are preserved, including duplicates, an existing ``n_tokens`` column is
    replaced, and an empty input returns no rows. Worker memory use is about 20 times the size of
    the longest text, plus a few hundred bytes per character of the longest word.
    """
    get_counter = cache_per_worker(
        docs.sparkSession, lambda: ViterbiCounter(vocabulary)
    )

    @arrow_udf("bigint")
    def token_count(texts: pa.Array) -> pa.Array:
        return map_slices(get_counter().count_texts, texts)

    unescaped = replace(text_or_empty(text_col), lit(SPACE_MARK), lit(" "))
    normalized = when(text_or_empty(text_col) == "", "").otherwise(
        concat(lit(" "), unescaped)
    )
    return docs.withColumn("n_tokens", token_count(normalized))
