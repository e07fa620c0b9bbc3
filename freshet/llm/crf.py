"""A linear-chain conditional random field (CRF) that labels words (Lafferty et al., 2001).

A word's emission score for a label is the sum of the weights of its byte n-grams, its prefixes and
suffixes, and the lexicons that contain it. Adjacent words add a transition weight for their labels.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from freshet.llm.hashing import GOLDEN_GAMMA, word_hashes
from freshet.llm.words import Words, get_bytes_and_offsets, sum_segments

NGRAM_LENGTHS = (1, 2, 3)
AFFIX_LENGTHS = (1, 2, 3, 4)
FEATURE_BITS = 17

# Training chunk size, in words times labels. It affects results only through rounding.
CHUNK_CELLS = 2**21

_SEGMENT_LENGTH = 128
_CONVERGENCE_TOLERANCE = 1e-6

# AdaGrad learning rates for the spelling, lexicon and transition weights, and the L2 penalty.
_LEARNING_RATES = (0.05, 0.3, 1.0)
_PENALTY = 1.0


class Spelling(NamedTuple):
    """Hashed features for an array of words: n-grams per byte and affixes per word."""

    ngrams: list[np.ndarray]
    affixes: list[np.ndarray]
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> "Spelling":
        data, offsets = get_bytes_and_offsets(words)
        starts = offsets[:-1]
        ends = offsets[1:]
        positions = np.arange(len(data))
        # Pack the four bytes starting at each position into one integer.
        packed = np.ndarray(len(data), "<u4", data + bytes(4), strides=1).astype(
            np.uint64
        )

        def hash_features(
            kind: int, length: int, values: np.ndarray, available: np.ndarray
        ) -> np.ndarray:
            gram = (values & np.uint64(256**length - 1)) * (available >= length)
            return (
                (gram << 8 | kind << 4 | length) * GOLDEN_GAMMA >> 64 - FEATURE_BITS
            ).astype(np.intp)

        remaining = np.repeat(ends, ends - starts) - positions
        lengths = ends - starts
        prefixes = [hash_features(1, n, packed[starts], lengths) for n in AFFIX_LENGTHS]
        suffixes = [
            hash_features(2, n, packed[(ends - n).clip(0)], lengths)
            for n in AFFIX_LENGTHS
        ]
        return cls(
            [hash_features(0, n, packed, remaining) for n in NGRAM_LENGTHS],
            prefixes + suffixes,
            offsets,
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Sum the feature weights for each word and label."""
        ngram_scores = sum_segments(
            sum(weights.take(idx, axis=0) for idx in self.ngrams), self.offsets
        )
        return ngram_scores + sum(weights.take(idx, axis=0) for idx in self.affixes)

    def add_gradient(self, errors: np.ndarray, total: np.ndarray) -> None:
        """Add to `total`, per feature and label, the errors of the words that have that feature."""
        feature_ids = np.concatenate(self.ngrams + self.affixes)
        lengths = np.diff(self.offsets)
        for label, label_errors in enumerate(errors.T):
            values = [np.repeat(label_errors, lengths)] * len(self.ngrams) + [
                label_errors
            ] * len(self.affixes)
            total[:, label] += np.bincount(
                feature_ids, np.concatenate(values), len(total)
            )


@dataclass(frozen=True)
class ChainModel:
    """CRF weights, plus a bitmask per known word marking the label lexicons that contain it."""

    spelling: np.ndarray
    lexicons: np.ndarray
    transitions: np.ndarray
    known_words: np.ndarray
    listed_in: np.ndarray

    @classmethod
    def fit(
        cls, chains: Words, labels: np.ndarray, n_classes: int, passes: int
    ) -> "ChainModel":
        """Maximize the conditional likelihood of the word labels with AdaGrad.

        Lexicon features are leave-one-out: a word's own occurrence is excluded from its lookup.
        Otherwise they would leak the training label and the model would overfit to them. Gradients
        are accumulated over chunks of whole chains to avoid a full words-by-labels matrix.
        """
        pair_ids = chains.codes.astype(np.int64) * n_classes + labels
        unique_pairs, counts = np.unique(pair_ids, return_counts=True)
        is_repeated = (counts > 1)[np.searchsorted(unique_pairs, pair_ids)]
        word, label = np.divmod(unique_pairs, n_classes)
        lexicon_bits = np.zeros((len(chains.distinct), -(-n_classes // 8)), np.uint8)
        np.bitwise_or.at(
            lexicon_bits, (word, label // 8), (128 >> label % 8).astype(np.uint8)
        )

        weights = [
            np.zeros((n, n_classes), np.float32)
            for n in (2**FEATURE_BITS, n_classes, n_classes)
        ]
        accumulators = [np.full_like(param, 1e-3) for param in weights]
        for _ in range(passes):
            gradients = [np.asfortranarray(-_PENALTY * param) for param in weights]
            for span, chunk in _chunk_chains(chains, max(1, CHUNK_CELLS // n_classes)):
                in_lexicon = np.unpackbits(
                    lexicon_bits[chains.codes[span]], axis=1, count=n_classes
                )
                in_lexicon[np.arange(len(in_lexicon)), labels[span]] = is_repeated[span]
                _add_gradients(
                    gradients,
                    weights,
                    chunk,
                    labels[span],
                    in_lexicon.astype(np.float32),
                )
            for param, accumulator, gradient, rate in zip(
                weights, accumulators, gradients, _LEARNING_RATES
            ):
                accumulator += gradient**2
                param += rate * gradient / np.sqrt(accumulator)

        hashes = word_hashes(chains.distinct)
        return cls(*weights, np.sort(hashes), lexicon_bits[np.argsort(hashes)])

    def marginals(self, chains: Words) -> np.ndarray:
        """Return each word's marginal label probabilities, conditioned on its whole chain."""
        hashes = word_hashes(chains.distinct)
        indices = np.searchsorted(self.known_words, hashes) % len(self.known_words)
        lexicon_bits = (
            self.listed_in[indices] * (self.known_words[indices] == hashes)[:, None]
        )
        in_lexicon = np.unpackbits(lexicon_bits, axis=1, count=len(self.lexicons))
        scores = (
            Spelling.of(chains.distinct).scores(self.spelling)
            + in_lexicon @ self.lexicons
        )
        forward, emissions, backward = forward_backward(
            scores.take(chains.codes, axis=0), chains.firsts, self.transitions
        )
        return _normalize_rows(forward * emissions * backward)


def forward_backward(
    scores: np.ndarray, firsts: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the factors of each word's marginal: forward message, emission and backward message.

    `scores` has one row per word, and `firsts` holds the chain boundary offsets.
    """
    emissions = np.exp(scores - np.ascontiguousarray(scores.T).max(axis=0)[:, None])
    potentials = np.exp(transitions - transitions.max())
    forward = _forward_messages(emissions, _chain_start_mask(firsts), potentials)
    backward = _forward_messages(
        emissions[::-1], _chain_start_mask(firsts[-1] - firsts[::-1]), potentials.T
    )
    return forward, emissions, backward[::-1]


def _chunk_chains(chains: Words, words: int) -> Iterator[tuple[slice, Words]]:
    """Yield chunks of whole chains, about `words` words each, as ``(slice, Words)`` pairs."""
    split_points = np.flatnonzero(np.diff(chains.firsts[:-1] // words)) + 1
    for start, end in pairwise([0, *split_points.tolist(), len(chains.firsts) - 1]):
        span = slice(chains.firsts[start], chains.firsts[end])
        if span.start < span.stop:
            encoded = pa.array(chains.codes[span]).dictionary_encode()
            offsets = chains.firsts[start : end + 1] - span.start
            vocabulary = chains.distinct.take(encoded.dictionary)
            yield span, Words(vocabulary, encoded.indices.to_numpy(), offsets)


def _add_gradients(
    totals: list[np.ndarray],
    weights: list[np.ndarray],
    chains: Words,
    labels: np.ndarray,
    in_lexicon: np.ndarray,
) -> None:
    """Add each feature type's gradient (observed minus expected counts) to `totals`."""
    spelling = Spelling.of(chains.distinct)
    one_hot = np.eye(len(weights[2]), dtype="f4")[labels]
    scores = spelling.scores(weights[0])[chains.codes] + in_lexicon @ weights[1]
    forward, emissions, backward = forward_backward(scores, chains.firsts, weights[2])
    errors = one_hot - _normalize_rows(forward * emissions * backward)
    spelling.add_gradient(
        _sum_by_group(chains.codes, errors, len(chains.distinct)), totals[0]
    )
    totals[1] += in_lexicon.T @ errors

    next_idx = np.flatnonzero(~_chain_start_mask(chains.firsts))
    left = (forward * emissions)[next_idx - 1]
    right = (emissions * backward)[next_idx]
    potentials = np.exp(weights[2])
    expected_counts = potentials * (
        left.T @ (right / (left @ potentials * right).sum(axis=1, keepdims=True))
    )
    totals[2] += one_hot[next_idx - 1].T @ one_hot[next_idx] - expected_counts


def _forward_messages(
    emissions: np.ndarray, is_start: np.ndarray, links: np.ndarray
) -> np.ndarray:
    """Run a vectorized forward recursion over chains of any length.

    The words are split into equal-length segments, which are processed in parallel from an initial
    guess at each incoming message. A segment is recomputed until that message converges. Distant
    words have little influence, so two iterations are typical, and the fixed point matches the
    sequential recursion. `links` holds the transition potentials.
    """
    n_words, n_classes = emissions.shape
    n_segments = n_words // _SEGMENT_LENGTH + 1
    padding = _SEGMENT_LENGTH - n_words % _SEGMENT_LENGTH
    emissions = np.pad(emissions, ((0, padding), (0, 0)), constant_values=1)
    emissions = np.ascontiguousarray(
        emissions.reshape(n_segments, _SEGMENT_LENGTH, n_classes).transpose(1, 2, 0)
    )
    is_start = (
        np.pad(is_start, (0, padding)).reshape(n_segments, _SEGMENT_LENGTH).T.copy()
    )
    messages = np.ones((_SEGMENT_LENGTH + 1, n_classes, n_segments), emissions.dtype)
    stale = np.arange(n_segments)
    while len(stale):
        # Slicing is much cheaper than fancy indexing, and recomputing a converged segment is safe.
        active = slice(None) if 4 * len(stale) > n_segments else stale
        for step in range(_SEGMENT_LENGTH):
            belief = (
                np.where(is_start[step, active], 1, messages[step][:, active])
                * emissions[step][:, active]
            )
            messages[step + 1][:, active] = links.T @ (belief / belief.sum(axis=0))
        segment_in = messages[0, :, 1:]
        segment_out = messages[-1, :, :-1]
        stale = 1 + np.flatnonzero(
            (abs(segment_in - segment_out) > _CONVERGENCE_TOLERANCE * segment_out).any(
                axis=0
            )
        )
        segment_in[:] = segment_out
    incoming = np.where(is_start[:, None], 1, messages[:-1])
    return incoming.transpose(2, 0, 1).reshape(-1, n_classes)[:n_words]


def _chain_start_mask(firsts: np.ndarray) -> np.ndarray:
    mask = np.zeros(firsts[-1] + 1, np.bool_)
    mask[firsts] = True
    return mask[:-1]


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / (rows @ np.ones((rows.shape[1], 1), rows.dtype))


def _sum_by_group(groups: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    sums = [np.bincount(groups, column, size) for column in rows.T]
    return np.stack(sums, axis=1).astype(np.float32)
