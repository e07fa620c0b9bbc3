"""Match batches of texts against a suffix automaton built from benchmark items."""

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from freshet.llm.suffix_automaton import ROOT, SuffixAutomaton
from freshet.llm.words import ASCII_NON_ALPHANUMERIC, split_words

_SPAN_TYPE = pa.struct(
    dict.fromkeys(["first_word", "end_word", "start", "end"], pa.int64())
)
_HITS_TYPE = pa.struct(
    {"item_ids": pa.list_(pa.string()), "spans": pa.list_(_SPAN_TYPE)}
)
MATCHES_TYPE = pa.struct({"n_words": pa.int64(), "hits": _HITS_TYPE})

_WORD_PATTERN = re.compile(f"[^{re.escape(ASCII_NON_ALPHANUMERIC.decode())}]+")


@dataclass(frozen=True)
class OverlapThresholds:
    """Minimum overlap for a match: `words` words, or a `coverage` fraction of a benchmark item."""

    words: int = 10
    coverage: float = 1.0

    def __post_init__(self):
        if self.words < 1 or not 0 < self.coverage <= 1:
            raise ValueError(
                "words must be positive, and coverage above 0 and at most 1"
            )

    def window(self, item_length: int) -> int:
        """Return the minimum match length for an item of `item_length` words."""
        return min(self.words, math.ceil(self.coverage * item_length))


class BenchmarkMatcher:
    """Finds n-gram windows from benchmark items, given as ``item_id`` and non-null ``text``."""

    def __init__(self, items: pa.Table, limits: OverlapThresholds):
        words = split_words(items["text"].combine_chunks(), ASCII_NON_ALPHANUMERIC)
        codes = words.codes.astype(np.int64)
        sequences = [codes[start:end].tolist() for start, end in pairwise(words.firsts)]
        self._vocabulary = words.distinct
        self._automaton = SuffixAutomaton(sequences)
        self._known_pairs = pa.array(np.unique(codes[:-1] << 32 | codes[1:]))

        # Shortest window length ending in each word. The last entry is for out-of-vocabulary words.
        self._shortest = np.full(len(words.distinct) + 1, limits.words + 1)
        self._items_at: dict[int, dict[int, set]] = defaultdict(dict)
        for item_id, tokens in zip(items["item_id"].to_pylist(), sequences):
            length = limits.window(len(tokens))
            np.minimum.at(self._shortest, tokens[length - 1 :], length)
            for state in self._automaton.windows(tokens, length):
                self._items_at[state].setdefault(length, set()).add(item_id)

        # Map each state to the nearest state on its suffix-link chain that has a window.
        self._next_window = [ROOT] * len(self._automaton.lengths)
        for state in np.argsort(self._automaton.lengths)[1:].tolist():
            inherited = self._next_window[self._automaton.links[state]]
            self._next_window[state] = state if state in self._items_at else inherited

    def match(self, texts: pa.Array) -> pa.StructArray:
        """Return a `MATCHES_TYPE` row per non-null text, with null ``hits`` if nothing matches."""
        words = split_words(texts, ASCII_NON_ALPHANUMERIC)
        vocab_ids = pc.index_in(words.distinct, self._vocabulary).fill_null(-1)
        tokens = vocab_ids.to_numpy().astype(np.int64)[words.codes]
        hits = [None] * len(texts)
        for row, runs in groupby(
            self._promising_runs(tokens, words.firsts), lambda run: run[0]
        ):
            hits[row] = self._hits(texts[row], tokens[words.firsts[row] :], runs)
        fields = [np.diff(words.firsts), pa.array(hits, _HITS_TYPE)]
        return pa.StructArray.from_arrays(fields, fields=list(MATCHES_TYPE))

    def _promising_runs(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple]:
        """Return ``(row, start, end)`` for each candidate token run the automaton must scan.

        A bigram that occurs in no item would reset the automaton to its root, so scanning can
        restart there and skip any run that is too short to contain a window.
        """
        continues_run = np.zeros(len(tokens) + 1, np.bool_)
        bigram_starts = np.flatnonzero((tokens[:-1] >= 0) & (tokens[1:] >= 0))
        bigrams = pa.array(tokens[bigram_starts] << 32 | tokens[bigram_starts + 1])
        continues_run[bigram_starts + 1] = pc.is_in(bigrams, self._known_pairs)
        continues_run[offsets] = False
        bounds = np.flatnonzero(~continues_run)
        run_ids = np.cumsum(~continues_run[:-1]) - 1
        prefix_lengths = np.arange(len(tokens)) - bounds[run_ids] + 1
        candidates = np.unique(run_ids[prefix_lengths >= self._shortest[tokens]])
        rows = np.searchsorted(offsets, bounds[candidates], "right") - 1
        starts = bounds[candidates] - offsets[rows]
        ends = bounds[candidates + 1] - offsets[rows]
        return zip(rows.tolist(), starts.tolist(), ends.tolist())

    def _hits(
        self, text: pa.Scalar, tokens: np.ndarray, runs: Iterator[tuple]
    ) -> dict | None:
        spans, windows = [], set()
        for _, run_start, run_end in runs:
            steps = self._automaton.walk(tokens[run_start:run_end].tolist())
            for end, (state, match_length) in enumerate(steps, run_start + 1):
                if suffix_windows := list(self._windows_ending(state, match_length)):
                    windows.update(suffix_windows)
                    start = end - max(suffix_windows)[0]
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append((start, end))
        if not spans:
            return None
        char_spans = [word.span() for word in _WORD_PATTERN.finditer(text.as_py())]
        item_ids = set().union(
            *(self._items_at[state][length] for length, state in windows)
        )
        return {
            "item_ids": list(item_ids - {None}),
            "spans": [
                (first, end, char_spans[first][0], char_spans[end - 1][1])
                for first, end in spans
            ],
        }

    def _windows_ending(
        self, state: int, match_length: int
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(length, state)`` for every window that is a suffix of the current match."""
        while (state := self._next_window[state]) != ROOT:
            yield from (
                (length, state)
                for length in self._items_at[state]
                if length <= match_length
            )
            state = self._automaton.links[state]
