"""Detect credentials in text using regex patterns and a token randomness model.

Training and scanning use only built-in Spark SQL functions, and scanning requires no shuffle.
"""

import math
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    exists,
    explode,
    flatten,
    greatest,
    isnotnull,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from freshet.llm.columns import (
    nested_literal,
    let,
    prefix_sums,
    text_or_empty,
    array_sum,
    with_struct_fields,
    replace_spans,
)

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

# Patterns for assignments to credential-like names, cloud access keys and long hex strings.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 8
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{12,}"
LONG_HEX_PATTERN = "[0-9a-f]{32,}"

# Characters allowed in the tokens that the models score.
ALPHABET = string.ascii_letters + string.digits + "+/_-"
_TOKEN_CHARACTER = "[a-zA-Z0-9+/_-]"

_SMOOTHING = 0.5


@dataclass(frozen=True)
class RandomnessModel:
    """Two first-order Markov chains, stored as a log probability ratio for each ASCII bigram.

    A token of at least `min_length` characters is classified as random if its log-likelihood ratio
    reaches both `min_evidence` in total and `min_rate` per transition. The rate threshold avoids
    false positives on long paths with a single random-looking segment.
    """

    log_ratios: tuple[float, ...]
    min_length: int = 16
    min_evidence: float = 12.0
    min_rate: float = 0.3

    def evidence(self, token: Column) -> Column:
        """Return an ASCII token's log-likelihood ratio of random string versus identifier."""
        ratios = nested_literal(self.log_ratios, "array<double>")
        return array_sum(
            transform(_steps(token), lambda bigram: ratios[bigram]), "double"
        )

    def is_random(self, token: Column) -> Column:
        threshold = greatest(
            lit(self.min_evidence), self.min_rate * (length(token) - 1)
        )
        return self.evidence(token) >= threshold


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov chains to ``sample`` strings labelled by the boolean ``is_random``.

    Bigrams are counted in Spark, so the driver collects only two counts per bigram. Rows with nulls
    and characters outside `ALPHABET` are ignored. With no samples, nothing is classified as random.
    """
    tokens = regexp_extract_all("sample", lit(f"{_TOKEN_CHARACTER}+"), 0)
    bigrams = samples.select("is_random", explode(flatten(transform(tokens, _steps))))
    count_rows = bigrams.groupBy("is_random", "col").count().collect()
    counts = Counter(
        {(is_random, bigram): count for is_random, bigram, count in count_rows}
    )

    ratios = [0.0] * 128**2
    for is_random, prev_char in product((True, False), ALPHABET):
        transitions = [128 * ord(prev_char) + ord(next_char) for next_char in ALPHABET]
        total = sum(counts[is_random, bigram] + _SMOOTHING for bigram in transitions)
        for bigram in transitions:
            log_probability = math.log((counts[is_random, bigram] + _SMOOTHING) / total)
            ratios[bigram] += log_probability if is_random else -log_probability
    return RandomnessModel(tuple(round(ratio, 3) for ratio in ratios))


def find_secrets(
    docs: DataFrame, model: RandomnessModel, text: str = "text"
) -> DataFrame:
    """Add ``secrets``, an array of (``kind``, ``start``, ``end``) ordered by start, then `KINDS`.

    Offsets are zero-based code points, and the end is exclusive. Each pattern yields its leftmost
    non-overlapping matches, and assignment matches include the name. Spans of different kinds may
    overlap. Null or empty text has no spans, and long text is scanned in full by a single task.
    All rows are preserved, including duplicates. An existing ``secrets`` column is overwritten,
    and empty input returns no rows.
    """
    return with_struct_fields(
        docs, struct(secret_spans(text_or_empty(text), model).alias("secrets"))
    )


def redact_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    placeholder: str = "<secret>",
    text: str = "text",
) -> DataFrame:
    """Replace `find_secrets` matches with `placeholder`, leaving other text and nulls unchanged."""
    spans = secret_spans(text_or_empty(text), model)
    return docs.withColumn(
        text, let(spans, lambda matches: replace_spans(col(text), matches, placeholder))
    )


def secret_spans(text: Column, model: RandomnessModel) -> Column:
    """Return the secret spans in non-null text; see `find_secrets`.

    Most texts need only one regex pass, which extracts their long tokens. The other patterns run
    only when a cheap precheck shows that they can match.
    """
    long_token_pattern = f"{_TOKEN_CHARACTER}{{{min(model.min_length, 32)},}}"

    def has_long_value(match: Column) -> Column:
        return (
            length(regexp_extract(match, ASSIGNMENT_PATTERN, 2)) >= MIN_ASSIGNED_LENGTH
        )

    def is_random(token: Column) -> Column:
        return (length(token) >= model.min_length) & model.is_random(token)

    def find_all_spans(tokens: Column) -> Column:
        rules = [
            (
                text.contains("=") | text.contains(":"),
                ASSIGNMENT_PATTERN,
                has_long_value,
            ),
            (text.contains("AKIA"), ACCESS_KEY_PATTERN, isnotnull),
            (
                exists(tokens, lambda token: token.rlike(LONG_HEX_PATTERN)),
                LONG_HEX_PATTERN,
                isnotnull,
            ),
            (exists(tokens, is_random), long_token_pattern, is_random),
        ]
        spans_by_kind = [
            when(
                can_match, _find_match_spans(text, pattern, predicate, kind)
            ).otherwise(array())
            for kind, (can_match, pattern, predicate) in enumerate(rules)
        ]
        return sort_array(concat(*spans_by_kind))

    kind_names = nested_literal(KINDS, "array<string>")
    return transform(
        let(regexp_extract_all(text, lit(long_token_pattern), 0), find_all_spans),
        lambda span: struct(
            kind_names[span.kind].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )


def _find_match_spans(
    text: Column, pattern: str, predicate: Callable[[Column], Column], kind: int
) -> Column:
    """Locate matches that satisfy `predicate`, using prefix sums of all match and gap lengths."""

    def build_span(match: Column, end: Column) -> Column:
        start = (end - length(match)).alias("start")
        return when(
            predicate(match), struct(start, lit(kind).alias("kind"), end.alias("end"))
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        strides = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        spans = array_compact(zip_with(matches, prefix_sums(strides), build_span))
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _steps(token: Column) -> Column:
    """Encode each character bigram of a non-empty ASCII token as an integer."""
    return let(
        transform(split(token, ""), lambda character: F.ascii(character)),
        lambda codes: transform(
            F.slice(codes, 2, size(codes)),
            lambda code, prev_idx: 128 * codes[prev_idx] + code,
        ),
    )
