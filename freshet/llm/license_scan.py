"""Detect license notices using a positional index of rare words.

The scan is a single expression of built-in Spark SQL functions. The index is embedded as a literal,
so documents are neither exploded nor shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    flatten,
    forall,
    get,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from freshet.llm.columns import (
    nested_literal,
    let,
    text_or_empty,
    array_sum,
    with_struct_fields,
)
from freshet.llm.license_templates import (
    NOTICE_TEMPLATES,
    WORD_PATTERN,
    Template,
    TemplateIndex,
)

# A template id and word position are packed into one long for fast sorting and deduplication.
_POSITION_BITS = 33
_POSITION_BIAS = 2**31

# The Kelvin sign is the only non-ASCII character that lowercases to ASCII.
_KELVIN_SIGN = "\N{KELVIN SIGN}"
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = NOTICE_TEMPLATES,
    slack: int = 4,
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, the notices in each text sorted by template and position.

    Each indexed word in a text votes for a template start position. When the number of agreeing
    votes reaches the template's anchor count, its key phrases are verified. Each must match word
    for word within `slack` words of its expected position, ignoring case and punctuation.

    Each notice has a ``label``, a ``template`` id, the zero-based ``word`` index of its first key
    phrase, and a ``score``: the IDF-weighted fraction of the template's words found near the match.
    Null or empty texts have no words and no notices. Long texts are scanned in full by a single
    task. All rows are preserved, including duplicates, existing columns with the two output names
    are overwritten, and empty input returns no rows.
    """
    scanner = _Scanner(TemplateIndex.of(templates), slack)
    lowercased = lower(
        replace(text_or_empty(text_col), lit(_KELVIN_SIGN), lit(_REPLACEMENT_CHAR))
    )

    def scan(words: Column) -> Column:
        n_words = size(words).cast("long").alias("n_words")
        return struct(n_words, scanner.notices(words).alias("licenses"))

    return with_struct_fields(
        docs, let(regexp_extract_all(lowercased, lit(WORD_PATTERN), 0), scan)
    )


class _Scanner:
    """Builds the expressions that match an array of words against an index."""

    def __init__(self, index: TemplateIndex, slack: int):
        self._rare_words = sorted(index.postings)
        self._slack = slack
        self._postings = nested_literal(index.postings, index.POSTINGS_TYPE)
        self._templates = nested_literal(index.templates, index.TEMPLATES_TYPE)

    def notices(self, words: Column) -> Column:
        alignments = let(self._votes(words), self._agreeing)
        verified = flatten(
            transform(alignments, lambda alignment: self._verified(words, alignment))
        )
        matches = sort_array(array_distinct(verified))
        return transform(matches, lambda match: self._described(words, match))

    def _votes(self, words: Column) -> Column:
        """Return a packed (template, start position) vote for each posting of each rare word."""

        def get_votes(pos: Column) -> Column:
            return transform(
                self._postings[words[pos]],
                lambda entry: _pack_template_position(
                    entry.template, pos - entry.place
                ),
            )

        rare_positions = transform(
            words, lambda word, pos: when(word.isin(self._rare_words), pos)
        )
        return sort_array(flatten(transform(array_compact(rare_positions), get_votes)))

    def _agreeing(self, votes: Column) -> Column:
        """Intersect the postings: keep a vote if enough others follow it within `slack` words."""

        def has_enough_votes(vote: Column, rank: Column) -> Column:
            last_vote = get(
                votes, rank + self._templates[_unpack_template(vote)].anchors - 1
            )
            return last_vote - vote <= self._slack

        return array_distinct(F.filter(votes, has_enough_votes))

    def _verified(self, words: Column, alignment: Column) -> Column:
        """Return the first key phrase's packed positions if all phrases match within `slack`."""

        def find_positions(phrase: Column) -> Column:
            expected_pos = _unpack_position(alignment) + phrase.place
            length = size(phrase.words)
            return F.filter(
                sequence(expected_pos - self._slack, expected_pos + self._slack),
                lambda pos: when(
                    pos >= 0, F.slice(words, pos + 1, length) == phrase.words
                ),
            )

        def require_all_phrases(phrase_hits: Column) -> Column:
            matches = transform(
                phrase_hits[0],
                lambda pos: _pack_template_position(_unpack_template(alignment), pos),
            )
            return when(
                forall(phrase_hits, lambda hits: size(hits) > 0), matches
            ).otherwise(array())

        return let(
            transform(
                self._templates[_unpack_template(alignment)].phrases, find_positions
            ),
            require_all_phrases,
        )

    def _described(self, words: Column, match: Column) -> Column:
        template = self._templates[_unpack_template(match)]
        start = greatest(
            _unpack_position(match) - template.phrases[0].place - self._slack, lit(0)
        )

        def compute_score(context_words: Column) -> Column:
            matched = F.filter(
                template.weights,
                lambda entry: array_contains(context_words, entry.word),
            )
            return F.round(array_sum(matched.weight, "double"), 6)

        return struct(
            template.label.alias("label"),
            _unpack_template(match).alias("template"),
            _unpack_position(match).cast("long").alias("word"),
            let(
                F.slice(words, start + 1, template.length + 2 * self._slack),
                compute_score,
            ).alias("score"),
        )


def _pack_template_position(template_id: Column, position: Column) -> Column:
    return (
        shiftleft(template_id.cast("long"), _POSITION_BITS) + position + _POSITION_BIAS
    )


def _unpack_template(packed: Column) -> Column:
    return shiftright(packed, _POSITION_BITS).cast("int")


def _unpack_position(packed: Column) -> Column:
    return (packed % 2**_POSITION_BITS - _POSITION_BIAS).cast("int")
