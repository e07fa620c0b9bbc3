"""Word-level language identification that distinguishes code-switched from monolingual text."""

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
)

from freshet.llm.columns import text_or_empty, unique_column_name, with_struct_fields
from freshet.llm.crf import ChainModel
from freshet.llm.sampling import sample_rows
from freshet.llm.words import (
    SLICE_BYTES,
    Words,
    map_slices,
    lengths_to_offsets,
    split_words,
    sum_segments,
)
from freshet.llm.workers import cache_per_worker

UNDETERMINED = "und"

_TAGS_TYPE = """struct<lang_pred: string, score: double,
    segments: array<struct<lang: string, first_word: long, n_words: long>>>"""

_ASCII_NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())

# Up to 120 characters starting with a letter, ending at a word boundary if possible.
_PASSAGE_PATTERN = r"\p{L}.{0,119}(?=\s|$)|\p{L}.{0,119}"
_PASSAGES_PER_CHAIN = 8


@dataclass(frozen=True)
class LanguageTagger:
    """A trained conditional random field (CRF) and the language for each of its labels."""

    languages: tuple[str, ...]
    model: ChainModel | None

    def tag(self, texts: pa.Array) -> pa.StructArray:
        """Compute the output fields of `identify_languages` for a batch of non-null texts."""
        label_names = pa.array([*self.languages, UNDETERMINED])
        if self.model is None:
            text_offsets = np.zeros(len(texts) + 1, np.int64)
            marginals = np.zeros((0, 1))
        else:
            words = _extract_words_with_letters(texts)
            text_offsets = words.firsts
            marginals = self.model.marginals(words)
        word_counts = np.diff(text_offsets)
        scores = (
            sum_segments(marginals.astype(np.float64), text_offsets)
            / word_counts.clip(1)[:, None]
        )
        languages = label_names.take(
            np.where(word_counts > 0, scores.argmax(axis=1), len(self.languages))
        )

        labels = marginals.argmax(axis=1)
        boundaries = np.union1d(text_offsets, np.flatnonzero(np.diff(labels)) + 1)
        starts = boundaries[:-1]
        segment_offsets = np.searchsorted(boundaries, text_offsets)
        first_words = starts - np.repeat(text_offsets[:-1], np.diff(segment_offsets))
        segment_fields = [
            label_names.take(labels[starts]),
            first_words,
            np.diff(boundaries),
        ]
        segments = pa.ListArray.from_arrays(
            segment_offsets,
            pa.StructArray.from_arrays(
                segment_fields, ["lang", "first_word", "n_words"]
            ),
        )
        fields = [languages, scores.max(axis=1).round(5).clip(0, 1), segments]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "segments"])


def train_tagger(
    labelled_docs: DataFrame,
    documents_per_language: int = 500,
    passages_per_document: int = 6,
    passes: int = 25,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageTagger:
    """Train a word-level tagger on documents labelled with one language each.

    Samples about `documents_per_language` documents per language and up to `passages_per_document`
    short passages from anywhere in each document. The passages are shuffled and concatenated into
    synthetic code-switched sequences with a known label for every word.

    `id_col` is used only for sampling. Rows with a null language or no letters are excluded before
    sampling. If no rows remain, the tagger labels every text as undetermined.
    """
    passages = regexp_extract_all(
        make_valid_utf8(text_or_empty(text_col)), lit(_PASSAGE_PATTERN), 0
    )
    keyed_passages = transform(
        passages, lambda passage: struct(F.hash(passage, id_col), passage.alias("part"))
    )
    passages_df = labelled_docs.filter(
        col(lang_col).isNotNull() & _has_letter(text_col)
    ).select(
        col(id_col).alias("id"),
        col(lang_col).cast("string").alias("lang"),
        F.slice(sort_array(keyed_passages)["part"], 1, passages_per_document).alias(
            "passages"
        ),
    )
    sample = sample_rows(
        passages_df, "id", documents_per_language, per="lang"
    ).collect()
    examples = [(row.lang, passage) for row in sample for passage in row.passages]
    if not examples:
        return LanguageTagger((), None)

    np.random.default_rng(0).shuffle(examples)
    passage_languages, texts = zip(*examples)
    languages, passage_labels = np.unique(
        np.array(passage_languages, object), return_inverse=True
    )
    words = _extract_words_with_letters(pa.array(texts))
    sequences = words._replace(
        firsts=np.append(words.firsts[::_PASSAGES_PER_CHAIN], len(words.codes))
    )
    labels = np.repeat(passage_labels, np.diff(words.firsts))
    return LanguageTagger(
        tuple(languages), ChainModel.fit(sequences, labels, len(languages), passes)
    )


def identify_languages(
    docs: DataFrame, tagger: LanguageTagger, text_col: str = "text"
) -> DataFrame:
    """Tag each word's language using forward-backward over the full text, without a shuffle.

    Adds ``lang_pred`` (the language with the highest expected fraction of words, ties broken by
    name), ``score`` (that fraction) and ``segments`` (runs of words with the same most likely
    language). Null texts and texts without letters get ``und``, a score of 0 and no segments.

    All rows are preserved, existing columns with the output names are overwritten, and empty input
    returns no rows. Worker memory usage is about 20 times the size of the longest text, and higher
    with more than eight languages.
    """
    return with_struct_fields(docs, _predict_tags(docs.sparkSession, tagger, text_col))


def filter_by_language(
    docs: DataFrame,
    tagger: LanguageTagger,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows whose predicted language is in `languages` with a score of at least `min_score`.

    `languages` defaults to all languages the tagger was trained on; requesting any other raises
    `ValueError`. Null texts and texts without letters are dropped. An untrained tagger cannot score
    the remaining rows, so it keeps them all. Retained rows are unchanged, regardless of schema.
    """
    if unknown := sorted(set(languages or ()) - set(tagger.languages)):
        raise ValueError(f"The tagger has not learned {', '.join(unknown)}")
    if tagger.model is None and languages is None:
        return docs.filter(_has_letter(text_col))
    tags_col = unique_column_name(docs, "tags")
    tagged_df = with_struct_fields(
        docs, struct(_predict_tags(docs.sparkSession, tagger, text_col).alias(tags_col))
    )
    is_allowed = col(tags_col).lang_pred.isin(
        list(tagger.languages if languages is None else languages)
    )
    return tagged_df.filter(is_allowed & (col(tags_col).score >= min_score)).drop(
        tags_col
    )


def _has_letter(text_col: str) -> Column:
    return text_or_empty(text_col).rlike(r"\p{L}")


def _predict_tags(spark: SparkSession, tagger: LanguageTagger, text_col: str) -> Column:
    # The model's size is bounded by its hashed features and by the training sample.
    get_tagger = cache_per_worker(spark, lambda: tagger)
    # Memory per word grows with the number of languages.
    slice_bytes = 4 * SLICE_BYTES // max(8, len(tagger.languages))

    @arrow_udf(_TAGS_TYPE)
    def tag_texts(texts: pa.Array) -> pa.Array:
        return map_slices(get_tagger().tag, texts, slice_bytes)

    return tag_texts(make_valid_utf8(text_or_empty(text_col)))


def _extract_words_with_letters(texts: pa.Array) -> Words:
    """Return the lowercased words that contain at least one Unicode letter."""
    words = split_words(texts, _ASCII_NON_LETTERS)
    lowercased = pc.utf8_lower(
        words.distinct.cast(pa.large_string())
    ).dictionary_encode()
    has_letter = pc.match_substring_regex(lowercased.dictionary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    codes = lowercased.indices.to_numpy()[words.codes]
    keep_mask = has_letter[codes]
    return Words(
        lowercased.dictionary,
        codes[keep_mask],
        lengths_to_offsets(keep_mask)[words.firsts],
    )
