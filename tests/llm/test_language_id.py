"""Test language identification: exact inference, held-out accuracy and code-switched texts."""

import re
import tracemalloc
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from freshet.llm import crf
from freshet.llm.crf import ChainModel, Spelling, forward_backward
from freshet.llm.hashing import word_hashes
from freshet.llm.language_id import identify_languages, filter_by_language, train_tagger
from freshet.llm.queries import document_languages
from freshet.llm.sampling import sample_rows
from freshet.llm.words import Words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    get_executed_plan,
)

# Synthetic passages built from the function words of the four languages in the sample data.
PASSAGES = {
    "en": "the of and that with this was for the is it and the that with",
    "de": "der die und nicht ist das für sich mit dem und der nicht auf die",
    "fr": "les des une est dans avec pour qui pas les une dans est avec et",
    "es": "los las para del por con el los las del para el con los y",
}


def marginals(scores, offsets, transitions) -> np.ndarray:
    joint = np.prod(forward_backward(scores, np.array(offsets), transitions), axis=0)
    return joint / joint.sum(axis=1, keepdims=True)


@pytest.fixture(scope="module")
def documents(spark, medium_data):
    return spark.read.parquet(f"{medium_data}/documents.parquet")


@pytest.fixture(scope="module")
def tagger(documents):
    return train_tagger(documents)


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(6)
    offsets = [0, 0, 5, 6, 6, 10]
    scores = rng.normal(size=(10, 3))
    transitions = rng.normal(size=(3, 3))
    expected = np.zeros((10, 3))
    for start, end in pairwise(offsets):
        for labels in map(list, product(range(3), repeat=end - start)):
            indices = np.arange(start, end), labels
            transition_scores = transitions[labels[:-1], labels[1:]]
            expected[indices] += np.exp(scores[indices].sum() + transition_scores.sum())
    expected /= expected.sum(axis=1, keepdims=True)
    assert marginals(scores, offsets, transitions) == pytest.approx(expected)


def test_evidence_propagates_along_chain_with_strong_self_transitions():
    scores = np.zeros((1500, 2))
    transitions = 9 * np.eye(2)
    scores[700, 0] = 30
    decay = np.tanh(4.5) ** abs(np.arange(1500) - 700)
    assert marginals(scores, [0, 1500], transitions)[:, 0] == pytest.approx(
        (1 + decay) / 2, 1e-5
    )


def test_held_out_accuracy_without_label_leakage(spark, documents, tmp_path):
    masked_lang = "if(crc32(string(doc_id)) % 4 = 2, 'hidden', lang) AS lang"
    documents.selectExpr("doc_id", "text", masked_lang).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    predictions_df = document_languages(spark, str(tmp_path))
    rows = collect_by_id(predictions_df)
    ground_truth = collect_by_id(documents)
    held_out = [row for row in rows.values() if row.held_out]

    assert rows.keys() == ground_truth.keys() and 0.2 < len(held_out) / len(rows) < 0.3
    assert (
        np.mean([row.lang_pred == ground_truth[row.doc_id].lang for row in held_out])
        >= 0.97
    )
    assert {row.lang_pred for row in rows.values()} <= {*PASSAGES, "und"}
    assert all(0 <= row.score <= 1 for row in rows.values())
    assert "Exchange" not in get_executed_plan(predictions_df)


def test_code_switched_text_is_split_into_segments(spark, tagger):
    text = " ".join(PASSAGES[language] for language in ("en", "de", "en", "fr"))
    row = identify_languages(make_documents_df(spark, [text]), tagger).first()
    assert row.lang_pred == "en" and row.score == pytest.approx(0.5, abs=0.05)
    assert [segment.lang for segment in row.segments] == ["en", "de", "en", "fr"]
    assert [segment.first_word for segment in row.segments] == pytest.approx(
        [0, 15, 30, 45], abs=1
    )


def test_edge_cases_and_long_code_switched_text(spark, tagger):
    long_text = (PASSAGES["en"] + " ") * 10_000 + (PASSAGES["de"] + " ") * 30_000
    texts = [*EDGE_CASE_TEXTS, "😀 — 。", PASSAGES["de"].upper(), long_text]
    rows = collect_by_id(identify_languages(make_documents_df(spark, texts), tagger))
    for doc_id, text in enumerate(texts):
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            (rows[doc_id].lang_pred in PASSAGES)
            == has_letter
            == (rows[doc_id].score > 0)
        )
    assert rows[0][2:] == ("und", 0, [])
    assert rows[len(texts) - 2].lang_pred == rows[len(texts) - 1].lang_pred == "de"
    assert rows[len(texts) - 1].score == pytest.approx(0.75, abs=0.01)


def test_filter_preserves_matching_rows_and_conflicting_columns(spark, tagger):
    texts = [
        PASSAGES["en"],
        PASSAGES["en"],
        PASSAGES["de"],
        " ".join(PASSAGES.values()),
        "1",
        None,
    ]
    docs_df = make_documents_df(spark, texts).selectExpr(
        "text", "'x' AS score", "'x' AS tags"
    )
    assert filter_by_language(docs_df, tagger).collect() == docs_df.take(3)
    assert filter_by_language(docs_df, tagger, ["en"]).collect() == docs_df.take(2)
    tagged_df = identify_languages(docs_df, tagger)
    assert tagged_df.columns == ["text", "tags", "lang_pred", "score", "segments"]


def test_training_on_minimal_or_empty_data(spark):
    schema = "doc_id long, text string, lang string"
    unusable_rows = [(1, None, "en"), (2, "123", "en"), (3, "words", None)]
    docs_df = spark.createDataFrame([*unusable_rows, (None, "a", "xx")], schema)
    for train_df, languages in [(docs_df.limit(0), {"und"}), (docs_df, {"und", "xx"})]:
        assert (
            set(
                collect_by_id(
                    identify_languages(docs_df, train_tagger(train_df)), "lang_pred"
                )
            )
            == languages
        )
    assert identify_languages(docs_df.limit(0), train_tagger(docs_df)).count() == 0


def test_training_sample_excludes_texts_without_letters(spark):
    text_expr = f"CASE WHEN id < 40 THEN '{PASSAGES['en']}' WHEN id % 2 = 0 THEN '12' END AS text"
    docs_df = spark.range(100_000).selectExpr("id AS doc_id", text_expr, "'en' AS lang")
    tagged_df = identify_languages(docs_df.filter("doc_id < 40"), train_tagger(docs_df))
    assert [row.lang_pred for row in tagged_df.collect()] == ["en"] * 40


def test_untrained_tagger_keeps_all_texts_with_letters(spark):
    docs_df = make_documents_df(spark, ["some words", "日本", "12", None]).selectExpr(
        "*", "string(NULL) AS lang"
    )
    untrained_tagger = train_tagger(docs_df)
    assert filter_by_language(docs_df, untrained_tagger).collect() == docs_df.take(2)
    with pytest.raises(ValueError, match="not learned en"):
        filter_by_language(docs_df, untrained_tagger, ["en"])


def test_predictions_match_reference_forward_backward(documents, tagger):
    model = tagger.model
    transitions = np.exp(tagger.model.transitions.astype(float))

    def compute_emission(word: str) -> np.ndarray:
        word_array = pa.array([word])
        lexicon_bits = model.listed_in[model.known_words == word_hashes(word_array)[0]]
        in_lexicon = np.unpackbits(lexicon_bits, axis=1, count=len(transitions)).sum(
            axis=0
        )
        return np.exp(
            Spelling.of(word_array).scores(model.spelling)[0]
            + in_lexicon @ model.lexicons
        )

    short_docs_df = documents.filter("length(text) BETWEEN 20 AND 300")
    rows = identify_languages(short_docs_df, tagger).filter("score > 0").collect()
    assert len(rows) > 20
    for row in rows:
        tokens = re.findall(r"[A-Za-z\x80-\U0010FFFF]+", row.text)
        emissions = [
            compute_emission(token.lower())
            for token in tokens
            if any(map(str.isalpha, token))
        ]
        forward = [emissions[0]]
        backward = [np.ones(len(transitions))]
        for forward_emission, backward_emission in zip(emissions[1:], emissions[::-1]):
            forward.append(
                forward[-1] / forward[-1].sum() @ transitions * forward_emission
            )
            backward.append(
                transitions @ (backward[-1] / backward[-1].sum() * backward_emission)
            )
        joint = np.multiply(forward, backward[::-1])
        mean_marginals = (joint / joint.sum(axis=1, keepdims=True)).mean(axis=0)
        assert row.lang_pred == tagger.languages[mean_marginals.argmax()]
        assert row.score == pytest.approx(mean_marginals.max(), abs=1e-4)


def test_language_ties_are_broken_alphabetically(spark):
    docs_df = make_documents_df(spark, ["one word", "word two"]).selectExpr(
        "*", "if(doc_id = 0, 'zz', 'aa') lang"
    )
    tagged_df = identify_languages(docs_df, train_tagger(docs_df, passes=0))
    assert [row[3:5] for row in tagged_df.collect()] == [("aa", 0.5)] * 2


def generate_labeled_sequences(
    n_words: int, n_classes: int
) -> tuple[Words, np.ndarray]:
    rng = np.random.default_rng(5)
    labels = np.repeat(rng.integers(n_classes, size=n_words // 20), 20)
    vocabulary = pa.array(
        [f"{label}w{n}" for label in range(n_classes) for n in range(30)]
    )
    word_ids = labels * 30 + rng.integers(30, size=n_words)
    return Words(vocabulary, word_ids, np.arange(0, n_words + 1, 100)), labels


def test_chunked_training_does_not_change_weights(monkeypatch):
    unchunked_model = ChainModel.fit(*generate_labeled_sequences(3000, 11), 11, 3)
    monkeypatch.setattr(crf, "CHUNK_CELLS", 5000)
    chunked_model = ChainModel.fit(*generate_labeled_sequences(3000, 11), 11, 3)
    for name in ("spelling", "lexicons", "transitions"):
        np.testing.assert_allclose(
            getattr(chunked_model, name), getattr(unchunked_model, name), atol=2e-3
        )


def test_training_on_100_languages_uses_bounded_memory():
    sequences, labels = generate_labeled_sequences(300_000, 100)
    tracemalloc.start()
    ChainModel.fit(sequences, labels, 100, 1)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # A dozen arrays of shape (n_words, n_classes) would take 1,400 MB.
    assert peak_bytes < 400 * 2**20


def test_sample_is_bounded_stratified_and_independent_of_partitioning(spark):
    df = spark.range(5000).selectExpr("id", "if(id < 20, 'rare', 'common') AS lang")
    sample = sample_rows(df, "id", 100, per="lang").collect()
    assert sample == sample_rows(df.repartition(7), "id", 100, per="lang").collect()
    assert sum(row.lang == "rare" for row in sample) == 20 and 90 < len(sample) <= 200
