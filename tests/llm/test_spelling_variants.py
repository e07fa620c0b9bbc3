"""Test spelling variant grouping against a brute-force single-edit search on synthetic words."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from freshet.llm import spelling_variants
from freshet.llm.hashing import word_hashes
from freshet.llm.letter_tree import LetterTree, WordIndex, code_points, letter_counts
from freshet.llm.spelling_variants import group_variants, extract_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    lower_ascii,
)


def runs_of(text: str | None) -> list[str]:
    return re.findall("[a-zÀ-ÿ]+", lower_ascii(text))


def compute_expected_groups(
    counts: Counter, min_length: int = 5, min_count: int = 3
) -> dict:
    words = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    letters = ["", *set("".join(words))]
    neighbors = {}
    forms = {}
    for word, n in words.items():
        splits = [
            (word[:i], word[i + skip :])
            for i in range(len(word) + 1)
            for skip in (0, 1)
        ]
        edits = {
            prefix + letter + suffix for prefix, suffix in splits for letter in letters
        }
        neighbors[word] = (edits - {word}) & words.keys()
        best = min(
            neighbors[word],
            key=lambda neighbor: (-words[neighbor], neighbor),
            default=None,
        )
        forms[word] = best if best and words[best] >= 2 * n else None

    def find_root(word: str) -> str:
        return find_root(forms[word]) if forms[word] else word

    return {
        word: (
            word,
            form,
            find_root(word),
            words[word],
            len(neighbors[word]),
            words.get(form),
        )
        for word, form in forms.items()
    }


def make_occurrences_df(spark, counts: dict):
    counts_df = spark.createDataFrame(list(counts.items()), "word string, n int")
    return counts_df.selectExpr(
        "explode(array_repeat(word, n)) AS word", "n", "'x' AS form"
    )


def collect_groups(df) -> dict:
    assert df.count() == len(rows_by_word := collect_by_id(df, "word"))
    return {word: tuple(row) for word, row in rows_by_word.items()}


def test_sample_corpus_groups_match_brute_force(spark, small_data):
    docs_df = spark.read.parquet(f"{small_data}/documents.parquet")
    counts = Counter(word for row in docs_df.collect() for word in runs_of(row.text))
    expected = compute_expected_groups(counts)
    assert sum(row[1] is not None for row in expected.values()) > 100
    assert (
        collect_groups(group_variants(extract_words(docs_df), cell_letters=2000))
        == expected
    )


@pytest.mark.parametrize("cell_letters", [64, 2**18])
def test_handles_anagrams_and_axis_collisions_at_any_cell_size(
    spark, many_small_tasks, cell_letters
):
    rng = random.Random(0)
    # The first three letters map to the same axis of the letter-count vector.
    words = ["".join(rng.choices("aÁáb😀", k=rng.randint(1, 7))) for _ in range(900)]
    words += [
        *map("".join, permutations("stare")),
        *map("".join, permutations("stares")),
    ]
    counts = Counter({word: rng.choice([1, 1, 2, 4, 8, 16]) for word in words})
    groups_df = group_variants(
        make_occurrences_df(spark, counts), 1, 1, cell_letters=cell_letters
    )
    assert collect_groups(groups_df) == compute_expected_groups(counts, 1, 1)


def test_handles_ties_thresholds_chains_and_long_words(spark):
    long_word = "ab" * 20_000
    counts = {"house": 3, "mouse": 6, "éouse": 6, "moose": 12, "goose": 23, "hosue": 50}
    counts |= {
        "hose": 99,
        "horse": 2,
        None: 9,
        "": 9,
        long_word: 3,
        long_word[1:]: 6,
        "ba" * 20_000: 20,
    }
    actual = collect_groups(group_variants(make_occurrences_df(spark, counts)))
    assert actual == {
        "house": ("house", "mouse", "moose", 3, 2, 6),
        "mouse": ("mouse", "moose", "moose", 6, 3, 12),
        "éouse": ("éouse", None, "éouse", 6, 2, None),
        "moose": ("moose", None, "moose", 12, 2, None),
        "goose": ("goose", None, "goose", 23, 1, None),
        "hosue": ("hosue", None, "hosue", 50, 0, None),
        long_word: (long_word, long_word[1:], long_word[::-1], 3, 1, 6),
        long_word[1:]: (long_word[1:], long_word[::-1], long_word[::-1], 6, 2, 20),
        long_word[::-1]: (long_word[::-1], None, long_word[::-1], 20, 1, None),
    }


def test_extracts_words_from_edge_case_texts_and_handles_empty_input(spark):
    texts = [*EDGE_CASE_TEXTS, "a×b ÿĀz ¿Qué?"] * 2
    docs_df = make_documents_df(spark, texts).selectExpr(
        "*", "'x' AS word", "'x' AS run"
    )
    expected = sorted(
        (doc_id, word) for doc_id, text in enumerate(texts) for word in runs_of(text)
    )
    assert sorted(map(tuple, extract_words(docs_df).collect())) == expected
    empty_df = group_variants(extract_words(docs_df.limit(0)))
    assert empty_df.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert empty_df.count() == 0


@pytest.mark.parametrize("fewer, more", [(0, 0), (1, 0), (1, 1)])
def test_tree_search_returns_exactly_the_vectors_in_range(fewer, more):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(5, 6))) for _ in range(600)]
    vectors = letter_counts(pa.array(words))
    tree = LetterTree.build(vectors[:300])
    query_indices, leaves = tree.search(vectors, fewer, more)
    diffs = vectors[:, None].astype(int) - vectors[:300]
    in_range = (diffs.clip(0).sum(axis=2) <= fewer) & (
        (-diffs).clip(0).sum(axis=2) <= more
    )
    expected = {(i, bytes(vectors[j])) for i, j in zip(*np.nonzero(in_range))}
    assert sorted(zip(query_indices, map(bytes, tree.low[leaves]))) == sorted(expected)


def test_anagrams_avoid_all_pairs_comparison_and_partition_skew(spark):
    words = pa.array(map("".join, permutations("abcdefg")))
    vectors = letter_counts(words)
    letters = code_points(words).reshape(-1, 7)
    assert WordIndex(words).candidates(letters, vectors).shape[1] < 30 * len(words)

    partitioner = spelling_variants._build_cells_by_length(
        spark.createDataFrame(pa.table({"word": words})), 3500
    )[7]
    _, cells = partitioner.visits(
        vectors, word_hashes(words).view(np.int64), spelling_variants._STORED
    )
    assert len(cells) == len(words) and 7 * np.bincount(cells).max() < 1.5 * 3500
