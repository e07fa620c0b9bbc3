"""Test repeated span detection against a brute-force substring index. All texts are synthetic."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from freshet.llm import queries, repeated_spans
from freshet.llm.repeated_spans import RepeatSearchConfig, find_repeats, remove_repeats
from freshet.llm.suffix_bundles import Bundles
from freshet.llm.suffix_sort import suffix_ranks
from freshet.sources.scratch import Workspace
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_words,
)


def compute_expected_rows(rows: list[tuple], window: int) -> list[tuple]:
    """Compute each row's document ID, repeated spans and retained bytes by brute force."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in encoded_docs if row[0] is not None):
        for i in range(len(data) - window + 1):
            first_doc_ids.setdefault(data[i : i + window], doc_id)
    expected = []
    for doc_id, data in encoded_docs:
        mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if doc_id is not None and first_doc_ids[data[i : i + window]] < doc_id:
                mask[i : i + window] = b"x" * window
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        expected.append(
            (doc_id, spans, bytes(b for b, masked in zip(data, mask) if not masked))
        )
    return sorted(expected, key=repr)


def collect_actual_rows(
    spark, rows: list[tuple], config: RepeatSearchConfig
) -> list[tuple]:
    results = find_repeats(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), config
    ).collect()
    return sorted(
        ((r.doc_id, list(map(tuple, r.repeats)), bytes(r.kept)) for r in results),
        key=repr,
    )


def generate_text(rng: random.Random, n_words: int) -> str:
    return " ".join(generate_words(rng, n_words))


@pytest.mark.parametrize("length", [8, 13, 16, 50])
def test_suffix_ranks_match_sorted_order(length):
    data = bytes(random.Random(length).choices(b"\0\0\0\0\0\0a\xff", k=3000)) * 2
    suffixes = [data[i : i + length] for i in range(len(data) - length + 1)]
    expected_ranks = {
        suffix: rank for rank, suffix in reversed(list(enumerate(sorted(suffixes))))
    }
    ranks = suffix_ranks(data, np.arange(len(suffixes)), length)
    assert ranks.tolist() == [expected_ranks[suffix] for suffix in suffixes]


def test_repeated_passages_query_matches_brute_force(spark, medium_data, sample_texts):
    actual = collect_by_id(queries.repeated_passages(spark, medium_data))
    expected = compute_expected_rows(list(sample_texts.items()), 50)
    assert (
        len(actual) == len(expected)
        and sum(bool(spans) for _, spans, _ in expected) > 50
    )
    for doc_id, spans, retained in expected:
        size = len(sample_texts[doc_id].encode())
        digest = hashlib.sha256(retained).hexdigest()
        assert tuple(actual[doc_id]) == (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            digest,
        )


@pytest.mark.parametrize(
    "window, bucket, fan_out",
    [(50, 2**21, 1024), (50, 64, 1024), (8, 300, 1024), (23, 200, 7)],
)
def test_results_are_independent_of_bucketing(
    spark, many_small_tasks, monkeypatch, window, bucket, fan_out
):
    monkeypatch.setattr(repeated_spans, "FAN_OUT", fan_out)
    rng = random.Random(window)
    passage = generate_text(rng, 40)
    texts = [
        f"{generate_text(rng, 9)}{passage[rng.randrange(99) :]}{generate_text(rng, 9)}"
        for _ in range(60)
    ]
    texts += [f"<{n}{passage[n : n + window - 1 + n % 3]}{n}>" for n in range(9)]
    texts += [
        pattern * rng.randrange(5, 90) for pattern in ("x", "ab", "abc", "é", "\0") * 4
    ]
    texts += [
        "".join(rng.choices("aaaaaab", k=200)) for _ in range(20)
    ] + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    assert collect_actual_rows(
        spark, rows, RepeatSearchConfig(window, bucket)
    ) == compute_expected_rows(rows, window)


def test_ignores_matches_spanning_documents_and_repeats_within_first_document(spark):
    line = generate_text(random.Random(1), 14)[:60]
    docs_df = make_documents_df(spark, [line[:30], line[30:], line * 3, line]).coalesce(
        1
    )
    rows = collect_by_id(find_repeats(docs_df))
    assert [len(rows[n].kept) for n in range(4)] == [30, 30, 180, 0]


def test_null_ids_duplicate_ids_and_long_text(spark):
    rng = random.Random(2)
    text_a = generate_text(rng, 30)
    text_b = generate_text(rng, 30)
    long_text = generate_text(rng, 100_000)
    rows = [
        (None, text_a),
        (5, text_a),
        (5, text_a),
        (5, text_b + text_a),
        (3, text_b),
        (None, text_b),
        (9, None),
    ]
    rows += [
        (7, long_text),
        (2**63 - 1, long_text[70_001:400_000] + text_a),
        (-(2**63), long_text[-80:]),
    ]
    assert collect_actual_rows(
        spark, rows, RepeatSearchConfig(bucket_suffixes=2**16)
    ) == compute_expected_rows(rows, 50)


def test_frequent_substring_does_not_skew_buckets(spark):
    rng = random.Random(3)
    config = RepeatSearchConfig(bucket_suffixes=4096)
    texts = [
        b"-" * 99 if n % 4 else generate_text(rng, 17).encode() for n in range(4000)
    ]
    batch = pa.record_batch(
        {"doc_id": range(4000), "variant": [0] * 4000, "text": texts}
    )
    with Workspace(spark, "test") as workspace:
        docs_df = spark.createDataFrame(pa.table(batch))
        splitters = repeated_spans._sample_splitters(docs_df, config, workspace)
    blocks = Bundles.of(batch, 50).dealt(splitters, 1)
    suffix_counts = blocks["bytes"].to_numpy() - 49 * blocks["bundles"].to_numpy()
    assert suffix_counts.sum() == sum(len(text) - 49 for text in texts)
    assert suffix_counts.max() < 2 * config.bucket_suffixes


def test_text_stays_valid_utf8_when_span_splits_character(spark):
    passage = generate_text(random.Random(4), 20)
    repeats_df = find_repeats(
        make_documents_df(spark, [f"é{passage}é", f"aĩ{passage}èz", None])
    )
    cleaned_rows = collect_by_id(repeats_df.withColumn("text", remove_repeats()))
    assert cleaned_rows[1].kept == b"a\xc4\xa8z"
    assert [cleaned_rows[n].text for n in range(3)] == [f"é{passage}é", "az", None]


def test_preserves_extra_columns_and_handles_empty_input(spark):
    conflicting_cols = [
        f"'x' AS {name}" for name in ("variant", "found", "start", "count", "KEPT")
    ]
    docs_df = make_documents_df(spark, ["y" * 60] * 2).selectExpr(
        "*", *conflicting_cols
    )
    repeats_df = find_repeats(docs_df)
    assert repeats_df.columns == [*docs_df.columns[:-1], "repeats", "kept"]
    assert tuple(collect_by_id(repeats_df)[1]) == (
        1,
        "y" * 60,
        "x",
        "x",
        "x",
        "x",
        [(0, 60)],
        b"",
    )
    empty_df = find_repeats(docs_df.limit(0))
    assert empty_df.dtypes == repeats_df.dtypes and empty_df.count() == 0
