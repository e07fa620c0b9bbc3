"""Test decontamination against a brute-force n-gram index."""

import hashlib
import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from freshet.llm import decontamination
from freshet.llm.benchmark_matcher import OverlapThresholds
from freshet.llm.decontamination import find_overlaps, remove_overlaps
from freshet.llm.queries import contamination_report
from freshet.llm.suffix_automaton import SuffixAutomaton
from freshet.llm.window_filter import build_filter
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_words,
    plain_words,
    get_executed_plan,
)

ITEMS_SCHEMA = "item_id long, text string"


def compute_expected_rows(texts, items, ngram_size=10, coverage=1.0) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = plain_words(text)
        length = min(ngram_size, math.ceil(coverage * len(words)))
        for i in range(len(words) - length + 1 if words else 0):
            ngram_index[tuple(words[i : i + length])].add(str(item_id))
    results, lengths = [], set(map(len, ngram_index))
    for words in map(plain_words, texts):
        hit_positions, item_ids = set(), set()
        for length in lengths:
            for i in range(len(words) - length + 1):
                if matching_ids := ngram_index.get(tuple(words[i : i + length])):
                    hit_positions.update(range(i, i + length))
                    item_ids |= matching_ids
        runs = "".join(" x"[i in hit_positions] for i in range(len(words))).split()
        results.append(
            (
                len(words),
                len(hit_positions),
                max(map(len, runs), default=0),
                sorted(item_ids),
            )
        )
    return results


def test_suffix_automaton_tracks_longest_match():
    rng = random.Random(7)
    for _ in range(200):
        patterns = [bytes(rng.choices(b"abc", k=rng.randrange(12))) for _ in range(4)]
        text = bytes(rng.choices(b"abcd", k=30))
        expected = [
            max(
                n
                for n in range(end + 1)
                if any(text[end - n : end] in p for p in patterns)
            )
            for end in range(1, 31)
        ]
        assert [
            length for _, length in SuffixAutomaton(patterns).walk(text)
        ] == expected


@pytest.mark.parametrize(
    ("limits", "shard_bytes"), [((10, 1.0), 10**6), ((5, 0.6), 10**6), ((6, 1.0), 500)]
)
def test_overlaps_match_brute_force(spark, many_small_tasks, limits, shard_bytes):
    rng = random.Random(8)
    items = [
        (n, " ".join(generate_words(rng, rng.randint(4, 16), 4))) for n in range(30)
    ]
    items += [(30, None), (31, "..."), (32, "Straße"), (33, "two WORDS")]
    items += [items[0], (34, items[1][1])]
    texts = [", ".join(generate_words(rng, rng.randrange(80), 5)) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        *(text for _, text in items),
        " ".join(generate_words(rng, 50_000, 4)),
    ]

    items_df = spark.createDataFrame(items, ITEMS_SCHEMA)
    overlaps_df = find_overlaps(
        make_documents_df(spark, texts),
        items_df,
        OverlapThresholds(*limits),
        shard_bytes,
    )
    rows = overlaps_df.orderBy("doc_id").collect()
    assert [row[2:6] for row in rows] == compute_expected_rows(texts, items, *limits)
    for row in rows:
        assert (
            sum(len(plain_words(row.text[start:end])) for start, end in row.spans)
            == row.n_hit
        )


@pytest.mark.parametrize("shard_bytes", [16, 1000])
def test_item_below_threshold_does_not_extend_match(spark, shard_bytes):
    items_df = spark.createDataFrame(
        [(1, "g h i"), (2, "a b c d e f g h i j k l")], ITEMS_SCHEMA
    )
    overlaps_df = find_overlaps(
        make_documents_df(spark, ["a b c d e f g h i zz"]),
        items_df,
        shard_bytes=shard_bytes,
    )
    assert overlaps_df.first()[2:6] == (10, 3, 3, ["1"])


@pytest.mark.parametrize("shard_bytes", [8, 1000])
def test_adjacent_matches_merge_into_one_span_at_any_shard_size(spark, shard_bytes):
    items_df = spark.createDataFrame(
        list(enumerate(["a b", "c d", "e f", "g h", "i j"])), ITEMS_SCHEMA
    )
    overlaps_df = find_overlaps(
        make_documents_df(spark, ["a b, c d e f g h x i j"]),
        items_df,
        shard_bytes=shard_bytes,
    )
    assert overlaps_df.first().spans == [(0, 16), (19, 22)]


def test_routes_texts_only_to_matching_shards_and_splits_skewed_shards(
    spark, monkeypatch
):
    rng = random.Random(9)
    items = [(n, " ".join(generate_words(rng, 12, 10**7))) for n in range(200)]
    # Quote every item once, then add skew by quoting three of them in hundreds of distinct texts.
    quoted_ids = [*range(200), *[0, 1, 2] * 400]
    texts = [
        f"page {i} quotes {items[item_id][1]}" for i, item_id in enumerate(quoted_ids)
    ]
    matcher_item_counts, routed_rows = [], []
    original_in_lanes = decontamination._in_lanes
    original_matcher = decontamination._matcher

    def spy_in_lanes(*args):
        routed_rows.extend(
            (df := original_in_lanes(*args)).filter("is_text = 1").collect()
        )
        return df

    def spy_matcher(shard_df, limits):
        matcher_item_counts.append(shard_df.count())
        return original_matcher(shard_df, limits)

    monkeypatch.setattr(decontamination, "_in_lanes", spy_in_lanes)
    monkeypatch.setattr(decontamination, "_matcher", spy_matcher)
    items_df = spark.createDataFrame(items, ITEMS_SCHEMA)
    overlaps_df = find_overlaps(
        make_documents_df(spark, texts), items_df, shard_bytes=500
    ).orderBy("doc_id")
    assert [row[2:6] for row in overlaps_df.collect()] == compute_expected_rows(
        texts, items
    )
    assert len(matcher_item_counts) == 1 and matcher_item_counts[0] < 20
    assert len({row.shard for row in routed_rows}) > 30
    assert len(routed_rows) == len({row.digest for row in routed_rows}) > 900
    assert max(Counter((row.shard, row.lane) for row in routed_rows).values()) < 120


def test_duplicate_rows_matching_later_shard_are_spread_across_partitions(
    spark, many_small_tasks
):
    items = [(n, f"item {n}") for n in range(9)]
    text = ", ".join(item_text for _, item_text in items)
    conflicting_cols = [
        f"7 AS {name}" for name in ("row", "digest", "origin", "hits", "_salt", "`a.b`")
    ]
    docs_df = spark.range(3200, numPartitions=32).selectExpr(
        f"'{text}' AS text", *conflicting_cols
    )

    overlaps_df = find_overlaps(
        docs_df, spark.createDataFrame(items, ITEMS_SCHEMA), shard_bytes=16
    )
    rows = overlaps_df.withColumn("task", spark_partition_id()).collect()
    expected = (
        text,
        *[7] * len(conflicting_cols),
        *compute_expected_rows([text], items)[0],
    )
    assert [row[: len(expected)] for row in rows] == [expected] * 3200
    assert max(Counter(row.task for row in rows).values()) <= 1600


def test_removes_spans_and_drops_mostly_contaminated_documents(spark):
    passage = "A b, c d e f g h i j k l"
    filler = "😀 other words " * 5
    texts = [
        f"{filler}({passage}). {filler}",
        f"{passage} too",
        "a b c d e f g h i",
        None,
    ]
    docs_df = make_documents_df(spark, texts).selectExpr(
        "*", "7 AS n_hit", "7 AS overlap", "7 AS digest"
    )
    items_df = spark.createDataFrame([(None, passage)], ITEMS_SCHEMA)

    cleaned_rows = (
        remove_overlaps(docs_df.union(docs_df), items_df).orderBy("doc_id").collect()
    )
    expected = [(0, f"{filler}(<removed>). {filler}"), (2, texts[2]), (3, None)]
    assert cleaned_rows == [(*row, 7, 7, 7) for row in expected for _ in range(2)]
    row = collect_by_id(find_overlaps(docs_df, items_df))[0]
    assert (row.n_hit, row.longest_match, row.item_ids, row.overlap) == (12, 12, [], 7)


def test_empty_tables(spark):
    items_df = spark.createDataFrame([(1, "a b")], ITEMS_SCHEMA)
    assert find_overlaps(make_documents_df(spark, []), items_df).count() == 0
    assert find_overlaps(make_documents_df(spark, ["a b"]), items_df.limit(0)).first()[
        2:
    ] == (2, 0, 0, [], [])


@pytest.mark.parametrize("texts", [[], [None, "", "nothing in common"]])
def test_shards_without_candidate_texts(spark, texts):
    items_df = spark.createDataFrame(
        [(n, f"item {n}") for n in range(9)] + [(None, None)], ITEMS_SCHEMA
    )
    overlaps_df = find_overlaps(
        make_documents_df(spark, texts), items_df, shard_bytes=16
    )
    assert [row.n_hit for row in overlaps_df.collect()] == [0] * len(texts)


def test_contamination_report_on_sample_data(spark, medium_data, sample_texts):
    benchmark = pq.read_table(f"{medium_data}/benchmark.parquet").to_pydict()
    expected = compute_expected_rows(
        sample_texts.values(), zip(benchmark["item_id"], benchmark["text"])
    )
    report_df = contamination_report(spark, medium_data)
    rows = collect_by_id(report_df)
    for doc_id, (n_words, n_hit, longest_match, item_ids) in zip(
        sample_texts, expected
    ):
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        assert rows[doc_id][1:] == (
            n_words,
            n_hit,
            len(item_ids),
            digest,
            n_hit > 0,
            longest_match,
        )
    assert any(
        row.contaminated for row in rows.values()
    ) and "Exchange" not in get_executed_plan(report_df)


@pytest.mark.parametrize(
    "limits", [OverlapThresholds(), OverlapThresholds(words=13, coverage=0.5)]
)
def test_window_filter_has_no_false_negatives_and_few_false_positives(spark, limits):
    rng = random.Random(21)
    passages = [generate_words(rng, rng.randint(1, 40), 10**7) for _ in range(500)]
    items = list(enumerate([*map(" ".join, passages), "", "...", "Straße"]))
    items_df = spark.createDataFrame(items, "item_id string, text string")
    ngrams = [words[-limits.window(len(words)) :] for words in passages]
    matching_texts = [
        " ".join(generate_words(rng, n % 3) + words) for n, words in enumerate(ngrams)
    ]
    clean_texts = [
        " ".join(generate_words(rng, 200)).replace("w", "v") for _ in range(500)
    ]

    window_filter = build_filter(items_df, limits, sum(len(text) for _, text in items))
    assert all(
        window_filter.may_match(pa.array([*matching_texts, "STRAßE"])).to_pylist()
    )
    assert sum(window_filter.may_match(pa.array([*clean_texts, ""])).to_pylist()) <= 5
    empty_filter = build_filter(items_df.limit(0), limits, 0)
    assert not any(empty_filter.may_match(pa.array(matching_texts)).to_pylist())
