"""Test token alignment against a byte-level reference that calls the tokenizers directly."""

import hashlib
import random
import re
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from freshet.llm import queries
from freshet.llm.token_alignment import (
    align_documents,
    count_links,
    parse_groups,
    tokenize_with_both,
)
from freshet.llm.tokenization import tokenizer_path
from freshet.operators import joins
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
)

# Byte-level vocabularies map these bytes to themselves and the rest to code points from U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CHAR_TO_BYTE = {chr(byte): byte for byte in PRINTABLE_BYTES}
CHAR_TO_BYTE |= {
    chr(n): byte
    for n, byte in enumerate((b for b in range(256) if b not in PRINTABLE_BYTES), 256)
}


@pytest.fixture(scope="module")
def files() -> list[str]:
    return [tokenizer_path(name) for name in queries.ALIGNED_TOKENIZERS]


def compute_expected_rows(files: list[str], rows: list[tuple]) -> list[tuple]:
    tokenizer_a = Tokenizer.from_file(files[0])
    tokenizer_b = SentencePieceProcessor(model_file=files[1])
    tokenizer_a.encode_special_tokens = True

    def piece_to_bytes(piece: str) -> bytes:
        is_byte = re.fullmatch("<0x..>", piece)
        return (
            bytes.fromhex(piece[3:5]) if is_byte else piece.replace("▁", " ").encode()
        )

    def align_text(text: str) -> tuple[int, int, list, list]:
        ids = tokenizer_a.encode(
            f" {text}", add_special_tokens=False
        ).ids, tokenizer_b.encode(text)
        a_pieces = [
            bytes(map(CHAR_TO_BYTE.get, tokenizer_a.id_to_token(n))) for n in ids[0]
        ]
        b_pieces = [piece_to_bytes(tokenizer_b.id_to_piece(n)) for n in ids[1]]
        if (
            not text
            or not b"".join(a_pieces) == b"".join(b_pieces) == f" {text}".encode()
        ):
            return 0, 0, [], []
        byte_to_token = (
            [n for n, piece in enumerate(side) for _ in piece]
            for side in (a_pieces, b_pieces)
        )
        links = [(ids[0][i], ids[1][j]) for i, j in set(zip(*byte_to_token))]
        end_offsets = [
            list(accumulate(map(len, side))) for side in (a_pieces, b_pieces)
        ]
        shared_boundaries = set(end_offsets[0]) & set(end_offsets[1])
        groups_by_side = (
            "".join(
                f"{n}{' ' if end in shared_boundaries else ','}"
                for n, end in zip(*side)
            ).split()
            for side in zip(ids, end_offsets)
        )
        return (
            len(a_pieces),
            len(b_pieces),
            list(map("|".join, zip(*groups_by_side))),
            links,
        )

    alignments = [(doc_id, *align_text(text or "")) for doc_id, text in rows]
    link_counts = Counter(link for *_, links in alignments for link in links)
    max_counts = Counter()
    for (_, b_id), count in link_counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    expected = []
    for *id_and_sizes, groups, links in alignments:
        n_best = sum(link_counts[link] == max_counts[link[1]] for link in links)
        count_sum = sum(link_counts[link] for link in links)
        expected.append(
            (
                *id_and_sizes,
                len(groups),
                len(links),
                n_best,
                count_sum,
                ";".join(groups),
            )
        )
    return sorted(expected, key=repr)


def collect_sorted(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def test_query_matches_reference(spark, small_data, files):
    docs_df = spark.read.parquet(f"{small_data}/documents.parquet").select(
        "doc_id", "text"
    )
    expected = [
        (*numeric_fields, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *numeric_fields, groups in compute_expected_rows(files, docs_df.collect())
    ]
    assert collect_sorted(queries.tokenizer_alignment(spark, small_data)) == expected


@pytest.mark.parametrize("room", [2**26, 0], ids=["broadcast", "joined"])
def test_aligns_edge_cases_with_and_without_broadcast(
    spark, files, many_small_tasks, monkeypatch, room
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", room)
    # Build synthetic texts from fragments that the two tokenizers split differently.
    rng = random.Random(0)
    fragments = [
        *" \n\t\r.,'0\0é語😀  \u0085",
        "  ",
        "'s",
        "The",
        "river",
        "<0x41>",
        "</s>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, "<|endoftext|>", " ".join(generate_words(rng, 40_000))]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (None, "no id"),
        (5, "the same id"),
        (7, texts[7]),
    ]
    docs_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "1 AS row", "2 AS ids"
    )
    tokens_df = tokenize_with_both(docs_df, *files)
    actual = collect_sorted(align_documents(tokens_df, count_links(tokens_df)))
    assert actual == compute_expected_rows(files, rows)
    assert (texts.index("<|endoftext|> <s> ▁marks"), 0, 0, 0, 0, 0, 0, "") in actual


def test_parsed_groups_round_trip_and_link_counts_apply_to_new_documents(spark, files):
    text = "Überschwemmung in 2024: 😀 levels"
    link_counts_df = count_links(
        tokenize_with_both(make_documents_df(spark, ["levels", "levels"]), *files)
    )
    aligned_df = align_documents(
        tokenize_with_both(make_documents_df(spark, [text, None]), *files),
        link_counts_df,
    )
    parsed_df = aligned_df.withColumn("groups", parse_groups(col("groups")))
    text_row, null_row = parsed_df.orderBy("doc_id").collect()
    tokenizer_a = Tokenizer.from_file(files[0])
    tokenizer_b = SentencePieceProcessor(model_file=files[1])
    assert (
        "".join(tokenizer_a.decode(group.a) for group in text_row.groups[:4])
        in f" {text}"
    )
    assert (
        tokenizer_a.decode([n for group in text_row.groups for n in group.a])
        == f" {text}"
    )
    assert tokenizer_b.decode([n for group in text_row.groups for n in group.b]) == text
    assert (len(text_row.groups), text_row.n_best, text_row.count_sum) == (
        text_row.n_groups,
        1,
        2,
    )
    assert null_row.groups == []


def test_empty_input_returns_no_rows(spark, files):
    tokens_df = tokenize_with_both(make_documents_df(spark, []), *files)
    assert (
        count_links(tokens_df).count()
        == align_documents(tokens_df, count_links(tokens_df)).count()
        == 0
    )
