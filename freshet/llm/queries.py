"""Predefined corpus queries. Each takes a Spark session and a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id, text),
``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html). Tokenizer files are loaded
from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from freshet.llm.columns import text_or_empty
from freshet.llm.decontamination import find_overlaps
from freshet.llm.language_id import identify_languages, train_tagger
from freshet.llm.license_scan import find_licenses
from freshet.llm.license_templates import NOTICE_TEMPLATES, Template
from freshet.llm.near_duplicates import SimilarityConfig, find_duplicate_groups
from freshet.llm.neighbours import build_index, nearest_neighbours
from freshet.llm.packing import pack_documents
from freshet.llm.repeated_spans import find_repeats
from freshet.llm.secret_samples import generate_labelled_samples
from freshet.llm.secret_scan import PATTERN_KINDS, find_secrets, train_randomness_model
from freshet.llm.token_alignment import align_documents, count_links, tokenize_with_both
from freshet.llm.token_counts import UnigramVocabulary, count_tokens
from freshet.llm.tokenization import tokenizer_path
from freshet.llm.training_order import read_training_order, write_training_order
from freshet.llm.warc import archive_pages, list_archived_pages
from freshet.sources.scratch import new_scratch_path

NEAR_DUPLICATE_CONFIG = SimilarityConfig(percent=85)

PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
SHARD_TOKENIZER = "byte_bpe_50k.json"
SHARD_END_ID = 50256
COUNTING_VOCABULARY = "piece_bpe_32k.model"
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")

# Phrases that explicitly name a licence and are counted anywhere in a document.
LICENSE_PHRASES = (
    Template("mit", "[under the MIT License]"),
    Template("apache-2", "[Apache License, Version 2]"),
    Template("cc-by-nc", "[CC BY-NC]"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for embeddings with an id divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(embeddings), embeddings.filter("vec_id % 20 = 0"), k=20
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's pattern match counts, a hash of the matches and all flagged spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        texts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(texts, ",")

    docs = read_table(spark, data_dir, "documents")
    return find_secrets(
        docs, train_randomness_model(generate_labelled_samples(docs))
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def training_shards(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    shuffle_key: str = "epoch-0",
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as shuffled binary shards, then read back one row per sequence."""
    output_path = output_path or new_scratch_path(spark, "shards")
    docs = read_table(spark, data_dir, "documents")
    tokenizer = tokenizer_path(SHARD_TOKENIZER, tokenizer_dir)
    write_training_order(docs, output_path, tokenizer, SHARD_END_ID, shuffle_key)
    sequences = read_training_order(spark, output_path)
    return sequences.withColumn("tokens_crc32", crc32("tokens")).drop("tokens")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir, "documents")
    tagged = identify_languages(docs, train_tagger(docs.filter(~is_held_out)))
    n_segments = size("segments").alias("n_segments")
    return tagged.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", n_segments
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of up to 2,048 tokens and return each chunk's position."""
    tokenizer = tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    chunks = pack_documents(
        read_table(spark, data_dir, "documents"), tokenizer, PACKING_END_ID
    )
    return with_checksums(chunks).drop("ids")


def with_checksums(chunks: DataFrame) -> DataFrame:
    """Add ``ids_crc32`` after the chunks' document position columns and move ``ids`` to the end."""
    leading_cols = ["doc_id", "start", "length"]
    other_cols = [name for name in chunks.columns if name not in (*leading_cols, "ids")]
    return chunks.select(
        *leading_cols, crc32("ids").alias("ids_crc32"), *other_cols, "ids"
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's `LICENSE_PHRASES` positions, notice labels and top notice score."""

    def format_labels(notices: Column) -> Column:
        return array_join(sort_array(array_distinct(notices["label"])), ",")

    notices = col("licenses")
    phrases = F.filter(notices, lambda notice: notice.template < len(LICENSE_PHRASES))
    docs = read_table(spark, data_dir, "documents")
    return find_licenses(docs, LICENSE_PHRASES + NOTICE_TEMPLATES).select(
        "doc_id",
        "n_words",
        size(phrases).cast("long").alias("n_base"),
        array_min(phrases["word"]).alias("first_word"),
        array_max(phrases["word"]).alias("last_word"),
        format_labels(phrases).alias("base_labels"),
        format_labels(notices).alias("labels"),
        coalesce(array_max(notices["score"]), lit(0.0)).alias("score"),
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document with a unigram tokenizer using SentencePiece pieces and scores."""
    model_file = tokenizer_path(COUNTING_VOCABULARY, tokenizer_dir)
    docs = read_table(spark, data_dir, "documents")
    token_counts = count_tokens(docs, UnigramVocabulary.from_sentencepiece(model_file))
    return token_counts.select("doc_id", "n_tokens")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document match benchmark 10-grams, and from which items."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_overlaps(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents at 85% similarity of five-word shingles and flag the ones to keep."""
    return find_duplicate_groups(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_CONFIG
    )


def page_archive(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write all pages to WARC files with the current timestamp, then read back the record list."""
    output_path = output_path or new_scratch_path(spark, "archive")
    now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    archive_pages(read_table(spark, data_dir, "pages"), output_path, now)
    return list_archived_pages(spark, output_path)


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's tokens across `ALIGNED_TOKENIZERS` and hash its alignment groups."""
    paths = (tokenizer_path(name, tokenizer_dir) for name in ALIGNED_TOKENIZERS)
    tokens = tokenize_with_both(read_table(spark, data_dir, "documents"), *paths)
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    aligned = align_documents(tokens, count_links(tokens))
    return aligned.withColumn("groups_sha256", digest).drop("groups")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in 50-byte substrings of earlier documents and hash the rest."""
    n_bytes = octet_length(text_or_empty("text")).cast("long")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_repeats(docs).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept")).alias("n_removed"),
        size("repeats").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
