"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from freshet.llm import queries
from freshet.llm.decontamination import remove_overlaps
from freshet.llm.language_id import filter_by_language, train_tagger
from freshet.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from freshet.llm.packing import pack_documents
from freshet.llm.secret_samples import generate_labelled_samples
from freshet.llm.secret_scan import redact_secrets, train_randomness_model
from freshet.llm.tokenization import tokenizer_path
from freshet.sources.scratch import Workspace


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters, or where no language covers at least half of the words.

    Null and empty texts are dropped. If no row has both a ``lang`` and a letter, the tagger cannot
    be trained and every text containing a letter is kept. Texts are never truncated. Retained rows
    are unchanged, including duplicates, null ids and extra columns. Empty input gives empty output.
    """
    return filter_by_language(docs, train_tagger(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Null and blank texts never count as duplicates, and rows with a null id are kept. Among rows
    sharing an id, the one whose text sorts last is kept. Texts are compared without truncation.
    Extra columns are unchanged, and empty input gives empty output.
    """
    return drop_near_duplicates(docs, SimilarityConfig(percent=80, shingle_words=5))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages, and drop documents that consist mostly of them.

    Each row is evaluated independently on its full text, regardless of id. Null and empty texts
    are kept. ``n_chars`` is recomputed, other columns are unchanged, and empty input gives empty
    output.
    """
    return _recompute_char_counts(
        remove_overlaps(docs, queries.read_table(spark, sf_dir, "benchmark"))
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials and random-looking tokens with a redaction marker.

    All rows are kept, including duplicates, and each text is scanned in full. Null text stays null.
    ``n_chars`` is recomputed, other columns are unchanged, and empty input gives empty output.
    """
    return _recompute_char_counts(
        redact_secrets(docs, train_randomness_model(generate_labelled_samples(docs)))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into one row per chunk, with its ids and sequence position.

    Null or empty text yields only the end token, and long text is split into chunks. Rows with a
    null or duplicate id are packed normally. Extra columns are dropped; empty input gives no rows.
    """
    tokenizer = tokenizer_path(queries.PACKING_TOKENIZER)
    return queries.with_checksums(
        pack_documents(docs, tokenizer, queries.PACKING_END_ID)
    )


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is materialized as Parquet in the shared checkpoint directory, so losing an
    executor recomputes at most one stage. A stage's table is deleted once the next is written.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_workspace = None
    for name, stage in STAGES:
        workspace = Workspace(spark, name)
        docs = workspace.table(stage(spark, docs, sf_dir))
        if previous_workspace:
            previous_workspace.release()
        previous_workspace = workspace
    return docs


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))
