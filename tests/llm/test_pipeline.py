"""Test the corpus pipeline on the sample data, with synthetic cases injected for each stage."""

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from freshet.llm.queries import PACKING_TOKENIZER
from freshet.llm.tokenization import tokenizer_path
from tests.llm.support import collect_by_id, make_documents_df


def write_test_corpus(output_dir, docs_df, spark, small_data) -> str:
    docs_df.write.parquet(f"{output_dir}/documents.parquet")
    items_df = spark.read.parquet(f"{small_data}/benchmark.parquet")
    items_df.write.parquet(f"{output_dir}/benchmark.parquet")
    return str(output_dir)


def test_each_stage_processes_previous_stage_output(
    spark, small_data, tmp_path, monkeypatch
):
    sample_df = spark.read.parquet(f"{small_data}/documents.parquet")
    benchmark_text = pq.read_table(f"{small_data}/benchmark.parquet")["text"][0].as_py()
    rng = np.random.default_rng(16)
    words = "the of and that with this was for is it".split()
    clean_text, overlap_prefix, secret_prefix = (
        " ".join(rng.choice(words, 300)) for _ in range(3)
    )
    # The password is a dummy value.
    texts = [
        clean_text,
        f"{clean_text} the",
        f"{overlap_prefix} {benchmark_text}",
        f"{secret_prefix} password=hunter2hunter2",
    ]
    texts += [None, "", "12 34"]
    injected_rows = [(n, text, None, None, None) for n, text in enumerate(texts, 10**6)]
    docs_df = sample_df.union(
        spark.createDataFrame(injected_rows * 2, sample_df.schema)
    )
    docs_df = docs_df.selectExpr(
        "*", *(f"'x' AS {name}" for name in ("score", "kept", "spans", "start"))
    )

    stage_inputs = {}

    def spy_stage(name, stage):
        def run(spark, df, data_dir):
            assert df.dtypes == docs_df.dtypes
            stage_inputs[name] = collect_by_id(df)
            return stage(spark, df, data_dir)

        return name, run

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [spy_stage(*s) for s in corpus_pipeline.STAGES]
    )
    packed_df = corpus_pipeline.run(
        spark, write_test_corpus(tmp_path, docs_df, spark, small_data)
    )

    injected_ids_by_stage = [
        sorted(n - 10**6 for n in rows if n >= 10**6) for rows in stage_inputs.values()
    ]
    assert injected_ids_by_stage == [
        [0, 1, 2, 3, 4, 5, 6],
        [0, 1, 2, 3],
        *[[0, 2, 3]] * 3,
    ]
    assert len(stage_inputs["near_dedup"]) >= 0.98 * sample_df.count()
    packing_input = stage_inputs["packing"]
    expected = [clean_text, f"{overlap_prefix} <removed>.", f"{secret_prefix} <secret>"]
    assert [packing_input[10**6 + n].text for n in (0, 2, 3)] == expected

    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    token_ids = {}
    for segment in packed_df.orderBy("start").collect():
        token_ids.setdefault(segment.doc_id, []).extend(
            np.frombuffer(segment.ids, "<u4")
        )
    assert token_ids.keys() == packing_input.keys()
    for doc_id, row in packing_input.items():
        assert token_ids[doc_id] == [
            *tokenizer.encode(row.text, add_special_tokens=False).ids,
            1,
        ]
        assert (row.n_chars, row.score) == (len(row.text), "x")


def test_deduplicates_pairs_at_similarity_threshold(spark):
    # Each pair shares 16 of 20 shingles, but no prefix in the first 24 trees.
    pair_ids = (1890, 3217, 3965, 5282, 5368, 9554)
    texts = [
        " ".join(f"p{n}w{i}" for i in range(n_words))
        for n in pair_ids
        for n_words in (24, 20)
    ]
    deduplicated_df = corpus_pipeline.deduplicate(
        spark, make_documents_df(spark, texts), ""
    )
    assert sorted(collect_by_id(deduplicated_df)) == [0, 2, 4, 6, 8, 10]


def test_empty_corpus_produces_no_rows(spark, small_data, tmp_path):
    empty_df = spark.read.parquet(f"{small_data}/documents.parquet").limit(0)
    assert (
        corpus_pipeline.run(
            spark, write_test_corpus(tmp_path, empty_df, spark, small_data)
        ).count()
        == 0
    )


def test_unlabeled_corpus_with_long_text_is_packed_without_truncation(
    spark, small_data, tmp_path
):
    words = np.random.default_rng(17).choice(
        "the of and that with this".split(), 200_000
    )
    texts = [" ".join(words), "a short note on the weather", "12 34", None]
    docs_df = make_documents_df(spark, texts).selectExpr(
        "*", "string(NULL) AS lang", "0L AS n_chars"
    )
    packed_df = corpus_pipeline.run(
        spark, write_test_corpus(tmp_path, docs_df, spark, small_data)
    )
    assert dict(packed_df.groupBy("doc_id").sum("length").collect()) == {
        0: 200_001,
        1: 7,
    }
