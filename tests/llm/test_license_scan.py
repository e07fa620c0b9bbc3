"""Test the license scan against a brute-force phrase search."""

import random

import pytest

from freshet.llm.license_scan import find_licenses
from freshet.llm.license_templates import NOTICE_TEMPLATES, Template, TemplateIndex
from freshet.llm.queries import license_report
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    plain_words,
    runs_in_one_native_stage,
)

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def summarize_phrase_matches(text) -> tuple:
    words = plain_words(text)
    matches = [
        (i, label)
        for phrase, label in PHRASES.items()
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    offsets = [i for i, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(offsets, default=None),
        max(offsets, default=None),
        labels,
    )


def collect_license_labels(spark, texts) -> list[list[str]]:
    rows = find_licenses(make_documents_df(spark, texts)).orderBy("doc_id").collect()
    return [sorted({notice.label for notice in row.licenses}) for row in rows]


def test_report_matches_brute_force_and_runs_in_one_native_stage(
    spark, tmp_path, sample_texts
):
    parts = [
        *PHRASES,
        *" ".join(PHRASES).split(),
        "CC BY-NC",
        "MİT",
        "Under_The",
        "é",
        "2.0",
        "20",
    ]
    rng = random.Random(5)
    texts = [
        rng.choice(" -\n").join(rng.choices(parts, k=rng.randrange(25)))
        for _ in range(500)
    ]
    texts += [*EDGE_CASE_TEXTS, "cc by nc " * 10_000, *sample_texts.values()]
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")

    report_df = license_report(spark, str(tmp_path))
    rows = collect_by_id(report_df)
    assert runs_in_one_native_stage(report_df) and len(rows) == len(texts)
    for doc_id, text in enumerate(texts):
        row = rows[doc_id]
        assert row[1:6] == summarize_phrase_matches(text)
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)
        mentions_gpl = "public license version 3" in " ".join(plain_words(text))
        assert ("gpl-3" in row.labels) == mentions_gpl


def test_each_template_fully_matches_its_own_text(spark):
    rows = collect_by_id(
        find_licenses(
            make_documents_df(
                spark, [f"a b {notice.wording} c" for notice in NOTICE_TEMPLATES]
            )
        )
    )
    for i, template in enumerate(NOTICE_TEMPLATES):
        matches = [match for match in rows[i].licenses if match.template == i]
        assert [(match.label, match.score) for match in matches] == [
            (template.label, 1.0)
        ]


def test_key_phrases_are_required_near_expected_positions(spark):
    cases = {
        "// under the gnu GENERAL public\n// license (GPL), version 3": ["gpl-3"],
        "GNU General Public License, version 2": ["gpl-2"],
        "GNU General Public License": [],
        f"GNU General Public License {'much ' * 12} later version 3": [],
        "version 3 GNU General Public License": [],
        "GNU Lesser General Public License, version 3": ["lgpl"],
        "All rights are reserved": [],
    }
    assert collect_license_labels(spark, cases) == list(cases.values())


def test_case_folding_is_ascii_only(spark):
    docs_df = make_documents_df(spark, ["KEEP it", "\N{KELVIN SIGN}eep it"])
    rows = (
        find_licenses(docs_df, [Template("own", "[keep it]")])
        .orderBy("doc_id")
        .collect()
    )
    assert [len(row.licenses) for row in rows] == [1, 0]


def test_index_contains_rarest_words_of_each_key_phrase():
    templates = [
        Template("a", "under [the alpha license]"),
        Template("b", "[the license of beta]"),
    ]
    postings = TemplateIndex.of(templates, anchors_per_phrase=1).postings
    assert postings == {
        "alpha": [{"template": 0, "place": 2}],
        "of": [{"template": 1, "place": 2}],
    }
    with pytest.raises(ValueError, match="key phrases"):
        TemplateIndex.of([Template("none", "no brackets")])


def test_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs_df = make_documents_df(spark, ["All rights reserved"] * 2)
    docs_df = docs_df.selectExpr(
        "null AS doc_id", "text", "'x' AS N_WORDS", "'x' AS `a.b`"
    )
    licenses_df = find_licenses(docs_df)
    assert licenses_df.columns == ["doc_id", "text", "a.b", "n_words", "licenses"]
    assert [(row.n_words, len(row.licenses)) for row in licenses_df.collect()] == [
        (3, 1)
    ] * 2
    assert collect_license_labels(spark, []) == []
