"""Small test corpora and shared helpers. All texts are synthetic."""

import random
import re

DOCUMENTS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\v\f",
    "one",
    "Two words",
    "12345 ... !!!",
    "ÉCOLE İstanbul \N{KELVIN SIGN}elvin straße ΣΊΣΥΦΟΣ",
    "日本語のテキスト 😀😀 mixed\N{NO-BREAK SPACE}space",
    "nul\x00inside and \x1f control",
    "<|endoftext|> <s> ▁marks",
    "x" * 5000,
]


def make_documents_df(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA)


def collect_by_id(df, key="doc_id") -> dict:
    return {row[key]: row for row in df.collect()}


def generate_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def plain_words(text: str | None) -> list[str]:
    """Tokenize text into runs of alphanumeric or non-ASCII characters, lowercasing only A-Z."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def runs_in_one_native_stage(df) -> bool:
    return not re.search(
        "Python|Pandas|Arrow|Exchange|ExistingRDD", get_executed_plan(df)
    )
