"""Synthetic training data for the secret scanner, for teams without labelled credentials."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    explode,
    initcap,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    replace,
    reverse,
    sequence,
    sha2,
    size,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from freshet.llm.columns import let, text_or_empty
from freshet.llm.sampling import sample_rows

# Words that are common in the names of variables, files and settings.
CODE_WORDS = """
    abstract access account adapter add api application array async attribute auth backup base
    batch bean block body buffer build byte cache callback change check class client column command
    component config connection content context controller convert copy count create current data
    database debug default delete dialog directory document download element engine entity error
    event exception execute export factory field file filter find format function get global group
    handler header helper html http id image import index init input instance interface item java
    job json key layout length library limit list listener load local lock log main manager map max
    message method min model module name network next node null number object offset option output
    package page parse path payment pool process project property provider proxy public query queue
    read record request resource response result row schema search server service session set
    singleton size source sql src start state status stream string sync system table task template
    test text thread time timeout to type update upload url user util valid value version view
    widget window worker wrapper write xml zone"""

_NAMES_PER_TEXT = 8
_WORDS_PER_NAME = 3


def generate_labelled_samples(
    docs: DataFrame, n_texts: int = 1000, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Generate identifiers and random strings as rows of ``sample`` and ``is_random``.

    Identifiers follow common naming conventions. Half use `CODE_WORDS` and half use words sampled
    from at most `n_texts` documents, so that the corpus's languages are not flagged as random.
    Random strings are digests encoded in the alphabets commonly used for keys.
    """
    spark = docs.sparkSession
    corpus = docs.select(col(doc_id).alias("id"), text_or_empty(text).alias("text"))
    code_texts = spark.range(n_texts).withColumn("text", lit(CODE_WORDS))
    corpus_identifiers = sample_rows(
        _generate_identifiers(corpus), "id", n_texts
    ).select("names")
    negatives = corpus_identifiers.union(
        _generate_identifiers(code_texts).select("names")
    ).select(explode("names"))
    positives = spark.range(n_texts).select(explode(_random_strings(col("id"))))
    labelled = negatives.select("col", lit(False)).union(
        positives.select("col", lit(True))
    )
    return labelled.toDF("sample", "is_random")


def _generate_identifiers(texts: DataFrame) -> DataFrame:
    def build_identifier(words: Column, index: Column) -> Column:
        seed = xxhash64("id", index)
        parts = transform(
            sequence(lit(1), lit(_WORDS_PER_NAME)),
            lambda part_index: lower(
                words[pmod(F.hash(seed, part_index), size(words))]
            ),
        )
        return let(parts, lambda sampled_words: _format_identifier(sampled_words, seed))

    def build_identifiers(words: Column) -> Column:
        indices = sequence(lit(1), lit(_NAMES_PER_TEXT))
        return when(
            size(words) > 0, transform(indices, lambda i: build_identifier(words, i))
        )

    words = regexp_extract_all("text", lit("[A-Za-z]{2,40}"), 0)
    return texts.select("id", let(words, build_identifiers).alias("names"))


def _format_identifier(parts: Column, seed: Column) -> Column:
    """Join words in a common naming style, or return a long number like a timestamp or order id."""
    digits = pmod(seed, lit(10**14)).cast("string")
    pascal_case = replace(initcap(array_join(parts, " ")), lit(" "))
    styles = [
        *(array_join(parts, separator) for separator in ("", "_", "-", "/")),
        *(upper(array_join(parts, separator)) for separator in ("", "_")),
        pascal_case,
        concat(parts[1], pascal_case),
        concat(pascal_case, substring(digits, 1, 2)),
        concat_ws("_", parts, substring(digits, 1, 4)),
        concat_ws("-", substring(digits, 1, 4), substring(digits, 5, 2), parts),
        concat_ws("/", parts[0], substring(digits, 1, 4), pascal_case),
        digits,
    ]
    return array(*styles)[pmod(F.hash(seed), lit(len(styles)))]


def _random_strings(seed: Column) -> Column:
    digest = sha2(seed.cast("string"), 384)
    base64 = F.base64(unhex(digest))
    alphanumeric = translate(base64, "+/", "")
    return array(
        substring(digest, 1, 64),
        upper(substring(digest, 65, 32)),
        base64,
        translate(reverse(base64), "+/", "-_"),
        upper(alphanumeric),
        lower(alphanumeric),
    )
