"""Bounded, deterministic sampling for fitting small models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from freshet.llm.columns import nested_literal

MAX_CLASSES = 1024


def sample_rows(
    df: DataFrame, key: str, size: int, per: str | None = None
) -> DataFrame:
    """Sample about `size` rows in total, or per class if `per` names a non-null string column.

    Rows are selected by a hash of `key`, so the sample does not depend on partitioning. Smaller
    classes are included in full, and the sample never exceeds `size` times the number of classes.
    """
    label = lit("") if per is None else col(per)
    counts = df.groupBy(label.alias("label")).count().take(MAX_CLASSES + 1)
    if len(counts) > MAX_CLASSES:
        raise ValueError(f"{per} has more than {MAX_CLASSES} values")
    hash_bucket = pmod(
        xxhash64(key), nested_literal(dict(counts), "map<string,bigint>")[label]
    )
    return (
        df.filter(hash_bucket < size)
        .orderBy(hash_bucket, *df.columns)
        .limit(size * len(counts))
    )
