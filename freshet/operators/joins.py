"""Joins for fact tables with skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from freshet.operators.tasks import get_partition_count
from freshet.sources.scratch import checkpoint_dataframe

BROADCAST_BYTES = 64 * 2**20

# Estimated size of a row with an ID and a few numeric columns.
NARROW_ROW_BYTES = 128


def can_broadcast(df: DataFrame, row_bytes: int = NARROW_ROW_BYTES) -> bool:
    """Count the rows of `df` to estimate whether it is small enough to broadcast.

    Always returns False if broadcast joins are disabled for the session.
    """
    broadcast_disabled = (
        df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"
    )
    return not broadcast_disabled and df.count() * row_bytes <= BROADCAST_BYTES


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str = "station_id",
    how: str = "inner",
    *,
    salt_on: str,
    row_bytes: int = NARROW_ROW_BYTES,
) -> DataFrame:
    """Join facts to a lookup table with one row per key, avoiding partition skew.

    Broadcasts the lookup table if it is small enough and falls back to `salted_join` otherwise.
    The lookup table is evaluated twice, so checkpoint it if it is expensive to compute.
    """
    if can_broadcast(lookup, row_bytes):
        return facts.join(broadcast(lookup), key, how)
    return salted_join(facts, lookup, key, how, salt_on=salt_on)


def salted_join(
    facts: DataFrame, lookup: DataFrame, key: str, how: str = "inner", *, salt_on: str
) -> DataFrame:
    """Shuffle-join facts to a lookup table with few rows per key, salting hot keys.

    A key with more fact rows than an average partition is split into roughly partition-sized
    buckets by hashing the `salt_on` column. Its lookup rows are replicated for each salt value.
    """
    key_counts = checkpoint_dataframe(facts.groupBy(key).count())
    rows_per_partition = (
        key_counts.agg(F.sum("count")).first()[0] or 0
    ) // get_partition_count(facts) + 1
    # There are always fewer hot keys than partitions, which bounds the size of this broadcast.
    hot_keys = broadcast(
        key_counts.filter(col("count") > rows_per_partition).select(
            col(key).alias("_hot_key"),
            ceil(col("count") / rows_per_partition).alias("_salts"),
        )
    )
    is_hot_key = col(key).eqNullSafe(col("_hot_key"))
    num_salts = coalesce("_salts", lit(1))
    salted_facts, replicated_lookup = (
        df.join(hot_keys, is_hot_key, "left")
        .withColumn("_salt", salt)
        .drop("_hot_key", "_salts")
        for df, salt in (
            (facts, pmod(xxhash64(salt_on), num_salts)),
            (lookup, explode(sequence(lit(0), num_salts - 1))),
        )
    )
    return salted_facts.join(replicated_lookup.hint("merge"), [key, "_salt"], how).drop(
        "_salt"
    )


def semi_join(
    facts: DataFrame, lookup: DataFrame, key: str = "station_id", *, salt_on: str
) -> DataFrame:
    """Return the fact rows whose key exists in `lookup`. See `lookup_join`."""
    return lookup_join(facts, lookup.select(key), key, "left_semi", salt_on=salt_on)
