"""Partition documents into *lanes*: hash buckets of bounded size, ordered only by row content.

This makes operations that concatenate documents deterministic, regardless of file splits,
partitioning or session settings.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from freshet.llm.workers import group_sorted_batches
from freshet.operators.tasks import get_partition_count

# Each lane ends with one padded sequence. At this size the padding overhead is under 0.1%.
LANE_BYTES = 4 * 2**20


def partition_into_lanes(df: DataFrame, lane_bytes: int) -> DataFrame:
    """Partition by full-row hash into lanes of about `lane_bytes` of ``text``, for `iter_lanes`."""
    total_bytes = df.agg(F.sum(octet_length("text") + 1)).first()[0] or 1
    num_lanes = -(-total_bytes // lane_bytes)
    num_partitions = min(num_lanes, get_partition_count(df))
    keyed_df = df.withColumn("key", xxhash64(*df.columns))
    bucketed_df = keyed_df.withColumn("lane", pmod("key", lit(num_lanes)))
    partitioned_df = bucketed_df.repartitionById(
        num_partitions, (col("lane") % num_partitions).cast("int")
    )
    return partitioned_df.sortWithinPartitions("lane", "key", *df.columns).drop("key")


def iter_lanes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Yield the id and record batches of each lane in a partition."""
    return (
        (lane, lane_batches)
        for (lane,), lane_batches in group_sorted_batches(batches, "lane")
    )
