"""Partitioning and mapping helpers for rows that are small but expensive to process.

Spark sizes tasks by bytes, so it would assign a few megabytes of such rows to a single core.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import batched, chain

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, desc, inline, lit, pmod, struct

# Task durations vary, so each core gets several tasks to balance the load.
TASKS_PER_CORE = 4

# Target rows per task when aggregating narrow rows, regardless of input size.
TASK_ROWS = 250_000

# A result may contain an entire network, so limit how many a task buffers per output batch.
_RESULTS_PER_BATCH = 128


def get_partition_count(df: DataFrame, tasks_per_core: int = 1) -> int:
    """Return the session's shuffle partition count, raised to `tasks_per_core` per core if lower."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        tasks_per_core * spark.sparkContext.defaultParallelism, shuffle_partitions
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by `keys` into enough partitions to use every core."""
    return df.repartition(get_partition_count(df), *keys)


def repartition_bounded(
    df: DataFrame, *keys: str, in_ranges: bool = False
) -> DataFrame:
    """Repartition by `keys`, targeting at most `TASK_ROWS` rows per partition. Triggers a count.

    Use this before a high-cardinality aggregation. Otherwise Spark would partially aggregate each
    input split in memory, and a well-compressed split holds millions of rows.
    """
    repartition = df.repartitionByRange if in_ranges else df.repartition
    min_partitions = -(-df.count() // TASK_ROWS)
    return (
        repartition(max(min_partitions, get_partition_count(df)), *keys)
        if min_partitions > 1
        else repartition(*keys)
    )


def deduplicate_by_key(
    df: DataFrame, key: Sequence[str], layout: Mapping[str, Column] | None = None
) -> DataFrame:
    """Deduplicate by `key` using bounded partitions. Duplicates must match in every column.

    If a table `layout` is given, the same shuffle also range-partitions the rows for its files.
    """
    if not layout:
        return repartition_bounded(df, *key).dropDuplicates(list(key))
    partition_cols = list(dict.fromkeys([*layout, *key]))
    partitioned_df = repartition_bounded(
        df.withColumns(dict(layout)), *partition_cols, in_ranges=True
    )
    return partitioned_df.dropDuplicates(partition_cols).select(*df.columns)


def repartition_longest_first(
    df: DataFrame, length: str, tiebreaker_col: str
) -> DataFrame:
    """Range-partition skewed work into about one row per task, by descending `length`."""
    return df.repartitionByRange(
        get_partition_count(df, 16 * TASKS_PER_CORE), desc(length), tiebreaker_col
    )


def repartition_round_robin(df: DataFrame, row_index: Column) -> DataFrame:
    """Assign rows to partitions by `row_index` modulo the partition count.

    Consecutive indices are distributed evenly, and a retried task receives the same rows.
    """
    num_partitions = get_partition_count(df, TASKS_PER_CORE)
    return df.repartitionById(
        num_partitions, pmod(row_index, lit(num_partitions)).cast("int")
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan to one partition per core if it has fewer input splits than cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


def prevent_filter_pushdown(df: DataFrame, *col_names: str) -> DataFrame:
    """Block filter pushdown on expensive columns so that they are not evaluated twice.

    Spark pushes a filter down by inlining its column expressions. It cannot push one through a
    generator, so the columns are wrapped in a single-row generator.
    """
    other_cols = [name for name in df.columns if name not in col_names]
    return df.select(*other_cols, inline(array(struct(*col_names)))).select(*df.columns)


def map_rows(
    df: DataFrame, func: Callable[[dict], Iterable[dict]], schema: str
) -> DataFrame:
    """Flat-map `func` over `df`, where each row is an independent, bounded unit of work."""
    return map_row_batches(df, lambda row_batch: func(*row_batch), schema, 1)


def map_row_batches(
    df: DataFrame,
    func: Callable[[Sequence[dict]], Iterable[dict]],
    schema: str,
    size: int,
) -> DataFrame:
    """Like `map_rows`, but pass `func` batches of up to `size` adjacent rows from a partition."""

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        row_batches = batched(
            (row for batch in batches for row in batch.to_dict("records")), size
        )
        for results in batched(
            chain.from_iterable(map(func, row_batches)), _RESULTS_PER_BATCH
        ):
            yield pd.DataFrame(list(results), dtype=object)

    return df.mapInPandas(process_partition, schema)
