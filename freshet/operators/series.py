"""Skew-resistant ordered operations on series of any length.

A window partitioned by station sorts the station's whole series in one task, and one station may
hold a third of all rows. These operators produce the same results using bounded partitions:

* `add_running_aggregates` and `add_row_numbers` work in two phases. Rows are sorted within a
  *slot*, a range partition small enough for one task, and only one summary row per slot is sorted
  across the station.
* `split_into_blocks` splits a numbered series into fixed-size blocks, each with a copy of its
  lookback rows, so that a row-based window frame gives the same result as over the full series.
* `get_latest_row` and `get_latest_n_rows` reduce each input partition before the shuffle.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from freshet.functions.numbers import zero_if_null
from freshet.operators.joins import can_broadcast
from freshet.operators.tasks import (
    TASKS_PER_CORE,
    repartition_by_keys,
    get_partition_count,
)
from freshet.sources.scratch import checkpoint_dataframe

STATION_KEY = ("station_id",)
BLOCK_ROWS = 4096

# SQL window specification for one block produced by `split_into_blocks`.
BLOCK_WINDOW_SPEC = "PARTITION BY station_id, block ORDER BY place"


class MergeableAggregate(NamedTuple):
    """An aggregate that supports partial aggregation: `merge` combines two `aggregate` results."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def sum_before(value: Column) -> MergeableAggregate:
    """Define a running sum over the preceding rows, which is 0 for the first row."""
    return MergeableAggregate(
        value, F.sum, lambda left, right: zero_if_null(left) + zero_if_null(right)
    )


def min_before(value: Column) -> MergeableAggregate:
    """Define a running minimum of the preceding non-null values, or null if there are none."""
    return MergeableAggregate(value, F.min, least)


def max_before(value: Column) -> MergeableAggregate:
    """Define a running maximum of the preceding non-null values, or null if there are none."""
    return MergeableAggregate(value, F.max, greatest)


def add_running_aggregates(
    df: DataFrame,
    aggregates: Mapping[str, MergeableAggregate],
    *,
    keys: Sequence[str] = STATION_KEY,
    order: Sequence[str] = ("ts",),
    slot: Column | None = None,
    descending: bool = False,
) -> DataFrame:
    """Add one column per aggregate, computed over all preceding rows in the series.

    `slot` must be non-decreasing in `order`. By default, slots come from `assign_balanced_slots`.
    """
    if slot is None:
        slotted_df = assign_balanced_slots(df, order, keys).withColumnRenamed(
            "slot", "_slot"
        )
    else:
        slotted_df = df.withColumn("_slot", slot)
    direction = desc if descending else asc

    slot_summaries = slotted_df.groupBy(*keys, "_slot").agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()),
    )
    series_window = Window.partitionBy(*keys)
    preceding_slots = series_window.orderBy(direction("_slot")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_aggregates = slot_summaries.select(
        *keys,
        "_slot",
        *(
            agg.aggregate(name).over(preceding_slots).alias(name)
            for name, agg in aggregates.items()
        ),
    )

    slot_window = Window.partitionBy(*keys, "_slot").orderBy(*map(direction, order))
    preceding_rows = slot_window.rowsBetween(Window.unboundedPreceding, -1)
    partial_cols = {
        f"_{name}": agg.aggregate(agg.value).over(preceding_rows)
        for name, agg in aggregates.items()
    }
    merged_cols = {
        name: agg.merge(col(name), col(f"_{name}")) for name, agg in aggregates.items()
    }
    # The sort-merge join reuses the window's partitioning and ordering, so rows are shuffled once.
    return (
        repartition_by_keys(slotted_df, *keys, "_slot")
        .withColumns(partial_cols)
        .join(prefix_aggregates.hint("merge"), [*keys, "_slot"])
        .withColumns(merged_cols)
        .drop("_slot", *partial_cols)
    )


def assign_balanced_slots(
    df: DataFrame, order: Sequence[Column | str], keys: Sequence[str] = STATION_KEY
) -> DataFrame:
    """Add ``slot``, the ID of a small, balanced range partition, non-decreasing in `order`.

    Fixed time intervals cannot bound the row count for a high-frequency gauge or a stuck clock,
    so the boundaries are sampled from the data. Checkpointing keeps them stable for later steps.
    """
    partitioned_df = df.repartitionByRange(
        get_partition_count(df, TASKS_PER_CORE), *keys, *order
    )
    return checkpoint_dataframe(partitioned_df.withColumn("slot", spark_partition_id()))


def add_row_numbers(
    df: DataFrame,
    output_col: str,
    order: Sequence[str] = ("ts",),
    totals: Mapping[str, Column] | None = None,
    arranged: bool = False,
) -> DataFrame:
    """Add 1-based row numbers per station as `output_col`, using one scan and one shuffle of `df`.

    Each expression in `totals` is summed per station and added to every row. Set `arranged` to
    skip repartitioning when `df` is already range-partitioned by station and `order`.
    """
    totals, slot_key = totals or {}, [*STATION_KEY, "_slot"]
    partitioned_df = (
        df
        if arranged
        else df.repartitionByRange(get_partition_count(df), *STATION_KEY, *order)
    )
    id_cols = {"_slot": spark_partition_id(), output_col: monotonically_increasing_id()}
    indexed_df = checkpoint_dataframe(
        partitioned_df.sortWithinPartitions(*STATION_KEY, *order).withColumns(id_cols)
    )

    slot_summaries = indexed_df.groupBy(*slot_key).agg(
        count("*").alias("_size"),
        F.max(output_col).alias("_last"),
        *(F.sum(value).alias(total) for total, value in totals.items()),
    )
    series_window = Window.partitionBy(*STATION_KEY)
    offset = (F.sum("_size").over(series_window.orderBy("_slot")) - col("_last")).alias(
        "_shift"
    )
    total_cols = (F.sum(total).over(series_window).alias(total) for total in totals)
    offsets = checkpoint_dataframe(
        slot_summaries.select(*slot_key, offset, *total_cols)
    )
    joined_df = indexed_df.join(
        offsets.hint("broadcast" if can_broadcast(offsets) else "merge"), slot_key
    )
    return joined_df.withColumn(output_col, col(output_col) + col("_shift")).drop(
        "_slot", "_shift"
    )


def split_into_blocks(
    df: DataFrame, lookback: int, block_size: int = BLOCK_ROWS
) -> DataFrame:
    """Split rows into overlapping blocks by ``reading_no``.

    Adds ``block`` and ``place``, the position within the block. A block's own rows have positions
    0 to ``block_size - 1``, and copies of the preceding `lookback` rows have negative positions.
    """
    first_block = f"(reading_no - 1) DIV {block_size}"
    last_block = f"(reading_no - 1 + {lookback}) DIV {block_size}"
    exploded_df = df.withColumn(
        "block", expr(f"explode(sequence({first_block}, {last_block}))")
    )
    position = expr(f"CAST(reading_no - 1 - block * {block_size} AS INT)")
    return repartition_by_keys(exploded_df, "station_id", "block").withColumn(
        "place", position
    )


def get_latest_row(
    df: DataFrame, order: Sequence[str], keys: Sequence[str] = STATION_KEY
) -> DataFrame:
    """Return the latest row by `order` for each key. Also supports streaming DataFrames."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_row = max_by(struct(*value_cols), struct(*order)).alias("_row")
    return df.groupBy(*keys).agg(latest_row).select(*keys, "_row.*")


def get_latest_n_rows(
    df: DataFrame,
    n: int,
    order: Sequence[str] = ("ts",),
    keys: Sequence[str] = STATION_KEY,
) -> DataFrame:
    """Return the latest `n` rows by `order` for each key, ranked by ``recency`` (1 is the latest).

    For limits under 1,000 rows, Spark applies the rank limit to each partition before the shuffle.
    """
    recency_window = Window.partitionBy(*keys).orderBy(*map(desc, order))
    return df.withColumn("recency", row_number().over(recency_window)).filter(
        col("recency") <= n
    )
