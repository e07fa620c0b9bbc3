"""Column expressions shared by the corpus operators. All use built-in Spark SQL functions."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    element_at,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    transform,
    when,
    zip_with,
)


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def by_name(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns, replacing columns with the same names.

    The struct passes through a single-row generator, so it is evaluated once no matter how many
    of its fields are selected or filtered on downstream.
    """
    field_names = {name.lower() for name in df.select(struct).schema[0].dataType.names}
    other_columns = [
        by_name(name) for name in df.columns if name.lower() not in field_names
    ]
    return df.select(*other_columns, inline(array(struct)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for `body`. Inside lambdas, Spark would re-evaluate every reference."""
    return transform(array(value), lambda bound: body(bound))[0]


def nested_literal(value, sql_type: str) -> Column:
    """Convert a nested Python value to a single literal. Dicts become structs or maps."""
    return from_json(lit(json.dumps(value)), sql_type)


def array_sum(numbers: Column, sql_type: str = "bigint") -> Column:
    """Return the sum of an array, or 0 if it is empty."""
    return aggregate(numbers, lit(0).cast(sql_type), lambda acc, x: acc + x)


def prefix_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an integer array.

    Appending to an array copies it, so the sums of n elements are computed in blocks of about
    sqrt(n).
    """

    def scan(values: Column, initial: Column) -> Column:
        return aggregate(
            values,
            array(initial).cast("array<bigint>"),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )

    def split_into_blocks(values: Column) -> Column:
        block_size = sqrt(size(values)).cast("int") + 1
        starts = sequence(lit(1), greatest(size(values), lit(1)), block_size)
        return transform(starts, lambda start: F.slice(values, start, block_size))

    def scan_blocks(blocks: Column) -> Column:
        return let(
            scan(transform(blocks, lambda block: array_sum(block)), lit(0)),
            lambda offsets: transform(
                blocks,
                lambda block, i: F.slice(scan(block, offsets[i]), 2, size(block)),
            ),
        )

    return flatten(let(let(numbers, split_into_blocks), scan_blocks))


def merge_spans(starts: Column, ends: Column) -> Column:
    """Merge half-open spans into sorted, disjoint spans with ``start`` and ``end`` fields.

    With starts and ends sorted independently, a gap occurs where a start exceeds the previous end.
    """

    def merge(bounds: Column) -> Column:
        low, high = bounds["low"], bounds["high"]
        new_starts = F.filter(
            low, lambda pos, i: coalesce(pos > get(high, i - 1), lit(True))
        )
        new_ends = F.filter(
            high, lambda pos, i: coalesce(pos < get(low, i + 1), lit(True))
        )
        return zip_with(
            new_starts,
            new_ends,
            lambda a, b: F.struct(a.alias("start"), b.alias("end")),
        )

    return let(
        F.struct(sort_array(starts).alias("low"), sort_array(ends).alias("high")), merge
    )


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Merge `spans`, given as code point offsets, and replace each in `text` with `replacement`."""

    def get_uncovered_segments(characters: Column, merged_spans: Column) -> Column:
        starts = array_prepend(merged_spans["end"].cast("array<int>"), 0)
        ends = array_append(merged_spans["start"].cast("array<int>"), size(characters))
        return zip_with(
            starts, ends, lambda a, b: array_join(F.slice(characters, a + 1, b - a), "")
        )

    segments = let(
        merge_spans(spans["start"], spans["end"]),
        lambda merged: let(
            split(text, ""), lambda chars: get_uncovered_segments(chars, merged)
        ),
    )
    return when(size(spans) > 0, array_join(segments, replacement)).otherwise(text)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return `name` with underscores appended as needed to avoid colliding with `df`'s columns."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
