"""Output tables with atomic writes, so a job can safely be interrupted at any point.

Each write is a plain Spark write to a new ``batch_id`` partition, and is committed once Spark has
created its ``_SUCCESS`` marker. Batch ids sort in write order and include the save mode::

    history/batch_id=00000001-append/month=2024-05-01/bucket=3/part-...parquet
    history/batch_id=00000002-append.<tag>/month=2024-06-01/bucket=3/part-...parquet
    history/batch_id=00000003-overwrite/month=2024-06-01/...      supersedes earlier June data
    statuses/batch_id=00000041-replace/part-...parquet            supersedes the whole table

Files are immutable, so a job can read the table it is appending to, and a failed write leaves the
existing rows readable. Concurrent writers to the same table are not supported.
"""

from collections import deque
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property, reduce
from itertools import chain, count
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    expr,
    isnull,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from freshet.functions.times import month_of
from freshet.operators.versions import get_latest_versions
from freshet.sources.files import resolve_hadoop_path, glob_paths

APPEND = "append"
OVERWRITE = "overwrite"
REPLACE = "replace"

# The partitioning of existing tables depends on this value.
NUM_STATION_BUCKETS = 16

# A writer retains only this many of its own snapshots, so a read must finish before its one expires.
NUM_RETAINED_SNAPSHOTS = 8

_BATCH_DIR_PREFIX = "batch_id="
_PARTITION_TYPES = {"month": "date", "bucket": "int"}
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class SchemaError(ValueError):
    """Raised when stored data does not have the expected schema or directory layout."""


class Batch(NamedTuple):
    """A single write to a table."""

    number: int
    mode: str = APPEND
    tag: str = ""

    @classmethod
    def parse(cls, dir_name: str) -> "Batch":
        name, _, tag = dir_name.removeprefix(_BATCH_DIR_PREFIX).partition(".")
        number, mode = name.split("-")
        return cls(int(number), mode, tag)

    @property
    def id(self) -> str:
        return f"{self.number:08d}-{self.mode}" + (f".{self.tag}" if self.tag else "")

    @property
    def folder(self) -> str:
        return _BATCH_DIR_PREFIX + self.id


def station_bucket() -> Column:
    """Return the hash bucket of ``station_id``, used to partition tables by station."""
    return pmod(xxhash64("station_id"), lit(NUM_STATION_BUCKETS)).cast("int")


@dataclass
class Table:
    """A table stored at `path` with the given `schema`.

    Files are partitioned by the month of the timestamp column `monthly_by`, and also by
    `station_bucket` if `by_station` is set. Each file then holds a sorted range of stations and
    timestamps. If `key` is set, reads deduplicate across batches with `get_latest_versions`.

    A write can take a tag, such as a micro-batch id, as an idempotency key. Reusing the tag of a
    committed write skips the write and returns the original rows, so replays are safe.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str] = ()
    monthly_by: str | None = None
    by_station: bool = False
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    _own_snapshots: deque[Batch] = field(default_factory=deque, init=False, repr=False)

    @cached_property
    def _types(self) -> dict[str, str]:
        fields = StructType.fromDDL(self.schema)
        return {column.name: column.dataType.simpleString() for column in fields}

    @cached_property
    def _partitions(self) -> dict[str, Column]:
        month_partition = (
            {"month": month_of(self.monthly_by)} if self.monthly_by else {}
        )
        return month_partition | (
            {"bucket": station_bucket()} if self.by_station else {}
        )

    @property
    def columns(self) -> list[str]:
        return list(self._types)

    @property
    def layout(self) -> dict[str, Column]:
        """The columns used to range-partition and sort rows on write, partition columns first."""
        sort_columns = (
            name
            for name in ("station_id", self.monthly_by, *self.key)
            if name in self._types
        )
        return self._partitions | {name: col(name) for name in sort_columns}

    def batches(self, after: int = -1, up_to: int | None = None) -> list[Batch]:
        """Return the batches from `list_current_batches` with a number greater than `after`."""
        return [
            batch
            for batch in list_current_batches(self.spark, self.path, up_to)
            if batch.number > after
        ]

    def exists(self) -> bool:
        """Return whether the table has any committed batch."""
        return bool(self.batches())

    def tagged(self, tag: str) -> Batch | None:
        """Return the committed batch with this tag, if any."""
        return (
            next(iter(_list_committed_batches(self.spark, self.path, f"*.{tag}")), None)
            if tag
            else None
        )

    def verify(self) -> None:
        """Raise `SchemaError` unless the path is unused or holds a table with a matching schema."""
        file_system, hadoop_path = resolve_hadoop_path(self.spark, self.path)
        entries = glob_paths(self.spark, self.path, "*")
        unexpected_entries = [
            name
            for name in entries
            if not name.startswith((_BATCH_DIR_PREFIX, "_", "."))
        ]
        if unexpected_entries or file_system.isFile(hadoop_path):
            raise SchemaError(f"{self.path} holds data that is not an output table")
        for batch_dir in (
            f"{self.path}/{batch.folder}" for batch in reversed(self.batches())
        ):
            if glob_paths(self.spark, batch_dir, "[^_.]*"):
                actual_types = dict(
                    self.spark.read.parquet(batch_dir).drop(*self._partitions).dtypes
                )
                if actual_types != self._types:
                    raise SchemaError(
                        f"{self.path} has the columns {actual_types}, not {self._types}"
                    )
                break

    def read(
        self,
        batches: Sequence[Batch] | None = None,
        months_of: DataFrame | None = None,
        stations_of: DataFrame | None = None,
        periods: Sequence[tuple[date, date]] | None = None,
    ) -> DataFrame:
        """Read the given batches, or the current ones by default.

        Month partitions are pruned to those present in `months_of` or overlapping the date ranges
        in `periods`. Bucket partitions are pruned to those of the stations in `stations_of`.
        """
        batches = self.batches() if batches is None else batches
        df = self.scan(batches)
        for name, filter_df in (("month", months_of), ("bucket", stations_of)):
            if batches and filter_df is not None and name in self._partitions:
                # Safe to collect to the driver: bounded by the number of months or buckets.
                partitions_df = filter_df.select(self._partitions[name]).distinct()
                partition_values = [value for (value,) in partitions_df.collect()]
                df = df.filter(
                    col(name).isin(partition_values)
                    | (isnull(name) & (None in partition_values))
                )
        if batches and periods is not None:
            month_ranges = (
                (str(start.replace(day=1)), str(end)) for start, end in periods
            )
            predicates = (col("month").between(*bounds) for bounds in month_ranges)
            df = df.filter(reduce(or_, predicates, lit(False)))
        if self.key and len(batches) > 1:
            df = get_latest_versions(df, self.key, col("batch_id") > batches[0].id)
        return df.select(*self.columns)

    def scan(self, batches: Sequence[Batch]) -> DataFrame:
        """Read batches without deduplicating, including ``batch_id`` and the partition columns."""
        if not batches:
            empty_df = self._conform(self.spark.range(1).filter("false").select())
            return empty_df.withColumn("batch_id", lit(""))
        partition_fields = (
            f"{name} {_PARTITION_TYPES[name]}" for name in self._partitions
        )
        schema = ", ".join([self.schema, "batch_id string", *partition_fields])
        reader = (
            self.spark.read.format(self.file_format)
            .schema(schema)
            .options(**self.options)
        )
        return load_batches(self.spark, reader, self.path, batches)

    def append(self, df: DataFrame, tag: str = "") -> DataFrame:
        """Append `df` and return the written rows, read back from storage."""
        return self.read([self.write(df, tag)])

    def append_missing(
        self,
        df: DataFrame,
        join_keys: Sequence[str],
        tag: str = "",
        arranged: bool = False,
    ) -> DataFrame:
        """Append and return the rows whose `join_keys` are not yet in the target partitions.

        See `save` for `arranged`. It is ignored if the table already exists, because the anti-join
        does not preserve the range partitioning.
        """
        if batches := self.batches():
            existing_df = self.read(batches, months_of=df, stations_of=df)
            df = df.join(existing_df, list(join_keys), "left_anti")
        return self.read([self.write(df, tag, arranged=arranged and not batches)])

    def log(self, df: DataFrame, tag: str) -> None:
        """Append `df` without listing earlier batches, for tables where batch order is irrelevant."""
        for batch in (Batch(0, APPEND, f"{tag}-{attempt}") for attempt in count()):
            if _list_committed_batches(self.spark, self.path, batch.id):
                return
            if not glob_paths(self.spark, self.path, batch.folder):
                return self.save(df, batch)

    def overwrite_months(self, df: DataFrame) -> DataFrame:
        """Overwrite the month partitions present in `df`, and read back the written rows."""
        return self.read([self.write(df, mode=OVERWRITE)])

    def replace(self, df: DataFrame, tag: str = "") -> DataFrame:
        """Replace the whole table with `df` as a new *snapshot*, and read back the written rows."""
        return self.read([self.write(df, tag, REPLACE)])

    def merge(self, df: DataFrame, tag: str = "") -> DataFrame:
        """Upsert `df` by writing a new snapshot. Best for small, frequently read tables."""
        unmatched_df = self.read().join(df, list(self.key), "left_anti")
        return self.replace(unmatched_df.unionByName(df.select(*self.columns)), tag)

    def start_with(self, df: DataFrame) -> None:
        """Create the table from `df` if it does not exist."""
        if not self.exists():
            self.write(df)

    def write(
        self, df: DataFrame, tag: str = "", mode: str = APPEND, **options: bool
    ) -> Batch:
        """Write the next batch unless `tag` is already committed. `options` are passed to `save`."""
        if committed_batch := self.tagged(tag):
            return committed_batch
        batch_numbers = (
            started.number for started in _list_started_batches(self.spark, self.path)
        )
        self.save(
            df, batch := Batch(max(batch_numbers, default=0) + 1, mode, tag), **options
        )
        if mode == REPLACE:
            self._own_snapshots.append(batch)
        if len(self._own_snapshots) > NUM_RETAINED_SNAPSHOTS:
            expired_dir = f"{self.path}/{self._own_snapshots.popleft().folder}"
            file_system, hadoop_path = resolve_hadoop_path(self.spark, expired_dir)
            file_system.delete(hadoop_path, True)
        return batch

    def save(self, df: DataFrame, batch: Batch, arranged: bool = False) -> None:
        """Write `df` to a new batch directory, filling missing columns with nulls.

        Set `arranged` to skip the shuffle when `df` is already range-partitioned by `layout`.
        """
        df = self._conform(df).withColumns(self._partitions)
        if self._partitions:
            partitioned_df = df if arranged else df.repartitionByRange(*self.layout)
            df = partitioned_df.sortWithinPartitions(*self.layout)
        writer = df.write.format(self.file_format).options(
            **self.options, **_SUCCESS_MARKER_OPTIONS
        )
        writer.partitionBy(*self._partitions).save(f"{self.path}/{batch.folder}")

    def _conform(self, df: DataFrame) -> DataFrame:
        input_columns = set(df.columns)
        return df.selectExpr(
            *(
                name if name in input_columns else f"CAST(NULL AS {dtype}) AS {name}"
                for name, dtype in self._types.items()
            )
        )


def document_table(spark: SparkSession, path: str) -> Table:
    """Return a table of JSON documents, one per line."""
    return Table(spark, path, "document string", file_format="text")


def list_current_batches(
    spark: SparkSession, path: str, up_to: int | None = None
) -> list[Batch]:
    """List the committed batches from the latest snapshot onward, as of batch number `up_to`."""
    batches = [
        batch
        for batch in _list_committed_batches(spark, path)
        if up_to is None or batch.number <= up_to
    ]
    snapshot_indices = (
        index for index, batch in enumerate(batches) if batch.mode == REPLACE
    )
    return batches[max(snapshot_indices, default=0) :]


def load_batches(
    spark: SparkSession, reader: DataFrameReader, path: str, batches: Sequence[Batch]
) -> DataFrame:
    """Load `batches`, pruning month partitions overwritten by a later batch in the list."""
    df = reader.option("basePath", path).load(
        [f"{path}/{batch.folder}" for batch in batches]
    )
    if not (overwrites := _get_latest_overwrites(spark, path, batches)):
        return df
    min_batch_ids = create_map(*map(lit, chain.from_iterable(overwrites.items())))
    return df.filter(
        col("batch_id") >= coalesce(min_batch_ids[expr("string(month)")], lit(""))
    )


def list_unused_dirs(spark: SparkSession, path: str) -> list[str]:
    """List superseded and orphaned batch directories, for a retention job to delete once expired."""
    current_batches = list_current_batches(spark, path)
    overwrites = _get_latest_overwrites(spark, path, current_batches)

    def is_overwritten(batch: Batch) -> bool:
        months = _list_month_partitions(spark, path, batch) if overwrites else []
        return bool(months) and all(
            batch.id < overwrites.get(month, "") for month in months
        )

    older = (
        batch
        for batch in _list_started_batches(spark, path)
        if current_batches and batch < current_batches[-1]
    )
    unused = (
        batch
        for batch in older
        if batch not in current_batches or is_overwritten(batch)
    )
    # Skip log batches (number 0): they are unordered, so an uncommitted one may be in progress.
    return [f"{path}/{batch.folder}" for batch in unused if batch.number]


def _list_started_batches(spark: SparkSession, path: str) -> list[Batch]:
    return sorted(map(Batch.parse, glob_paths(spark, path, f"{_BATCH_DIR_PREFIX}*")))


def _list_committed_batches(
    spark: SparkSession, path: str, pattern: str = "*"
) -> list[Batch]:
    markers = glob_paths(spark, path, f"{_BATCH_DIR_PREFIX}{pattern}/_SUCCESS")
    return sorted(Batch.parse(marker.split("/")[0]) for marker in markers)


def _list_month_partitions(spark: SparkSession, path: str, batch: Batch) -> list[str]:
    partition_dirs = glob_paths(spark, f"{path}/{batch.folder}", "month=*")
    return [dir_name.removeprefix("month=") for dir_name in partition_dirs]


def _get_latest_overwrites(
    spark: SparkSession, path: str, batches: Sequence[Batch]
) -> dict[str, str]:
    """Map each overwritten month to the id of the latest batch that overwrote it."""
    overwrite_batches = (batch for batch in batches if batch.mode == OVERWRITE)
    return {
        month: batch.id
        for batch in overwrite_batches
        for month in _list_month_partitions(spark, path, batch)
    }
