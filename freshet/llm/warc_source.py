"""A Spark data source, ``warc``, that reads and writes web archives."""

import gzip
import io
import math
import uuid
import zlib
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as source
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from freshet.llm.warc_records import (
    Headers,
    encode_record,
    extract_payload,
    read_records,
)
from freshet.sources.files import resolve_arrow_path

# Maps each column name to the WARC header it exposes.
HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
    "content_type": "content-type",
}
HEADER_SCHEMA = ", ".join(f"{name} string" for name in ("file", *HEADER_COLUMNS))
HEADER_SCHEMA += ", content_length long, headers map<string, string>"

# Filters on these columns are evaluated before a record's block is read.
FILTER_COLUMNS = (*HEADER_COLUMNS, "content_length")

_FILTER_PREDICATES = {
    source.EqualTo: lambda value, operand: value == operand,
    source.GreaterThan: lambda value, operand: value > operand,
    source.GreaterThanOrEqual: lambda value, operand: value >= operand,
    source.LessThan: lambda value, operand: value < operand,
    source.LessThanOrEqual: lambda value, operand: value <= operand,
    source.In: lambda value, operand: value in operand
    or (None if None in operand else False),
    source.StringStartsWith: str.startswith,
    source.StringEndsWith: str.endswith,
    source.StringContains: lambda value, operand: operand in value,
}

_BATCH_BYTES = 4 * 2**20
_BUFFER_BYTES = 2**20

# Lower bound on the target split size when splitting files just to reach ``minPartitions``.
_MIN_RANGE_BYTES = 4 * 2**20


class FileRange(NamedTuple):
    """A byte range of a file, read by a single task."""

    path: str
    start: int
    end: int

    @property
    def size(self) -> int:
        return self.end - self.start


class WarcDataSource(source.DataSource):
    """Reads a file, or all ``.warc`` and ``.warc.gz`` files under a directory, one row per record.

    A schema without ``payload`` reads headers only. Read options are ``partitionBytes``,
    ``minPartitions`` and ``ignoreCorruptFiles``, which skips the rest of a corrupt range instead
    of failing. Small files are coalesced, and large gzip files are split at member boundaries.
    Uncompressed files are not splittable, because a record cannot be distinguished from one
    embedded in a payload. Files compressed as a single gzip member are also read by one task.

    Writes append rows of ``headers`` and ``block`` to a directory, in files of about ``fileBytes``.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return f"{HEADER_SCHEMA}, payload binary"

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "Archives are never overwritten; append, or name a new folder"
            )
        return WarcWriter(
            self.options["path"], int(self.options.get("fileBytes", 256 * 2**20))
        )


class WarcReader(source.DataSourceReader):
    """Plans partitions of file ranges and streams their records as Arrow batches."""

    def __init__(self, schema: StructType, options: Mapping[str, str]):
        self._schema = to_arrow_schema(schema)
        self._options = options
        self._tests: list[Callable[[Headers], bool | None]] = []

    def pushFilters(self, filters: list[source.Filter]) -> Iterator[source.Filter]:
        for condition in filters:
            if predicate := _compile_header_predicate(condition):
                self._tests.append(predicate)
            else:
                yield condition

    def partitions(self) -> list[source.InputPartition]:
        filesystem, path = resolve_arrow_path(self._options["path"])
        files = [filesystem.get_file_info(path)]
        if not files[0].is_file:
            entries = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
            files = [
                file
                for file in entries
                if file.base_name.endswith((".warc", ".warc.gz"))
            ]
        target_bytes = sum(file.size for file in files) / int(
            self._options.get("minPartitions", 1)
        )
        max_partition_bytes = int(self._options.get("partitionBytes", 128 * 2**20))
        max_split_bytes = min(max_partition_bytes, max(target_bytes, _MIN_RANGE_BYTES))
        splits = [
            split
            for file in files
            for split in _split_into_ranges(file, max_split_bytes)
        ]
        groups, group_bytes = [[]], 0
        for split in sorted(splits, key=lambda split: (-split.size, split)):
            if groups[-1] and group_bytes + split.size > min(
                max_partition_bytes, target_bytes
            ):
                groups.append([])
                group_bytes = 0
            groups[-1].append(split)
            group_bytes += split.size
        return [source.InputPartition(group) for group in groups]

    def read(self, partition: source.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(map(self._rows, partition.value)):
            rows.append(row)
            batch_bytes += len(row["payload"] or b"") + sum(
                map(len, row["headers"].values())
            )
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _rows(self, split: FileRange) -> Iterator[dict]:
        filesystem, _ = resolve_arrow_path(self._options["path"])
        path, *bounds = split
        with io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES) as file:
            records = read_records(
                file, self._is_wanted, "payload" in self._schema.names, *bounds
            )
            try:
                for headers, block in records:
                    row = {
                        name: headers.get(header)
                        for name, header in HEADER_COLUMNS.items()
                    }
                    row["content_length"] = _get_header_value("content_length", headers)
                    payload = None if block is None else extract_payload(headers, block)
                    yield row | {"file": path, "headers": headers, "payload": payload}
            except (EOFError, ValueError, zlib.error, gzip.BadGzipFile) as error:
                if self._options.get("ignoreCorruptFiles", "false").lower() != "true":
                    raise ValueError(f"{path} is damaged: {error}") from error

    def _is_wanted(self, headers: Headers) -> bool:
        return all(predicate(headers) for predicate in self._tests)


@dataclass
class _StagedFiles(source.WriterCommitMessage):
    paths: list[str]


class WarcWriter(source.DataSourceArrowWriter):
    """Stages files in each task and commits only those from task attempts that Spark accepts."""

    def __init__(self, location: str, file_bytes: int):
        self._location = location
        self._file_bytes = file_bytes
        self._prefix = f"part-{uuid.uuid4().hex}-"

    def write(self, batches: Iterator[pa.RecordBatch]) -> _StagedFiles:
        filesystem, directory = resolve_arrow_path(self._location)
        filesystem.create_dir(directory)
        records = (
            encode_record(dict(headers or ()), block.as_py() or b"")
            for batch in batches
            for headers, block in zip(batch["headers"].to_pylist(), batch["block"])
        )
        staged = _StagedFiles([])
        for first_record in records:
            staged.paths.append(
                f"{directory}/{self._prefix}{uuid.uuid4().hex}.warc.gz.open"
            )
            with filesystem.open_output_stream(
                staged.paths[-1], None, _BUFFER_BYTES
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self._file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return staged

    def commit(self, messages: list[_StagedFiles]) -> None:
        filesystem, directory = resolve_arrow_path(self._location)
        filesystem.create_dir(directory)
        for path in (path for staged in messages for path in staged.paths):
            filesystem.move(path, path.removesuffix(".open"))

    def abort(self, messages: list[_StagedFiles | None]) -> None:
        """Delete this write's staged files by prefix, since failed tasks report no paths."""
        filesystem, directory = resolve_arrow_path(self._location)
        for file in filesystem.get_file_info(
            fs.FileSelector(directory, allow_not_found=True)
        ):
            if file.base_name.startswith(self._prefix) and file.extension == "open":
                filesystem.delete_file(file.path)


def _split_into_ranges(file: fs.FileInfo, max_bytes: float) -> list[FileRange]:
    """Split a gzip file into equal ranges of at most `max_bytes`. Other files get one range."""
    num_splits = (
        max(1, math.ceil(file.size / max_bytes)) if file.extension == "gz" else 1
    )
    bounds = (file.size * i // num_splits for i in range(num_splits + 1))
    return [FileRange(file.path, start, end) for start, end in pairwise(bounds)]


def _compile_header_predicate(
    condition: source.Filter,
) -> Callable[[Headers], bool | None] | None:
    """Compile a filter to a header predicate with SQL three-valued logic; None if unsupported."""
    if isinstance(condition, source.Not):
        child = _compile_header_predicate(condition.child)
        return child and (
            lambda headers: None if (result := child(headers)) is None else not result
        )
    column, *nested_fields = condition.attribute
    if nested_fields or column not in FILTER_COLUMNS:
        return None
    if isinstance(condition, source.IsNull | source.IsNotNull):
        expect_null = isinstance(condition, source.IsNull)
        return (
            lambda headers: (_get_header_value(column, headers) is None) == expect_null
        )

    def compare(headers: Headers) -> bool | None:
        value = _get_header_value(column, headers)
        return (
            None
            if value is None
            else _FILTER_PREDICATES[type(condition)](value, condition.value)
        )

    return compare if type(condition) in _FILTER_PREDICATES else None


def _get_header_value(column: str, headers: Headers) -> str | int | None:
    if column == "content_length":
        return int(headers["content-length"])
    return headers.get(HEADER_COLUMNS[column])
