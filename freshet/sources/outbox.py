"""I/O for delivered extracts: one CSV file each, written in parts and read back in parallel.

A file's ``offsets`` are the byte positions at which its parts begin. The header precedes the first
offset. Records may contain line breaks, so a file can only be split safely at these offsets.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, posexplode
from pyspark.sql.pandas.types import from_arrow_schema

from freshet.operators.tasks import repartition_by_keys
from freshet.sources.files import resolve_arrow_path

_WRITE_RESULT_SCHEMA = pa.schema({"path": pa.string(), "offsets": pa.list_(pa.int64())})


def write_files(parts_df: DataFrame, location: str) -> DataFrame:
    """Write one file per ``path``, containing its ``header`` and each part's ``text`` in order.

    Returns each ``path`` with its ``offsets``. Writes are lazy and run when the result is computed.
    Tasks only stream preformatted text and rename each file once complete, so retries are safe.
    """
    partitioned_df = repartition_by_keys(
        parts_df.select("path", "part", "header", "text"), "path"
    )
    partitioned_df = partitioned_df.sortWithinPartitions("path", "part")
    return partitioned_df.mapInArrow(
        partial(_write_partition, location), from_arrow_schema(_WRITE_RESULT_SCHEMA)
    )


def read_files(manifest_df: DataFrame, location: str) -> DataFrame:
    """Read the listed files into one row per ``part``, with its ``text`` and the file's ``header``.

    Only paths in `manifest_df` are opened. All input columns except ``offsets`` are preserved.
    """
    byte_ranges = expr(
        "transform(offsets, (at, n) -> array(offsets[0], at, get(offsets, n + 1)))"
    )
    ranges_df = manifest_df.select(
        "*", posexplode(byte_ranges).alias("part", "places")
    ).drop("offsets")
    schema = (
        ranges_df.drop("places").schema.add("header", "binary").add("text", "binary")
    )
    parts_df = repartition_by_keys(ranges_df, "path", "part").mapInArrow(
        partial(_read_partition, location), schema
    )
    return parts_df.withColumns(
        {name: col(name).cast("string") for name in ("header", "text")}
    )


def _write_partition(
    location: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    store, root = resolve_arrow_path(location)
    rows = (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    for (path, header), parts in groupby(rows, itemgetter("path", "header")):
        offsets = []
        with _atomic_write(store, f"{root}/{path}") as file:
            file.write(f"{header}\n".encode())
            for part in parts:
                offsets.append(file.tell())
                file.write(part["text"].encode())
        yield pa.record_batch([[path], [offsets]], _WRITE_RESULT_SCHEMA)


@contextmanager
def _atomic_write(store: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Yield a temporary file that is renamed to `path` on success or deleted on failure."""
    store.create_dir(parent_dir := path.rpartition("/")[0])
    temp_path = f"{parent_dir}/_draft-{uuid.uuid4().hex}"
    try:
        with store.open_output_stream(temp_path) as file:
            yield file
        store.move(temp_path, path)
    except BaseException:
        with suppress(OSError):
            store.delete_file(temp_path)
        raise


def _read_partition(
    location: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    store, root = resolve_arrow_path(location)
    for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        header_end, start, end = row["places"][0].as_py()
        with store.open_input_file(f"{root}/{row['path'][0].as_py()}") as file:
            header, size = file.read(header_end).removesuffix(b"\n"), file.size()
            start = min(start, size)
            text = file.read_at(min(end or size, size) - start, start)
        output_batch = row.drop_columns("places").append_column(
            "header", pa.array([header])
        )
        yield output_batch.append_column("text", pa.array([text]))
