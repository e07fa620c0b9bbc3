"""Batch and streaming readers for the raw inputs."""

import re

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    collect_list,
    concat_ws,
    convert_timezone,
    element_at,
    expr,
    first,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    replace,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    unix_seconds,
    url_decode,
    when,
    xxhash64,
)

from freshet.operators.tasks import repartition_small_scan
from freshet.sources.files import glob_paths
from freshet.sources.schemas import (
    FEED_POLLS,
    FORECAST_FILE_SCHEMA,
    RAW_TABLE_SCHEMAS,
    STORED_FORECASTS_SCHEMA,
)
from freshet.sources.scratch import checkpoint_dataframe
from freshet.sources.tables import SchemaError, list_current_batches, load_batches

REQUIRED_GAUGE_COLUMNS = {
    "station_id": "string",
    "ts": "timestamp_ntz",
    "level": "double",
}
OPTIONAL_GAUGE_COLUMNS = {"rain": "double", "rain_ts": "timestamp_ntz"}

# Maximum number of lines of an uploaded file to pack into one row.
CHUNK_LINES = 4096

# These options round-trip microseconds and station ids containing spaces, quotes or line breaks.
LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the raw table `name` under `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the raw table `name` from `data_dir`."""
    return read_input(spark, table_path(data_dir, name), RAW_TABLE_SCHEMAS[name])


def list_tables(spark: SparkSession, data_dir: str) -> set[str]:
    """Return the names of the raw tables in `data_dir`."""
    return {
        name.removesuffix(".parquet")
        for name in glob_paths(spark, data_dir, "*.parquet")
    }


def read_input(
    spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a Parquet or JSON Lines file or directory with an explicit schema."""
    df = spark.read.format(file_format).schema(schema).load(path)
    # Repartition feed polls: their bodies compress well and take far longer to parse than to read.
    return repartition_small_scan(df) if schema == FEED_POLLS else df


def stream_input(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive at `path`, oldest first, with an explicit schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source requires a directory or a glob, so turn a single file path into a glob.
    return reader.parquet(re.sub(r"\.parquet$", ".{parquet}", path))


def read_gauge_history(spark: SparkSession, path: str) -> DataFrame:
    """Read gauge readings from plain Parquet or a history table, and validate the columns.

    ``station_id``, ``ts`` and ``level`` are required. The rain columns are optional, as is ``seq``
    (the arrival order), which is not needed if the history has one row per timestamp.
    """
    history_df = _load_current(spark.read.format("parquet"), spark, path)
    input_columns = set(history_df.columns)
    if missing_columns := [
        name for name in REQUIRED_GAUGE_COLUMNS if name not in input_columns
    ]:
        raise SchemaError(
            f"{path} lacks the required columns {', '.join(missing_columns)}"
        )
    typed_columns = [
        (col(name) if name in input_columns else lit(None)).try_cast(dtype).alias(name)
        for name, dtype in (REQUIRED_GAUGE_COLUMNS | OPTIONAL_GAUGE_COLUMNS).items()
    ]
    arrival_seq = col("seq") if "seq" in input_columns else lit(0)
    return history_df.select(arrival_seq.cast("bigint").alias("seq"), *typed_columns)


def read_predictions(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read raw predictions, a forecast table or a forecast CSV as stored forecasts.

    For a forecast table, ``seq`` (the arrival order) falls back to the batch number. For a CSV it
    is constant, because each hour appears only once.
    """
    if file_format == "csv":
        reader = spark.read.format("csv").options(
            **LOSSLESS_CSV_OPTIONS, enforceSchema=False
        )
        df = _load_current(reader.schema(FORECAST_FILE_SCHEMA), spark, path)
        return df.fillna({"station_id": ""}).withColumn("seq", lit(0))
    reader = spark.read.format(file_format).schema(
        f"{STORED_FORECASTS_SCHEMA}, batch_id string"
    )
    arrival_seq = coalesce("seq", substring_index("batch_id", "-", 1).cast("bigint"))
    return (
        _load_current(reader, spark, path)
        .withColumn("seq", arrival_seq)
        .drop("batch_id")
    )


def read_csv_folder(
    spark: SparkSession, input_dir: str, piece_lines: int = CHUNK_LINES
) -> DataFrame:
    """Read ``<input_dir>/<station id>/*.csv`` into the schema of the uploaded files table.

    Large files are split into chunks so that no task holds one entirely in memory. Each chunk is
    a row with the header, at most `piece_lines` records, and its record offset within the file
    (``records_before``).

    ``file_id`` combines the modification time in seconds with a hash of the path, so ids sort in
    upload order and are stable across runs.
    """
    chunks_df = checkpoint_dataframe(
        _read_line_chunks(spark, f"{input_dir}/*/*.csv", piece_lines)
    )
    chunk_key = ["file_id", "split_start", "piece"]
    file_window = Window.partitionBy("file_id").orderBy("split_start", "piece")
    metadata_df = chunks_df.select(
        *chunk_key, size("lines").alias("size"), get("lines", 0).alias("top")
    )
    metadata_df = metadata_df.select(
        *chunk_key,
        (F.sum("size").over(file_window) - col("size")).alias("lines_before"),
        first("top", ignorenulls=True).over(file_window).alias("header"),
    )
    header = when(col("lines_before") > 0, col("header"))
    return chunks_df.join(metadata_df, chunk_key).select(
        "file_id",
        "station_id",
        "uploaded_at",
        concat_ws("\r\n", header, "lines").alias("csv_text"),
        greatest(col("lines_before") - 1, lit(0)).alias("records_before"),
    )


def _read_line_chunks(spark: SparkSession, pattern: str, piece_lines: int) -> DataFrame:
    """Read files as chunks of non-empty ``lines``; ``split_start`` and ``piece`` give the order."""
    path = col("_metadata.file_path")
    modified_at = col("_metadata.file_modification_time")
    file_id = shiftleft(unix_seconds(modified_at), 30) + pmod(
        xxhash64(path), lit(2**30)
    )
    parent_dir = replace(element_at(split(path, "/"), -2), lit("+"), lit("%2B"))
    # A task reads its splits in a fixed order, so line numbering is deterministic across retries.
    lines_df = spark.read.text(pattern, lineSep="\n").select(
        file_id.alias("file_id"),
        url_decode(parent_dir).alias("station_id"),
        convert_timezone(None, lit("UTC"), modified_at).alias("uploaded_at"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("number"),
        regexp_replace("value", r"\r\z", "").alias("line"),
    )
    chunk_id = expr(f"number div {piece_lines}").alias("piece")
    sorted_lines = sort_array(collect_list(struct("number", "line")))["line"]
    grouped_lines = lines_df.groupBy(
        "file_id", "station_id", "uploaded_at", "split_start", chunk_id
    )
    return grouped_lines.agg(array_remove(sorted_lines, "").alias("lines"))


def _load_current(reader: DataFrameReader, spark: SparkSession, path: str) -> DataFrame:
    """Load an output table's current batches, or read `path` directly if there are none."""
    batches = list_current_batches(spark, path)
    return load_batches(spark, reader, path, batches) if batches else reader.load(path)
