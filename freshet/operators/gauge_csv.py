"""Parse uploaded gauge history CSV files, resolving columns from each file's header.

Each input row holds a whole file as ``csv_text``. If a ``records_before`` column is present, a
file may instead be split across several rows, each repeating the header.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    count,
    floor,
    get,
    isnull,
    lit,
    min_by,
    nullif,
    posexplode_outer,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from freshet.functions.numbers import zero_if_null, parse_decimal
from freshet.functions.text import split_csv_fields, csv_unquote
from freshet.functions.times import parse_timestamp
from freshet.operators.tasks import prevent_filter_pushdown, repartition_by_keys

# Large files are parsed in parallel, in chunks of this many lines.
_CHUNK_LINES = 4096

_FILE_COLUMNS = ("file_id", "station_id", "uploaded_at")


class Headings(NamedTuple):
    """CSV header names. The `level` and `ts` columns are required; the other two are optional."""

    level: str = "level"
    ts: str = "date_level"
    rain: str = "rain"
    rain_ts: str = "date_rain"


DEFAULT_COLUMN_NAMES = Headings()


def parse_headers(
    files: DataFrame, headings: Headings = DEFAULT_COLUMN_NAMES
) -> DataFrame:
    """Split files into non-empty ``lines``, adding their ``header`` and ``missing_columns``."""
    text = regexp_replace("csv_text", r"^\x{FEFF}", "")
    header = transform(split_csv_fields(get("lines", 0)), csv_unquote)
    missing = array_except(
        lit([headings.level, headings.ts]), coalesce("header", array())
    )
    return (
        files.withColumn("lines", array_remove(split(text, r"\r?\n"), ""))
        .withColumn("header", header)
        .withColumn("missing_columns", missing)
    )


def validate_headers(
    files: DataFrame, headings: Headings = DEFAULT_COLUMN_NAMES
) -> DataFrame:
    """Return one row per file, listing any missing required columns in ``missing_columns``."""
    # A split with only empty lines may have no header, so use the one missing the fewest columns.
    missing = min_by("missing_columns", size("missing_columns")).alias(
        "missing_columns"
    )
    return parse_headers(files, headings).groupBy(*_FILE_COLUMNS).agg(missing)


def rejected_files(
    files: DataFrame, headings: Headings = DEFAULT_COLUMN_NAMES
) -> DataFrame:
    """Return the files that fail header validation, with their missing columns."""
    return validate_headers(files, headings).filter("size(missing_columns) > 0")


def parse_records(
    files: DataFrame, headings: Headings = DEFAULT_COLUMN_NAMES
) -> DataFrame:
    """Parse files with valid headers into one typed row per record.

    ``problem`` is null for valid records. Malformed records keep their raw text in ``line``.
    """
    column_indices = [
        (array_position("header", header_name) - 1).cast("int").alias(name)
        for name, header_name in headings._asdict().items()
    ]
    accepted_lines = when(size("missing_columns") == 0, col("lines"))
    record_offset = col("records_before") if "records_before" in files.columns else 0
    lines = (
        parse_headers(files, headings)
        .withColumn("places", struct(*column_indices))
        .select("*", posexplode_outer(accepted_lines).alias("record_no", "line"))
        .filter("record_no > 0")
        .withColumn("record_no", col("record_no") + record_offset)
        .withColumn("chunk", floor(col("record_no") / _CHUNK_LINES))
    )
    records = repartition_by_keys(lines, "file_id", "chunk").withColumn(
        "cells", split_csv_fields(col("line"))
    )

    def get_field(name: str) -> Column:
        return trim(csv_unquote(get("cells", col(f"places.{name}"))))

    parsed = records.select(
        "file_id",
        col("record_no").cast("bigint"),
        "station_id",
        parse_timestamp(get_field("ts")).alias("ts"),
        parse_decimal(get_field("level")).alias("level"),
        zero_if_null(parse_decimal(get_field("rain"))).alias("rain"),
        parse_timestamp(get_field("rain_ts")).alias("rain_ts"),
        "uploaded_at",
        "line",
    )
    parse_error = when(isnull("ts"), "unreadable_time").when(
        isnull("level"), "unreadable_level"
    )
    return prevent_filter_pushdown(parsed, "ts", "level").withColumns(
        {"problem": parse_error, "line": when(parse_error.isNotNull(), col("line"))}
    )


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Keep the first valid record from the earliest file for each station and timestamp."""
    record = struct("file_id", "record_no", "level", "rain", "rain_ts", "uploaded_at")
    return (
        records.filter("problem IS NULL")
        .groupBy("station_id", "ts")
        .agg(F.min(record).alias("record"))
        .select("station_id", "ts", "record.*")
    )


def file_report(
    files: DataFrame, headings: Headings = DEFAULT_COLUMN_NAMES
) -> DataFrame:
    """Report each file's record counts and time range, or its missing columns if rejected."""
    valid_ts = when(isnull("problem"), col("ts"))
    record_stats = (
        parse_records(files, headings)
        .groupBy("file_id")
        .agg(
            count(valid_ts).alias("readable_records"),
            count("problem").alias("unreadable_records"),
            F.min(valid_ts).alias("first_ts"),
            F.max(valid_ts).alias("last_ts"),
        )
    )
    missing = nullif(array_join("missing_columns", ","), lit("")).alias(
        "missing_columns"
    )
    validation_results = validate_headers(files, headings).select(
        "file_id", "station_id", missing
    )
    return validation_results.join(record_stats, "file_id", "left").fillna(
        {"readable_records": 0, "unreadable_records": 0}
    )
