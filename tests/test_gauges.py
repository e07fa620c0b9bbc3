"""Tests for the jobs that maintain the gauge history."""

import hashlib
import os
from datetime import UTC, datetime

import pytest
from freshet.operators import gauge_csv
from freshet.operators.features import build_feature_matrix
from freshet.plans import gauges
from freshet.sources.readers import load, read_csv_folder, read_gauge_history
from freshet.sources.schemas import RAW_TABLE_SCHEMAS
from freshet.sources.scratch import setting
from freshet.sources.tables import SchemaError, Table
from tests.compare import assert_same, collect_sorted_rows
from tests.odd_tables import write_tables

NOON = datetime(2024, 6, 12, 12)
HISTORY_COLUMNS = ("station_id", "ts", "level", "rain", "rain_ts", "origin")


def test_feed_parse_keeps_last_value_for_duplicate_json_keys(spark, tmp_path):
    body = (
        '[{"id":{"dataTime":1},"id":{"stationCode":"x","stationCode":7},"dataValue":1,'
    )
    body += '"dataValue":"2","DATAVALUE":3}]'
    data_dir = write_tables(tmp_path, feed_polls=[(1, "a", NOON, 200, body)])
    assert collect_sorted_rows(gauges.feed_parse(spark, data_dir)) == [
        (1, 1, "a", NOON, "7", None, None, 2.0)
    ]


def test_chunked_csv_read_matches_whole_file_read(spark, tmp_path):
    # Synthetic uploads with blank lines, malformed records and missing headers.
    records = [
        f"{n},2024-06-12 11:{n % 70:02}:00" + "\r\n" * (1 + n % 3) for n in range(300)
    ]
    uploads = {
        "long": "\ufeff" + "\n" * 20 + "level,date_level\r\n" + "".join(records),
        "headless": "".join(records),
        "header only": "date_level,level",
        "blank": "\r\n" * 30,
    }
    for station, content in uploads.items():
        path = tmp_path / station / "upload.csv"
        path.parent.mkdir()
        path.write_bytes(content.encode())
        os.utime(path, (0, NOON.replace(tzinfo=UTC).timestamp()))
    with setting(spark, "spark.sql.files.maxPartitionBytes", "1000"):
        chunks_df = read_csv_folder(spark, str(tmp_path), piece_lines=7)
    rows = [
        (n, station, NOON, text) for n, (station, text) in enumerate(uploads.items())
    ]
    whole_files_df = spark.createDataFrame(rows, RAW_TABLE_SCHEMAS["gauge_files"])

    assert (
        max(
            len(text.splitlines())
            for (text,) in collect_sorted_rows(chunks_df, "csv_text")
        )
        <= 1 + 7
    )
    for transform in (
        gauge_csv.parse_records,
        gauge_csv.rejected_files,
        gauge_csv.file_report,
    ):
        assert_same(
            transform(chunks_df).drop("file_id"),
            transform(whole_files_df).drop("file_id"),
        )
