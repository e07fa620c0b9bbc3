"""Tests for weather job outputs and for approximations that have no exact SQL equivalent."""

import json
from datetime import date, datetime

import pytest

from freshet.jobs import weather as jobs
from freshet.operators.weather import estimate_reporting_stations
from freshet.plans import weather, weather_sql
from freshet.sources.readers import load
from freshet.sources.schemas import METRICS, PAYLOAD_KEYS
from tests.compare import assert_same, collect_sorted_rows, run_sql
from tests.odd_tables import write_tables

TODAY = date(2024, 6, 12)


def read_json_lines(directory) -> list[dict]:
    files = sorted(directory.glob("batch_id=*/part-*"))
    return [
        json.loads(line) for path in files for line in path.read_bytes().splitlines()
    ]


def build_expected_payload(observation: dict) -> dict:
    try:
        extra = json.loads(observation["extra"] or "")
    except ValueError:
        extra = {}
    extra = extra if isinstance(extra, dict) else {}
    metrics = {name: observation[column] for name, column in METRICS.items()}
    return (
        {"date": observation["date_text"], "time": observation["time_text"]}
        | {name: value for name, value in metrics.items() if value is not None}
        | {key: value for key, value in extra.items() if key not in PAYLOAD_KEYS}
    )


def test_latest_conditions_match_reference_sql(spark, small_data):
    latest_df = weather.weather_latest(spark, small_data)
    assert_same(
        latest_df.drop("document"), run_sql(weather_sql.LATEST_OBSERVATIONS, small_data)
    )


def test_history_keeps_one_row_for_point_without_numeric_metrics(spark, tmp_path):
    payload = {"decoded_payload": {"date": "2024-06-10", "time": "00:00:00"}}
    data_dir = write_tables(
        tmp_path, telemetry=[(1, "a", datetime(2024, 6, 10), payload, '{"v":"1"}')]
    )
    assert collect_sorted_rows(weather.weather_history(spark, data_dir)) == [
        ("a", 1, 1, "2024-06-10T00:00:00", "", None)
    ]


def test_reporting_station_estimates_are_within_tolerance_at_scale(spark):
    observations_df = spark.range(300_000).selectExpr(
        "string(id % 200000) AS station_id",
        "TIMESTAMP_NTZ '2024-06-01' + INTERVAL 1 DAY * (id DIV 150000) AS ts",
    )
    counts = collect_sorted_rows(
        estimate_reporting_stations(observations_df), "stations_7d", "stations_1d"
    )
    assert counts == [pytest.approx((n, 150_000), rel=0.05) for n in (150_000, 200_000)]
