"""Tests for empty and multi-file input tables."""

import pyarrow.parquet as pq
import pytest

from freshet.plans import features, forecasts, gauges, requests, weather
from freshet.sources.schemas import RAW_TABLE_SCHEMAS
from tests.odd_tables import write_tables


@pytest.mark.parametrize(
    "query",
    [
        weather.weather_history,
        requests.request_export_csv,
        gauges.gauge_ingest,
        features.feature_refresh,
        forecasts.forecast_publish,
        forecasts.river_update_cycle,
    ],
)
def test_jobs_run_on_empty_tables(spark, tmp_path, query):
    assert query(
        spark, write_tables(tmp_path, **dict.fromkeys(RAW_TABLE_SCHEMAS, []))
    ).isEmpty()
