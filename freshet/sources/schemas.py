"""Schemas of the raw tables. All timestamps are UTC, stored as ``timestamp_ntz``."""

# Maps each of the eight declared metrics from its payload key to its column name, in payload order.
METRICS = {
    "temperature": "temperature",
    "humidity": "humidity",
    "airPressure": "air_pressure",
    "rainfall1h": "rainfall_1h",
    "rainfall24h": "rainfall_24h",
    "windDirection": "wind_direction",
    "WindSpeedAvg": "wind_speed_avg",
    "windSpeedMax": "wind_speed_max",
}
METRIC_COLUMNS = tuple(METRICS.values())
METRIC_FIELDS = ", ".join(f"{column} double" for column in METRIC_COLUMNS)
PAYLOAD_KEYS = ("date", "time", *METRICS)

_PAYLOAD_FIELDS = ", ".join(
    ["date string", "time string", *(f"{name} double" for name in METRICS)]
)

TELEMETRY = f"""
    seq bigint, device_id string, received_at timestamp_ntz,
    data struct<decoded_payload struct<{_PAYLOAD_FIELDS}>>, extra string"""

STATIONS = """
    station_id string, name string, location string, coordinates array<double>, status string,
    description string"""

REQUEST_FORMS = """
    form_id bigint, submitted_at timestamp_ntz, email string, organization string, purpose string,
    start_date string, end_date string, station_id string, data_format string,
    data_parameters array<string>"""

DATA_REQUESTS = """
    request_id string, email string, organization string, start_date date, end_date date,
    station_id string, data_parameters array<string>, purpose string,
    request_timestamp timestamp_ntz, status string"""

APPROVAL_CALLS = "call_id bigint, request_id string, called_at timestamp_ntz"

GAUGE_READINGS = """
    seq bigint, station_id string, ts timestamp_ntz, level double, rain double,
    rain_ts timestamp_ntz"""

FEED_POLLS = """
    poll_id bigint, station_id string, polled_at timestamp_ntz, http_status int, body string"""

# A poll's response body. Times and values may be numbers or strings, so both are read as strings.
FEED_BODY = """array<struct<
    id struct<stationCode string, datatypeCode string, dataTime string>, dataValue string>>"""

GAUGE_FILES = (
    "file_id bigint, station_id string, uploaded_at timestamp_ntz, csv_text string"
)

GAUGE_MODELS_SCHEMA = """
    model_id bigint, station_id string, trained_at timestamp_ntz, data_count bigint,
    sequence_length int, feature_count int, feature_cols array<string>, x_mean array<double>,
    x_scale array<double>, y_mean double, y_scale double, network_id bigint"""

NETWORKS_SCHEMA = "network_id bigint, architecture string, weights array<double>"

STORED_FORECASTS_SCHEMA = """
    seq bigint, station_id string, generated_at timestamp_ntz, hour_ahead int,
    forecast_value double, based_on_latest timestamp_ntz, latest_actual double"""

FORECAST_FILE_SCHEMA = """
    station_id string, hour_ahead int, forecast_value double, forecast_datetime timestamp_ntz,
    alert_level string, model_type string, confidence string, generated_at timestamp_ntz,
    based_on_latest timestamp_ntz, latest_actual double, current_alert string,
    forecast_base_time string"""

FORECAST_RUNS_SCHEMA = (
    "station_id string, last_forecast_time timestamp_ntz, forecast_interval_hours int"
)

RAW_TABLE_SCHEMAS = {
    "telemetry": TELEMETRY,
    "stations": STATIONS,
    "request_forms": REQUEST_FORMS,
    "data_requests": DATA_REQUESTS,
    "approval_calls": APPROVAL_CALLS,
    "gauge_readings": GAUGE_READINGS,
    "feed_polls": FEED_POLLS,
    "gauge_files": GAUGE_FILES,
    "gauge_models": GAUGE_MODELS_SCHEMA,
    "networks": NETWORKS_SCHEMA,
    "stored_forecasts": STORED_FORECASTS_SCHEMA,
    "forecast_runs": FORECAST_RUNS_SCHEMA,
}
