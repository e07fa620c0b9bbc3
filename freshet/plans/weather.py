"""Queries over weather station data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from freshet.jobs import weather as jobs
from freshet.jobs.weather_service import WeatherService
from freshet.operators import telemetry, trends, weather
from freshet.plans import DEFAULT_AS_OF
from freshet.sources.readers import load, table_path
from freshet.sources.schemas import METRIC_COLUMNS
from freshet.sources.scratch import new_scratch_path


def telemetry_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the telemetry export into a flattened table and return it."""
    output_path = new_scratch_path(spark, "telemetry")
    return jobs.load_telemetry(
        spark, table_path(data_dir, "telemetry"), output_path
    ).drop("extra")


def telemetry_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined records with their raw date and time strings and rejection reason."""
    unparseable_df = telemetry.get_unparseable_items(load(spark, data_dir, "telemetry"))
    return unparseable_df.selectExpr(
        "seq",
        "device_id",
        "received_at",
        f"{telemetry.PAYLOAD}.date AS date_text",
        f"{telemetry.PAYLOAD}.time AS time_text",
        "reason",
    )


def telemetry_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, unparseable, resent, late and incomplete deliveries per station."""
    return telemetry.build_quality_report(load(spark, data_dir, "telemetry"))


def weather_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each station's current conditions."""
    output_path = new_scratch_path(spark, "conditions")
    return jobs.publish_conditions(
        spark, table_path(data_dir, "telemetry"), output_path
    )


def weather_history(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = 3,
    station: str | None = None,
) -> DataFrame:
    """Publish the last `days` days of observations and return one row per point and numeric key."""
    input_path = table_path(data_dir, "telemetry")
    output_path = new_scratch_path(spark, "weather-history")
    points_df = jobs.publish_history(
        spark, input_path, output_path, as_of.date(), days, station
    )
    return weather.explode_point_metrics(points_df)


def weather_service_cycle(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, days: int = 3
) -> DataFrame:
    """Run one cycle: load telemetry, ingest forms, deliver extracts and build station responses."""
    service = WeatherService(spark, new_scratch_path(spark, "weather-service"))
    return service.cycle(data_dir, as_of.date(), days)


def station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station catalogue with each station's latest temperature and link state."""
    latest_df = _load_latest_observations(spark, data_dir, "temperature")
    return weather.get_station_status(load(spark, data_dir, "stations"), latest_df)


def weather_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each active station's current conditions as display strings."""
    active_stations_df = weather.get_active_stations(load(spark, data_dir, "stations"))
    latest_df = _load_latest_observations(spark, data_dir, *METRIC_COLUMNS)
    return weather.format_condition_cards(
        latest_df.join(active_stations_df, "station_id", "left_semi")
    )


def metric_series(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, days: int = 30
) -> DataFrame:
    """Build the chart time series for each active station."""
    recent_df = telemetry.filter_last_days(
        load(spark, data_dir, "telemetry"), as_of.date(), days
    )
    stations_df = load(spark, data_dir, "stations")
    return weather.build_metric_series(
        weather.filter_by_active_stations(
            telemetry.observations(recent_df), stations_df
        )
    )


def history_point_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count data points per catalogued station and history range."""
    as_of_date = as_of.date()
    max_days = max(weather.HISTORY_RANGES)
    recent_df = telemetry.filter_last_days(
        load(spark, data_dir, "telemetry"), as_of_date, max_days
    )
    stations_df = load(spark, data_dir, "stations")
    return weather.count_points_per_range(
        stations_df, telemetry.observations(recent_df), as_of_date
    )


def payload_metric_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every numeric payload key across each station's full history."""
    telemetry_df = load(spark, data_dir, "telemetry")
    layout = weather.census_layout()
    return weather.metric_census(
        telemetry.observations(telemetry_df, with_extra=True, layout=layout)
    )


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate wind observations by station and compass point."""
    return weather.compute_wind_rose(_load_deduplicated_observations(spark, data_dir))


def weather_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the full archive to one row per station and day."""
    return weather.summarize_daily(_load_deduplicated_observations(spark, data_dir))


def climate_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median daily mean and robust long-term trend per station and metric."""
    return trends.compute_climate_trends(
        _load_deduplicated_observations(spark, data_dir)
    )


def weather_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly percentiles of each metric across all stations."""
    return weather.estimate_monthly_percentiles(_load_observations(spark, data_dir))


def reporting_stations_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reporting stations per day and trailing week."""
    return weather.estimate_reporting_stations(_load_observations(spark, data_dir))


def _load_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.observations(load(spark, data_dir, "telemetry"))


def _load_deduplicated_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.deduplicate_observations(
        telemetry.get_timestamped_deliveries(load(spark, data_dir, "telemetry"))
    )


def _load_latest_observations(
    spark: SparkSession, data_dir: str, *metrics: str
) -> DataFrame:
    deliveries_df = telemetry.get_timestamped_deliveries(
        load(spark, data_dir, "telemetry")
    )
    return weather.get_latest_observations(
        deliveries_df.select("station_id", "ts", "seq", *metrics)
    )
