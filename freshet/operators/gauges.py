"""Clean and summarize river gauge time series.

A *valid reading* has a station, a timestamp and a finite level. Among valid readings with the same
station and timestamp, the last write wins, so a later blank row never overwrites a reading.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lag,
    lit,
    max_by,
    min_by,
    percentile_approx,
    when,
)

from freshet.functions.alerts import FORECAST_THRESHOLDS, alert_level
from freshet.functions.numbers import finite_or_null, is_finite, zero_if_null
from freshet.functions.times import epoch_hour, hours_between
from freshet.operators.series import add_row_numbers

READING_KEY = ["station_id", "ts"]

# Approximate quantiles have a relative rank error of at most 1/1000.
QUANTILE_ACCURACY = 1000


def is_valid_reading() -> Column:
    """Return true for rows with a station, a timestamp and a finite level."""
    return isnotnull("station_id") & isnotnull("ts") & is_finite("level")


def deduplicate_readings(raw_readings: DataFrame) -> DataFrame:
    """Keep the last written valid reading per station and timestamp. Missing rain stays null."""
    return (
        raw_readings.filter(is_valid_reading())
        .groupBy(*READING_KEY)
        .agg(
            F.max("seq").alias("seq"),
            max_by("level", "seq").alias("level"),
            max_by(finite_or_null("rain"), "seq").alias("rain"),
            max_by("rain_ts", "seq").alias("rain_ts"),
        )
    )


def fill_missing_rain(readings: DataFrame) -> DataFrame:
    """Replace missing rain values with zero."""
    return readings.withColumn("rain", zero_if_null("rain"))


def clean_readings(raw_readings: DataFrame) -> DataFrame:
    """Deduplicate readings and fill missing rain for use in features and models."""
    return fill_missing_rain(deduplicate_readings(raw_readings))


def add_reading_numbers(readings: DataFrame, **extra_totals: Column) -> DataFrame:
    """Add ``reading_no`` in time order, and the station's ``readings`` count and ``mean_level``."""
    totals = {"readings": lit(1), "mean_level": col("level"), **extra_totals}
    with_totals = add_row_numbers(readings, "reading_no", totals=totals)
    return with_totals.withColumn("mean_level", col("mean_level") / col("readings"))


def count_readings(raw_readings: DataFrame) -> DataFrame:
    """Count distinct valid readings per station, returning 0 if it has only invalid rows."""
    reading_count = count_distinct(when(is_valid_reading(), col("ts")))
    return raw_readings.groupBy("station_id").agg(reading_count.alias("readings"))


def summarize_dataset(raw_readings: DataFrame) -> DataFrame:
    """Return each station's row counts and last written level and rain, regardless of event time."""

    def last_written(column: str, measurement_col: str) -> Column:
        return max_by(column, when(is_finite(measurement_col), col("seq")))

    level_ts = last_written("ts", "level")
    rain = last_written("rain", "rain")
    rain_ts = when(rain.isNull(), level_ts).otherwise(last_written("rain_ts", "rain"))
    return raw_readings.groupBy("station_id").agg(
        count("*").alias("total_rows"),
        count_if(is_finite("level")).alias("level_rows"),
        last_written("level", "level").alias("last_level"),
        level_ts.alias("last_level_ts"),
        zero_if_null(rain).alias("last_rain"),
        rain_ts.alias("last_rain_ts"),
    )


def profile_series(readings: DataFrame) -> DataFrame:
    """Return each station's reading count, time range, level range, and latest level and alert."""
    profile = readings.groupBy("station_id").agg(
        count("*").alias("readings"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("latest_ts"),
        F.min("level").alias("min_level"),
        F.max("level").alias("max_level"),
        max_by("level", "ts").alias("latest_level"),
    )
    return profile.withColumn(
        "alert", alert_level(col("latest_level"), FORECAST_THRESHOLDS)
    )


def find_gaps(readings: DataFrame) -> DataFrame:
    """Find gaps of more than one hour between consecutive readings.

    Such a gap cannot fit within a clock hour, so each hour is pre-aggregated to its first and last
    reading. The window then sorts at most one row per station and hour, at any sampling rate.
    """
    hourly = readings.groupBy("station_id", epoch_hour("ts").alias("hour")).agg(
        F.min("ts").alias("first_ts"),
        min_by("level", "ts").alias("first_level"),
        F.max("ts").alias("last_ts"),
        max_by("level", "ts").alias("last_level"),
    )
    window = Window.partitionBy("station_id").orderBy("hour")
    start = lag("last_ts").over(window)
    end = col("first_ts")
    return hourly.select(
        "station_id",
        start.alias("gap_start"),
        end.alias("gap_end"),
        hours_between(start, end).alias("gap_hours"),
        lag("last_level").over(window).alias("level_before"),
        col("first_level").alias("level_after"),
    ).filter("gap_hours > 1")


def estimate_level_percentiles(readings: DataFrame) -> DataFrame:
    """Compute approximate p50, p90 and p99 levels and the exact maximum for each station."""
    percentiles = percentile_approx("level", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return readings.groupBy("station_id").agg(
        count("*").alias("readings"),
        percentiles[0].alias("p50"),
        percentiles[1].alias("p90"),
        percentiles[2].alias("p99"),
        F.max("level").alias("max_level"),
    )
