"""Estimate rainfall response and detect flatlined gauges."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    covar_pop,
    expr,
    inline,
    isnotnull,
    least,
    max_by,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from freshet.functions.numbers import EPSILON, is_finite
from freshet.functions.times import epoch_hour, hours_between
from freshet.operators.series import max_before, min_before, add_running_aggregates


def estimate_rain_response(
    readings: DataFrame, max_lag: int = 24, min_hours: int = 24
) -> DataFrame:
    """Estimate the lag and magnitude of each gauge's level response to rainfall.

    ``lag_hours`` maximizes the correlation between hourly mean rain and the hour-over-hour change
    in the last level, with ties going to the shortest lag. ``rise_per_mm`` is the regression slope
    at that lag, in metres per mm. Lags use clock hours, so outages do not shift them, and null rain
    is excluded. A valid lag needs at least `min_hours` pairs and non-zero variance in both
    variables. Gauges with no valid lag are omitted.

    Readings are pre-aggregated by hour, so window partition size is bounded by the time range.
    """
    hourly = readings.groupBy("station_id", epoch_hour("ts").alias("hour")).agg(
        max_by("level", "ts").alias("level"), avg("rain").alias("rain")
    )
    window = Window.partitionBy("station_id").orderBy("hour")
    rise = col("level") - F.max("level").over(window.rangeBetween(-1, -1))
    rainfall = when(isnotnull("rain"), struct(col("hour").alias("rain_hour"), "rain"))
    recent_rainfall = collect_list(rainfall).over(window.rangeBetween(-max_lag, 0))
    lagged = (
        hourly.withColumns({"rise": rise, "recent": recent_rainfall})
        .filter("rise IS NOT NULL")
        .select("station_id", "hour", "rise", inline("recent"))
    )

    stddevs = (stddev_pop("rain"), stddev_pop("rise"))
    covariance = covar_pop("rain", "rise")
    fits = lagged.groupBy(
        "station_id", expr("hour - rain_hour").alias("lag_hours")
    ).agg(
        count("*").alias("hours"),
        try_divide(covariance, stddevs[0] * stddevs[1]).alias("correlation"),
        try_divide(covariance, stddevs[0] ** 2).alias("rise_per_mm"),
        (least(*stddevs) > EPSILON).alias("both_vary"),
    )
    is_valid = col("both_vary") & (col("hours") >= min_hours) & is_finite("correlation")
    fit = struct("lag_hours", "hours", "correlation", "rise_per_mm")
    best_fit = max_by(fit, struct(F.round("correlation", 9), -col("lag_hours"))).alias(
        "best"
    )
    return (
        fits.filter(is_valid)
        .groupBy("station_id")
        .agg(best_fit)
        .select("station_id", "best.*")
    )


def detect_flatlined_levels(
    readings: DataFrame, min_hours: int = 24, min_readings: int = 12
) -> DataFrame:
    """Report how long each gauge's latest level has been constant and classify the sensor state.

    A level unchanged for at least `min_hours` and `min_readings` is ``stuck``, or ``dry`` if it
    is zero, as in a dry riverbed. Otherwise the state is ``moving``.
    """
    level = col("level")
    later_level_aggs = {"lowest": min_before(level), "highest": max_before(level)}
    flat_periods = (
        add_running_aggregates(
            readings.select("station_id", "ts", "level", "rain"),
            later_level_aggs,
            descending=True,
        )
        .filter("lowest IS NULL OR (lowest = level AND highest = level)")
        .groupBy("station_id")
        .agg(
            F.max(level).alias("level"),
            F.min("ts").alias("unchanged_since"),
            hours_between(F.min("ts"), F.max("ts")).alias("hours"),
            count("*").alias("readings"),
            count_if(col("rain") > 0).alias("rainy_readings"),
        )
    )
    is_too_short = (col("hours") < min_hours) | (col("readings") < min_readings)
    state = when(is_too_short, "moving").when(level == 0, "dry").otherwise("stuck")
    return flat_periods.withColumn("state", state)
