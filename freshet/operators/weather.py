"""Current conditions, history and aggregations for weather observations."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_add,
    explode,
    explode_outer,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    max_by,
    percentile_approx,
    struct,
    when,
)

from freshet.functions.display import compass_point, format_with_unit
from freshet.functions.numbers import zero_if_null
from freshet.functions.times import day_of, hour_of, iso_text, month_of
from freshet.operators.joins import semi_join
from freshet.operators.series import (
    get_latest_row,
    add_row_numbers,
    add_running_aggregates,
    sum_before,
)
from freshet.operators.tasks import repartition_bounded
from freshet.operators.telemetry import payload_numbers
from freshet.sources.schemas import METRIC_COLUMNS, METRICS

# History ranges (in days) and metrics available in the charts.
HISTORY_RANGES = (1, 3, 7, 15, 30)
CHART_METRICS = (
    "temperature",
    "humidity",
    "airPressure",
    "WindSpeedAvg",
    "rainfall1h",
    "rainfall24h",
)

# Relative error is at most 1/1000 for quantile ranks and about 0.8% for distinct counts.
QUANTILE_ACCURACY = 1000
DISTINCT_SKETCH_BITS = 14

_TIME_ORDER = ("ts", "seq")


def get_latest_observations(observations: DataFrame) -> DataFrame:
    """Return the latest observation per station, without forward-filling missing metrics."""
    return get_latest_row(observations, _TIME_ORDER)


def get_active_stations(stations: DataFrame) -> DataFrame:
    """Filter the station catalogue to active stations."""
    return stations.filter(col("status") == "active")


def filter_by_active_stations(
    observations: DataFrame, stations: DataFrame
) -> DataFrame:
    """Keep only observations from active stations."""
    return semi_join(observations, get_active_stations(stations), salt_on="seq")


def get_station_status(
    stations: DataFrame, latest_observations: DataFrame
) -> DataFrame:
    """Return station statuses for the map. Stations in development are offline and show no data."""
    shows_data = ~col("status").eqNullSafe("development")
    is_live = (col("status") == "active") & isnotnull("ts")
    return stations.join(latest_observations, "station_id", "left").select(
        "station_id",
        "name",
        "location",
        get("coordinates", 0).alias("latitude"),
        get("coordinates", 1).alias("longitude"),
        "status",
        when(shows_data, col("ts")).alias("last_ts"),
        when(shows_data, col("temperature")).alias("temperature"),
        when(is_live, "Live").otherwise("Offline").alias("link_state"),
    )


def build_station_responses(
    requested_ids: DataFrame,
    stations: DataFrame,
    observations: DataFrame,
    today: date,
    days: int,
) -> DataFrame:
    """Build a response with an ``outcome`` for each requested station ID.

    An ``ok`` response includes the latest observation and the ``history_points`` count for the
    last `days` days. These fields are null for ``under_development`` and ``no_data`` responses.
    """
    latest_observation = max_by(struct("ts", *METRIC_COLUMNS), struct(*_TIME_ORDER))
    point_count = count_if(is_in_last_days(today, days))
    station_summaries = observations.groupBy("station_id").agg(
        latest_observation.withField("history_points", point_count).alias("shown")
    )
    outcome = (
        when(col("status") == "development", "under_development")
        .when(isnull("shown"), "no_data")
        .otherwise("ok")
    )
    return (
        requested_ids.join(stations, "station_id", "left")
        .join(station_summaries, "station_id", "left")
        .withColumns({"outcome": outcome, "shown": when(outcome == "ok", col("shown"))})
        .select("station_id", "outcome", "shown.*")
    )


def is_in_last_days(today: date, days: int) -> Column:
    """Check whether an observation falls in the last `days` calendar days, including `today`."""
    return day_of("ts").between(today - timedelta(days=days - 1), today)


def format_condition_cards(latest_observations: DataFrame) -> DataFrame:
    """Format observations as display strings with units. Null rainfall is shown as zero."""
    return latest_observations.select(
        "station_id",
        "ts",
        format_with_unit(col("temperature"), "°C").alias("temperature_text"),
        format_with_unit(col("humidity"), "%").alias("humidity_text"),
        format_with_unit(col("air_pressure"), " hPa").alias("pressure_text"),
        format_with_unit(col("wind_speed_avg"), " m/s").alias("wind_text"),
        format_with_unit(col("wind_direction"), "°").alias("direction_text"),
        compass_point(col("wind_direction")).alias("compass"),
        format_with_unit(zero_if_null("rainfall_1h"), " mm").alias("rain_text"),
    )


def history_layout() -> dict[str, Column]:
    """Return the range partition keys that let `history_points` skip a shuffle."""
    return {name: col(name) for name in ("station_id", *_TIME_ORDER)}


def history_points(observations: DataFrame, arranged: bool = False) -> DataFrame:
    """Number and sort each station's observations by time, with numeric metrics as a map.

    Set `arranged` to skip a shuffle if the input is already range-partitioned by `history_layout`.
    """
    points = add_row_numbers(observations, "point_no", _TIME_ORDER, arranged=arranged)
    metric_entries = F.filter(
        payload_numbers(), lambda entry: entry["value"].isNotNull()
    )
    sort_columns = ("station_id", "point_no")
    partitioned = repartition_bounded(points, *sort_columns, in_ranges=True)
    return partitioned.sortWithinPartitions(*sort_columns).select(
        "station_id",
        "point_no",
        "seq",
        iso_text(col("ts")).alias("timestamp"),
        map_from_entries(metric_entries).alias("metrics"),
    )


def explode_point_metrics(points: DataFrame) -> DataFrame:
    """Explode to one row per point and metric. Points with no metrics get one empty-key row."""
    return points.select("*", explode_outer("metrics")).select(
        "station_id",
        "point_no",
        "seq",
        col("timestamp").alias("iso_time"),
        coalesce("key", lit("")).alias("metric"),
        col("value").alias("metric_value"),
    )


def build_metric_series(
    observations: DataFrame, metrics: Sequence[str] = CHART_METRICS
) -> DataFrame:
    """Build a numbered time series of non-null values for each station and metric.

    Metrics are numbered in wide format and unpivoted last to avoid shuffling six times the rows.
    """
    columns = {metric: METRICS[metric] for metric in metrics}
    running_counts = {
        f"{column}_before": sum_before(isnotnull(column).cast("int"))
        for column in columns.values()
    }
    projected = observations.select("station_id", *_TIME_ORDER, *columns.values())
    with_counts = add_running_aggregates(projected, running_counts, order=_TIME_ORDER)
    stack_args = ", ".join(
        f"'{key}', {column}_before + 1, {column}" for key, column in columns.items()
    )
    points = with_counts.selectExpr(
        "station_id",
        "ts",
        f"stack({len(columns)}, {stack_args}) AS (metric, point_no, metric_value)",
    )
    return points.filter("metric_value IS NOT NULL").select(
        "station_id", "metric", "point_no", "ts", "metric_value"
    )


def count_points_per_range(
    stations: DataFrame,
    observations: DataFrame,
    today: date,
    ranges: Sequence[int] = HISTORY_RANGES,
) -> DataFrame:
    """Count observations per catalogued station for each date range ending on `today`."""
    start_dates = {days: today - timedelta(days=days - 1) for days in ranges}
    counts = observations.groupBy("station_id").agg(
        *(
            count_if(day_of("ts").between(start_date, today)).alias(f"last_{days}")
            for days, start_date in start_dates.items()
        )
    )
    range_structs = [
        struct(
            lit(days).alias("days"),
            lit(start_date).alias("start_date"),
            zero_if_null(f"last_{days}").alias("points"),
        )
        for days, start_date in start_dates.items()
    ]
    return (
        stations.join(counts, "station_id", "left")
        .select("station_id", inline(array(*range_structs)))
        .withColumn("has_data", col("points") > 0)
    )


def census_layout() -> dict[str, Column]:
    """Return the partition key for `metric_census`, so each task aggregates only a few stations."""
    return {"station_id": col("station_id")}


def metric_census(observations: DataFrame) -> DataFrame:
    """Profile each station's numeric payload keys with counts, time spans and value ranges."""
    with_entries = observations.withColumn("keys", payload_numbers())
    entries = with_entries.select("station_id", "ts", inline_outer("keys")).filter(
        "value IS NOT NULL"
    )
    return entries.groupBy("station_id", col("key").alias("metric")).agg(
        col("key").isin(*METRICS).alias("declared"),
        count("*").alias("points"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def compute_wind_rose(corrected_observations: DataFrame) -> DataFrame:
    """Compute wind frequency and speed per station and compass direction."""
    direction_stats = (
        corrected_observations.filter("wind_direction IS NOT NULL")
        .groupBy("station_id", compass_point(col("wind_direction")).alias("compass"))
        .agg(
            count("*").alias("observations"),
            avg("wind_speed_avg").alias("wind_mean"),
            F.max("wind_speed_max").alias("wind_max"),
        )
    )
    share = col("observations") / F.sum("observations").over(
        Window.partitionBy("station_id")
    )
    return direction_stats.select(
        "station_id",
        "compass",
        "observations",
        share.alias("share"),
        "wind_mean",
        "wind_max",
    )


def summarize_daily(corrected_observations: DataFrame) -> DataFrame:
    """Aggregate by station and day. Daily rainfall is the day's last non-null 24-hour total."""
    rainfall_ts = when(isnotnull("rainfall_24h"), col("ts"))
    return corrected_observations.groupBy(
        "station_id", day_of("ts").alias("obs_date")
    ).agg(
        count("*").alias("observations"),
        F.min("temperature").alias("temperature_min"),
        avg("temperature").alias("temperature_mean"),
        F.max("temperature").alias("temperature_max"),
        avg("humidity").alias("humidity_mean"),
        avg("air_pressure").alias("pressure_mean"),
        avg("wind_speed_avg").alias("wind_mean"),
        F.max("wind_speed_max").alias("wind_max"),
        max_by("rainfall_24h", rainfall_ts).alias("rainfall_24h"),
    )


def summarize_hourly(corrected_observations: DataFrame) -> DataFrame:
    """Aggregate observations into one chart point per station and clock hour."""
    group_keys = ("station_id", "hour_start")
    partitioned = repartition_bounded(
        corrected_observations.withColumn("hour_start", hour_of("ts")), *group_keys
    )
    return partitioned.groupBy(*group_keys).agg(
        count("*").alias("observations"),
        avg("temperature").alias("temperature_mean"),
        avg("humidity").alias("humidity_mean"),
        avg("air_pressure").alias("pressure_mean"),
        avg("wind_speed_avg").alias("wind_mean"),
        F.max("rainfall_1h").alias("rainfall_1h_max"),
        F.max("rainfall_24h").alias("rainfall_24h_max"),
    )


def estimate_monthly_percentiles(observations: DataFrame) -> DataFrame:
    """Estimate each metric's monthly 5th, 50th and 95th percentiles across all stations.

    Wind direction is excluded because percentiles are undefined for circular data.
    """
    metrics = {
        name: column for name, column in METRICS.items() if column != "wind_direction"
    }
    percentile_structs = [
        struct(
            lit(name).alias("metric"),
            count(column).alias("points"),
            percentile_approx(column, [0.05, 0.5, 0.95], QUANTILE_ACCURACY).alias(
                "spread"
            ),
        )
        for name, column in metrics.items()
    ]
    return (
        observations.groupBy(month_of("ts").alias("month_start"))
        .agg(array(*percentile_structs).alias("spreads"))
        .select("month_start", inline("spreads"))
        .filter("points > 0")
        .selectExpr(
            "* EXCEPT (spread)",
            "spread[0] AS p05",
            "spread[1] AS p50",
            "spread[2] AS p95",
        )
    )


def estimate_reporting_stations(observations: DataFrame) -> DataFrame:
    """Estimate daily and rolling 7-day distinct counts of reporting stations.

    Observations are scanned once. Each 7-day count comes from a union of daily HLL sketches.
    """
    daily_sketches = observations.groupBy(day_of("ts").alias("day")).agg(
        count("*").alias("observations"),
        # HLL sketches ignore empty strings, so add a prefix to count an empty ID as a station.
        hll_sketch_agg(concat(lit("#"), "station_id"), DISTINCT_SKETCH_BITS).alias(
            "sketch"
        ),
    )
    is_window_end = col("age") == 0
    return (
        daily_sketches.withColumn("age", explode(lit(list(range(7)))))
        .groupBy(date_add("day", col("age")).alias("obs_date"))
        .agg(
            F.max(when(is_window_end, col("observations"))).alias("observations"),
            F.max(when(is_window_end, hll_sketch_estimate("sketch"))).alias(
                "stations_1d"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("stations_7d"),
        )
        .filter("observations IS NOT NULL")
    )
