"""Derive flood alerts from measured water levels."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from freshet.functions.alerts import (
    DASHBOARD_THRESHOLDS,
    FORECAST_THRESHOLDS,
    NORMAL,
    Thresholds,
    alert_level,
)
from freshet.functions.numbers import finite_or_null, zero_if_null
from freshet.operators.gauges import is_valid_reading
from freshet.operators.series import (
    max_before,
    min_before,
    get_latest_n_rows,
    add_running_aggregates,
    assign_balanced_slots,
)

# A snapshot reports the level change over the last 6 readings and total rain over the last 24.
RISE_READINGS = 6
SNAPSHOT_READINGS = 24


def classify_alert_levels(raw_readings: DataFrame) -> DataFrame:
    """Classify each raw reading against both the dashboard and forecast thresholds."""
    return raw_readings.select(
        "seq",
        "station_id",
        "ts",
        finite_or_null("level").alias("level"),
        alert_level(col("level"), DASHBOARD_THRESHOLDS).alias("dashboard_alert"),
        alert_level(col("level"), FORECAST_THRESHOLDS).alias("forecast_alert"),
    )


def build_flood_snapshot(
    readings: DataFrame, thresholds: Thresholds = DASHBOARD_THRESHOLDS
) -> DataFrame:
    """Return each station's latest level and alert, with its recent level change and rainfall."""

    def level_at(recency: int) -> Column:
        return F.max(when(col("recency") == recency, col("level")))

    return (
        get_latest_n_rows(readings, SNAPSHOT_READINGS)
        .groupBy("station_id")
        .agg(
            F.max("ts").alias("ts"),
            level_at(1).alias("level"),
            alert_level(level_at(1), thresholds).alias("alert"),
            zero_if_null(level_at(1) - level_at(1 + RISE_READINGS)).alias(
                "level_change_6h"
            ),
            F.sum("rain").alias("rain_sum_24h"),
        )
    )


def group_by_episode(readings: DataFrame, thresholds: Thresholds) -> GroupedData:
    """Group above-normal readings into flood episodes, keyed by ``station_id`` and ``cleared_ts``.

    All readings in an episode share the same next normal reading, so a running minimum in
    descending time order provides the grouping key.
    """
    is_normal = col("level") < thresholds.watch
    next_normal_agg = {"cleared_ts": min_before(when(is_normal, col("ts")))}
    labelled = add_running_aggregates(readings, next_normal_agg, descending=True)
    return labelled.filter(~is_normal).groupBy("station_id", "cleared_ts")


def detect_flood_episodes(
    readings: DataFrame, thresholds: Thresholds = DASHBOARD_THRESHOLDS
) -> DataFrame:
    """Return the start, peak and end of each maximal run of consecutive above-normal readings."""
    peak_time = F.min(struct(-col("level"), "ts"))["ts"]
    return (
        group_by_episode(readings.select("station_id", "ts", "level"), thresholds)
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("readings"),
            F.max("level").alias("peak_level"),
            peak_time.alias("peak_ts"),
        )
        .select(
            "station_id",
            "start_ts",
            "last_ts",
            "cleared_ts",
            "readings",
            "peak_level",
            "peak_ts",
            alert_level(col("peak_level"), thresholds).alias("peak_alert"),
        )
    )


def detect_alert_changes(
    raw_readings: DataFrame,
    current_readings: DataFrame | None = None,
    thresholds: Thresholds = DASHBOARD_THRESHOLDS,
) -> DataFrame:
    """Return the readings that change their station's alert level, evaluated in arrival order.

    A reading is ignored as out of order if one with a later timestamp arrived before it. Stations
    start as normal, or from their row in `current_readings`, the state left by earlier batches.
    """
    columns = ("seq", "station_id", "ts", "level")
    readings = raw_readings.filter(is_valid_reading()).select(
        *columns, lit(True).alias("is_new")
    )
    if current_readings is not None:
        readings = readings.union(current_readings.select(*columns, lit(False)))
    # Event-time order matches arrival order once late rows are dropped, so both passes can use it.
    sort_keys = ("ts", "seq")
    window_options = {"order": sort_keys, "slot": col("slot")}
    first_newer_agg = {"overtaken_by": min_before(col("seq"))}
    with_first_newer = add_running_aggregates(
        assign_balanced_slots(readings, sort_keys),
        first_newer_agg,
        descending=True,
        **window_options,
    )
    in_order_readings = with_first_newer.filter(
        "overtaken_by IS NULL OR overtaken_by > seq"
    )
    with_previous = add_running_aggregates(
        in_order_readings,
        {"previous": max_before(struct(*sort_keys, "level"))},
        **window_options,
    )
    previous_alert = coalesce(
        alert_level(col("previous.level"), thresholds), lit(NORMAL)
    )
    return (
        with_previous.filter("is_new")
        .select(
            *columns,
            previous_alert.alias("previous_alert"),
            alert_level(col("level"), thresholds).alias("alert"),
        )
        .filter("alert != previous_alert")
    )
