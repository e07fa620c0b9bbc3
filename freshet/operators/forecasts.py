"""Select, summarize and publish stored forecasts, and determine when the next run is due.

A *run* is identified by station and ``generated_at``. If an hour of a run was written twice, the
last write wins. A run is *complete* when every hour of the horizon has a finite value.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    expr,
    get,
    greatest,
    least,
    lit,
    max_by,
    posexplode,
    transform,
    when,
)

from freshet.functions.alerts import FORECAST_THRESHOLDS, alert_level, alert_rank
from freshet.functions.numbers import clamp, finite_or_null
from freshet.functions.times import (
    add_hours,
    hours_between,
    timestamp_literal,
    iso_text,
)
from freshet.model.spec import HORIZON, MAX_LEVEL, MIN_LEVEL
from freshet.operators.series import get_latest_row, add_running_aggregates, sum_before

RUN_KEY = ["station_id", "generated_at"]
PREDICTION_KEY = [*RUN_KEY, "hour_ahead"]
HOURS = range(1, HORIZON + 1)
HOUR_COLUMNS = [f"forecast_{hour}" for hour in HOURS]

FORECAST_INTERVAL_HOURS = 6

# Constant labels written to the forecast file.
MODEL_TYPE = "Dynamic LSTM"
CONFIDENCE = "High"


def target_time() -> Column:
    """Return a prediction's target time, offset from the latest reading rather than the run time."""
    return add_hours(col("based_on_latest"), col("hour_ahead"))


def deduplicate_predictions(stored: DataFrame) -> DataFrame:
    """Keep the last written prediction for each run and hour."""
    value_cols = ("forecast_value", "based_on_latest", "latest_actual")
    return stored.groupBy(*PREDICTION_KEY).agg(
        F.max("seq").alias("seq"),
        *(max_by(name, "seq").alias(name) for name in value_cols),
    )


def pivot_runs(stored: DataFrame) -> DataFrame:
    """Pivot to one row per run, with a column per hour, the base reading and ``is_complete``."""

    def value_at_hour(column: str, hour: int) -> Column:
        return expr(f"max_by({column}, IF(hour_ahead = {hour}, seq, NULL))")

    pivoted = stored.groupBy(*RUN_KEY).agg(
        value_at_hour("based_on_latest", 1).alias("based_on_latest"),
        finite_or_null(value_at_hour("latest_actual", 1)).alias("latest_actual"),
        *(
            finite_or_null(value_at_hour("forecast_value", hour)).alias(
                f"forecast_{hour}"
            )
            for hour in HOURS
        ),
        array(*(value_at_hour("based_on_latest", hour) for hour in HOURS)).alias(
            "bases"
        ),
    )
    all_present = " AND ".join(f"{name} IS NOT NULL" for name in HOUR_COLUMNS)
    return pivoted.withColumn("is_complete", expr(all_present))


def current_runs(stored: DataFrame) -> DataFrame:
    """Return each station's latest complete run, of any age. Runs are never merged or padded."""
    complete_runs = pivot_runs(stored).filter("is_complete")
    return get_latest_row(
        complete_runs.select(*RUN_KEY, *HOUR_COLUMNS), ["generated_at"]
    )


def update_current_runs(existing_runs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Upsert predictions into the output of `current_runs`. Expects one row per run and hour."""
    new_runs = current_runs(predictions.withColumn("seq", lit(0))).withColumn(
        "is_new", lit(True)
    )
    all_runs = new_runs.unionByName(existing_runs, allowMissingColumns=True)
    return get_latest_row(all_runs, ["generated_at", "is_new"]).drop("is_new")


def rank_complete_runs(stored: DataFrame) -> DataFrame:
    """Return complete runs with a per-station ``newer_runs`` count and an ``is_current`` flag."""
    running_counts = {
        "newer_runs": sum_before(lit(1)),
        "newer_complete": sum_before(col("is_complete").cast("int")),
    }
    ranked = add_running_aggregates(
        pivot_runs(stored), running_counts, order=("generated_at",), descending=True
    )
    return ranked.filter("is_complete").withColumn(
        "is_current", col("newer_complete") == 0
    )


def get_current_predictions(stored: DataFrame) -> DataFrame:
    """Explode current runs to one row per hour, with the count of newer incomplete runs skipped."""
    return (
        rank_complete_runs(stored)
        .filter("is_current")
        .select("*", posexplode(array(*HOUR_COLUMNS)).alias("pos", "forecast_value"))
        .select(
            "station_id",
            (col("pos") + 1).alias("hour_ahead"),
            "generated_at",
            get("bases", "pos").alias("based_on_latest"),
            "forecast_value",
            col("newer_runs").alias("skipped_runs"),
        )
    )


def summarize_runs(stored: DataFrame) -> DataFrame:
    """Return the next-hour, minimum and maximum forecast for each complete run."""
    return (
        pivot_runs(stored)
        .filter("is_complete")
        .select(
            *RUN_KEY,
            "based_on_latest",
            "latest_actual",
            alert_level(col("latest_actual"), FORECAST_THRESHOLDS).alias(
                "current_alert"
            ),
            col("forecast_1").alias("next_hour"),
            least(*HOUR_COLUMNS).alias("min_value"),
            greatest(*HOUR_COLUMNS).alias("max_value"),
        )
    )


def detect_early_warnings(stored: DataFrame) -> DataFrame:
    """Return complete runs that predict a higher alert level than that of their base reading."""
    base_level = col("latest_actual")
    is_higher = transform(
        array(*HOUR_COLUMNS),
        lambda value: alert_rank(value, FORECAST_THRESHOLDS)
        > alert_rank(base_level, FORECAST_THRESHOLDS),
    )
    first_hour = col("first_hour")
    peak = greatest(*HOUR_COLUMNS)
    return (
        rank_complete_runs(stored)
        .withColumn("first_hour", array_position(is_higher, True).cast("int"))
        .filter(first_hour > 0)
        .select(
            *RUN_KEY,
            alert_level(base_level, FORECAST_THRESHOLDS).alias("current_alert"),
            first_hour,
            add_hours(get("bases", first_hour - 1), first_hour).alias("expected_at"),
            peak.alias("peak_value"),
            alert_level(peak, FORECAST_THRESHOLDS).alias("peak_alert"),
            "is_current",
        )
    )


def format_for_publishing(predictions: DataFrame) -> DataFrame:
    """Map predictions to the forecast file schema, with clamped values, target times and alerts."""
    clamped_value = clamp("forecast_value", MIN_LEVEL, MAX_LEVEL)
    return predictions.select(
        "station_id",
        "hour_ahead",
        clamped_value.alias("forecast_value"),
        target_time().alias("forecast_datetime"),
        alert_level(clamped_value, FORECAST_THRESHOLDS).alias("alert_level"),
        lit(MODEL_TYPE).alias("model_type"),
        lit(CONFIDENCE).alias("confidence"),
        "generated_at",
        "based_on_latest",
        finite_or_null("latest_actual").alias("latest_actual"),
        alert_level(col("latest_actual"), FORECAST_THRESHOLDS).alias("current_alert"),
        iso_text(col("based_on_latest")).alias("forecast_base_time"),
    )


def get_due_status(
    stations: DataFrame,
    run_log: DataFrame,
    as_of: datetime,
    interval_hours: int = FORECAST_INTERVAL_HOURS,
) -> DataFrame:
    """Return whether a forecast is due, and the hours left, for each station in either input."""
    all_stations = run_log.unionByName(
        stations.select("station_id"), allowMissingColumns=True
    )
    hours_since = col("hours_since")
    return (
        get_last_run_times(all_stations)
        .withColumn(
            "hours_since",
            hours_between(col("last_forecast_time"), timestamp_literal(as_of)),
        )
        .withColumn(
            "is_due",
            is_due(timestamp_literal(as_of), col("last_forecast_time"), interval_hours),
        )
        .withColumn(
            "hours_left",
            when(col("is_due"), 0.0).otherwise(interval_hours - hours_since),
        )
    )


def get_last_run_times(run_log: DataFrame) -> DataFrame:
    """Return the latest ``last_forecast_time`` for each station."""
    latest = F.max("last_forecast_time").alias("last_forecast_time")
    return run_log.groupBy("station_id").agg(latest)


def is_due(now: Column, last_run: Column, interval_hours: int) -> Column:
    """Return true if there is no previous run or the interval has elapsed since the last one."""
    return last_run.isNull() | (now >= add_hours(last_run, interval_hours))


def build_run_log_entries(predictions: DataFrame, interval_hours: int) -> DataFrame:
    """Build one run log entry for each run in `predictions`."""
    return predictions.filter("hour_ahead = 1").select(
        "station_id",
        col("generated_at").alias("last_forecast_time"),
        lit(interval_hours).alias("forecast_interval_hours"),
    )
