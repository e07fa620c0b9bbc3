"""Streaming jobs for the level feed and gauge readings. There is no cutoff for late data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from freshet.functions.alerts import NORMAL
from freshet.jobs.gauges import extend_history, set_aside
from freshet.operators import feed, floods, forecasts, gauges, river
from freshet.operators.series import get_latest_row, get_latest_n_rows
from freshet.operators.tasks import repartition_small_scan
from freshet.sources.readers import read_predictions, stream_input
from freshet.sources.schemas import FEED_POLLS, GAUGE_READINGS
from freshet.sources.scratch import checkpoint_dataframe
from freshet.sources.tables import Table
from freshet.streaming.runner import (
    EVERY_15_MINUTES,
    EVERY_30_SECONDS,
    Pace,
    cached_by_files,
    start,
)

LEVELS_SCHEMA = "seq bigint, station_id string, ts timestamp_ntz, level double"
RAISED_ALERTS_SCHEMA = (
    "station_id string, level double, level_ts timestamp_ntz, alert string"
)
STATUS_SCHEMA = f"{RAISED_ALERTS_SCHEMA}, next_hour double, forecast_peak double"
ALERT_CHANGES_SCHEMA = f"{LEVELS_SCHEMA}, previous_alert string, alert string"
SNAPSHOT_SCHEMA = """
    station_id string, ts timestamp_ntz, level double, alert string, level_change_6h double,
    rain_sum_24h double"""

_LATEST_READING_ORDER = ("ts", "seq")


def status_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the table of each gauge's latest level, alert and forecast outlook."""
    return Table(spark, f"{output_dir}/status", STATUS_SCHEMA, key=["station_id"])


def raised_alerts_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the table of status updates whose alert level was not normal."""
    return Table(spark, f"{output_dir}/raised_alerts", RAISED_ALERTS_SCHEMA)


def alert_changes_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the table of transitions in each gauge's current alert level."""
    return Table(spark, f"{output_dir}/alert_changes", ALERT_CHANGES_SCHEMA)


def snapshot_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the table of each gauge's latest level, recent level change and recent rainfall."""
    return Table(spark, f"{output_dir}/snapshot", SNAPSHOT_SCHEMA, key=["station_id"])


def start_ingest(
    polls_path: str, history: Table, reports_dir: str, pace: Pace = EVERY_15_MINUTES
) -> StreamingQuery:
    """Append new readings from poll responses to the history. Polls must arrive in order.

    Readings are deduplicated against the history table, so the query itself is stateless.
    """

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        parsed_df = checkpoint_dataframe(
            feed.parse_polls(repartition_small_scan(batch_df))
        )
        set_aside(parsed_df, reports_dir, tag)
        extend_history(history, parsed_df, tag)

    polls_df = stream_input(history.spark, polls_path, FEED_POLLS, pace.files_per_batch)
    return start(polls_df, process_batch, f"{reports_dir}/_checkpoints/ingest", pace)


def start_alerts(
    spark: SparkSession,
    readings_path: str,
    predictions_path: str,
    output_dir: str,
    pace: Pace = EVERY_30_SECONDS,
) -> StreamingQuery:
    """Keep `status_table` up to date, and log updates whose alert level is not normal.

    The state store holds one reading per gauge. New forecasts are picked up while the query runs.
    """
    statuses = status_table(spark, output_dir)
    raised_alerts = raised_alerts_table(spark, output_dir)
    get_current_runs = cached_by_files(forecasts.current_runs)

    def process_batch(latest_df: DataFrame, tag: str) -> None:
        forecasts_df = get_current_runs(read_predictions(spark, predictions_path))
        changed_df = checkpoint_dataframe(
            river.alerts(latest_df, forecasts_df).subtract(statuses.read())
        )
        _append_if_nonempty(
            raised_alerts, changed_df.filter(col("alert") != NORMAL), tag
        )
        statuses.merge(changed_df, tag)

    levels_df = _read_usable_readings(spark, readings_path, pace).select(
        "station_id", *_LATEST_READING_ORDER, "level"
    )
    checkpoint_dir = f"{output_dir}/_checkpoints/alerts"
    return start(
        get_latest_row(levels_df, _LATEST_READING_ORDER),
        process_batch,
        checkpoint_dir,
        pace,
        "update",
    )


def start_alert_changes(
    spark: SparkSession,
    readings_path: str,
    output_dir: str,
    pace: Pace = EVERY_30_SECONDS,
) -> StreamingQuery:
    """Append alert transitions to `alert_changes_table`. Readings must arrive in ``seq`` order.

    Each gauge's latest reading is stored in a table. Keyed state would cause skew by sending all
    of a high-volume gauge's rows in a micro-batch to one task.
    """
    alert_changes = alert_changes_table(spark, output_dir)
    state_table = Table(spark, f"{output_dir}/live_readings", LEVELS_SCHEMA)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        state_df = state_table.read()
        _append_if_nonempty(
            alert_changes,
            checkpoint_dataframe(floods.detect_alert_changes(batch_df, state_df)),
            tag,
        )
        state_table.replace(
            get_latest_row(state_df.unionByName(batch_df), _LATEST_READING_ORDER), tag
        )

    levels_df = _read_usable_readings(spark, readings_path, pace).select(
        *state_table.columns
    )
    return start(
        levels_df, process_batch, f"{output_dir}/_checkpoints/alert_changes", pace
    )


def start_snapshot(
    spark: SparkSession,
    readings_path: str,
    output_dir: str,
    pace: Pace = EVERY_30_SECONDS,
) -> StreamingQuery:
    """Keep `snapshot_table` up to date. Readings may arrive out of order.

    Only the latest 24 readings per gauge are needed as state, because an evicted reading can never
    re-enter that window.
    """
    snapshots = snapshot_table(spark, output_dir)
    state_table = Table(spark, f"{output_dir}/recent_readings", GAUGE_READINGS)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        cleaned_df = gauges.clean_readings(state_table.read().unionByName(batch_df))
        recent_df = state_table.replace(
            get_latest_n_rows(cleaned_df, floods.SNAPSHOT_READINGS), tag
        )
        snapshots.replace(floods.build_flood_snapshot(recent_df), tag)

    readings_df = _read_usable_readings(spark, readings_path, pace)
    return start(
        readings_df, process_batch, f"{output_dir}/_checkpoints/snapshot", pace
    )


def _append_if_nonempty(table: Table, df: DataFrame, tag: str) -> None:
    """Append `df` if it has rows. Most micro-batches have none, so this avoids empty directories."""
    if not df.isEmpty():
        table.log(df, tag)


def _read_usable_readings(
    spark: SparkSession, readings_path: str, pace: Pace
) -> DataFrame:
    readings_df = stream_input(
        spark, readings_path, GAUGE_READINGS, pace.files_per_batch
    )
    return readings_df.filter(gauges.is_valid_reading())
