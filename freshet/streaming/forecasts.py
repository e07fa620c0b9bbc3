"""Streaming jobs that generate and score forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by
from pyspark.sql.streaming import StreamingQuery

from freshet.functions.times import month_of
from freshet.jobs.river import RiverService
from freshet.model.spec import DEFAULT_SAMPLING, Sampling
from freshet.operators import checks, gauges, verification
from freshet.operators.forecasts import PREDICTION_KEY
from freshet.operators.gauges import READING_KEY
from freshet.operators.series import get_latest_row
from freshet.operators.tasks import repartition_small_scan
from freshet.sources.readers import stream_input
from freshet.sources.schemas import FEED_POLLS, GAUGE_READINGS, STORED_FORECASTS_SCHEMA
from freshet.sources.scratch import checkpoint_dataframe
from freshet.sources.tables import Table
from freshet.streaming.gauges import LEVELS_SCHEMA
from freshet.streaming.runner import EVERY_15_MINUTES, Pace, start

CHECKS_SCHEMA = (
    "station_id string, hour_start timestamp_ntz, poll_id bigint, as_of timestamp_ntz"
)
MONTH_PAIRS_SCHEMA = "target_month date, generated_at timestamp_ntz"
PREDICTIONS_SCHEMA = """
    station_id string, generated_at timestamp_ntz, hour_ahead int, ts timestamp_ntz,
    forecast_value double, actual double, error double, seq bigint"""


def start_forecasts(
    service: RiverService,
    polls_path: str,
    pace: Pace = EVERY_15_MINUTES,
    sampling: Sampling = DEFAULT_SAMPLING,
) -> StreamingQuery:
    """Ingest the feed and forecast each gauge every six hours with its saved model.

    Scheduling uses the polls' event time, so a backfill produces the same forecasts as a live
    stream. Each gauge's latest readings are stored in a small table to avoid scanning the history
    in every micro-batch. Polls must arrive in order.
    """
    checks_path = f"{service.location}/checked_hours"
    checks_table = Table(
        service.spark, checks_path, CHECKS_SCHEMA, monthly_by="hour_start"
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        service.ingest(repartition_small_scan(batch_df), tag)
        service.recent_readings(sampling, up_to=service.history.tagged(tag).number - 1)
        first_polls_df = checkpoint_dataframe(checks.hourly_checks(batch_df))
        new_checks_df = checks_table.append_missing(
            first_polls_df, ["station_id", "hour_start"], tag
        )
        service.forecast_at_checks(
            new_checks_df, service.readings_by_arrival(sampling), sampling
        )

    polls_df = stream_input(service.spark, polls_path, FEED_POLLS, pace.files_per_batch)
    return start(
        polls_df, process_batch, f"{service.location}/_checkpoints/forecasts", pace
    )


def read_scored_predictions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the predictions that `start_scoring` has matched to a reading so far."""
    return (
        _predictions_table(spark, output_dir)
        .read()
        .filter("error IS NOT NULL")
        .drop("seq")
    )


def start_scoring(
    spark: SparkSession,
    predictions_path: str,
    readings_path: str,
    output_dir: str,
    pace: Pace = EVERY_15_MINUTES,
) -> StreamingQuery:
    """Score each prediction once both it and the reading for its target time have arrived.

    Either side can arrive arbitrarily late or be corrected afterward, and a stream-stream join
    cannot retract its output. Both sides are therefore stored in tables, and each micro-batch
    rescores the predictions it affects. A small index of target months to forecast run months is
    used for partition pruning.
    """
    scored_table = _predictions_table(spark, output_dir)
    levels_table = Table(spark, f"{output_dir}/levels", LEVELS_SCHEMA, monthly_by="ts")
    month_index = Table(spark, f"{output_dir}/month_pairs", MONTH_PAIRS_SCHEMA)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        new_levels_df = levels_table.append(
            _get_latest_levels(batch_df.filter("hour_ahead IS NULL")), tag
        )
        to_score_df = verification.targeted(
            batch_df.filter("hour_ahead IS NOT NULL").drop("ts")
        )
        if scored_table.exists():
            candidates_df = to_score_df.unionByName(
                _get_affected_predictions(
                    scored_table, month_index, to_score_df, new_levels_df
                )
            )
            to_score_df = get_latest_row(candidates_df, ["seq"], PREDICTION_KEY)
        to_score_df = checkpoint_dataframe(to_score_df)
        run_month = month_of("generated_at").cast("timestamp_ntz")
        month_pairs_df = to_score_df.select(month_of("ts"), run_month).toDF(
            *month_index.columns
        )
        month_index.append_missing(month_pairs_df.distinct(), month_index.columns, tag)
        actuals_df = _get_latest_levels(levels_table.read(months_of=to_score_df))
        scored_table.append(
            verification.with_actuals(to_score_df, actuals_df, "left", "generated_at"),
            tag,
        )

    predictions_df = stream_input(
        spark, predictions_path, STORED_FORECASTS_SCHEMA, pace.files_per_batch
    )
    readings_df = stream_input(
        spark, readings_path, GAUGE_READINGS, pace.files_per_batch
    )
    valid_readings_df = readings_df.filter(gauges.is_valid_reading()).select(
        *levels_table.columns
    )
    combined_df = predictions_df.unionByName(
        valid_readings_df, allowMissingColumns=True
    )
    return start(combined_df, process_batch, f"{output_dir}/_checkpoints/scoring", pace)


def _get_affected_predictions(
    scored_table: Table,
    month_index: Table,
    predictions_df: DataFrame,
    levels_df: DataFrame,
) -> DataFrame:
    """Return the stored predictions that match an incoming prediction or reading."""
    superseded_df = scored_table.read(months_of=predictions_df).join(
        predictions_df, PREDICTION_KEY, "left_semi"
    )
    months_df = levels_df.select(month_of("ts").alias("target_month")).distinct()
    candidates_df = scored_table.read(
        months_of=month_index.read().join(months_df, "target_month")
    )
    affected_df = superseded_df.unionByName(
        candidates_df.join(levels_df, READING_KEY, "left_semi")
    )
    return affected_df.select(*predictions_df.columns)


def _get_latest_levels(df: DataFrame) -> DataFrame:
    latest_level = max_by("level", "seq").alias("level")
    return df.groupBy(*READING_KEY).agg(F.max("seq").alias("seq"), latest_level)


def _predictions_table(spark: SparkSession, output_dir: str) -> Table:
    path = f"{output_dir}/predictions"
    return Table(
        spark, path, PREDICTIONS_SCHEMA, key=PREDICTION_KEY, monthly_by="generated_at"
    )
