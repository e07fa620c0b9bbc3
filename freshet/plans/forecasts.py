"""Queries that generate, serve and verify river forecasts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from freshet.jobs import forecasting
from freshet.jobs.river import RiverService, publish_status
from freshet.model.learning import DEFAULT_RECIPE, Recipe
from freshet.operators import forecasts, river, verification
from freshet.plans import DEFAULT_AS_OF
from freshet.plans.gauges import clean_readings
from freshet.sources.model_store import ModelStore
from freshet.sources.readers import load, table_path
from freshet.sources.scratch import checkpoint_dataframe, new_scratch_path


def create_seeded_service(
    spark: SparkSession, data_dir: str, with_forecasts: bool = False
) -> RiverService:
    """Create a river service seeded with the stored readings, models and run log."""
    return RiverService(spark, new_scratch_path(spark, "river")).start_from(
        data_dir, with_forecasts
    )


def forecast_run(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    recipe: Recipe = DEFAULT_RECIPE,
) -> DataFrame:
    """Run and save the production forecast for all gauges, training or reusing models as needed."""
    output_dir = new_scratch_path(spark, "forecast")
    ModelStore(spark, output_dir).start_from(data_dir)
    history_path = table_path(data_dir, "gauge_readings")
    return forecasting.run_forecast(
        spark, history_path, output_dir, f"{output_dir}/forecasts", as_of, recipe
    )


def river_update_cycle(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    force: bool = False,
    recipe: Recipe = DEFAULT_RECIPE,
) -> DataFrame:
    """Run one river service cycle: ingest the feed, generate due forecasts and log the runs."""
    polls_path = table_path(data_dir, "feed_polls")
    return create_seeded_service(spark, data_dir).update_cycle(
        polls_path, as_of, force, recipe
    )


def river_status(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Publish and return each gauge's level, rainfall, alert and six-hour forecast."""
    history_path = table_path(data_dir, "gauge_readings")
    predictions_path = table_path(data_dir, "stored_forecasts")
    return publish_status(
        spark, history_path, predictions_path, new_scratch_path(spark, "status"), as_of
    )


def river_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each gauge's status as display strings."""
    return river.report(_build_river_statuses(spark, data_dir, DEFAULT_AS_OF))


def river_status_documents(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Serialize each gauge's status as a JSON document for the dashboard."""
    return river.status_documents(_build_river_statuses(spark, data_dir, as_of))


def forecast_due(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report whether each gauge is due for a forecast, and the time remaining if not."""
    run_log = load(spark, data_dir, "forecast_runs")
    return forecasts.get_due_status(
        load(spark, data_dir, "gauge_readings"), run_log, as_of
    )


def forecast_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated stored predictions to the forecast CSV and return its rows."""
    predictions = forecasts.deduplicate_predictions(
        _load_stored_forecasts(spark, data_dir)
    )
    return forecasting.publish_csv(
        predictions, new_scratch_path(spark, "forecast-file")
    )


def forecast_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six predictions from each gauge's latest complete forecast."""
    return forecasts.get_current_predictions(_load_stored_forecasts(spark, data_dir))


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next-hour, minimum and maximum predictions of each complete forecast."""
    return forecasts.summarize_runs(_load_stored_forecasts(spark, data_dir))


def flood_early_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find forecasts that predict an alert escalation, and when it is expected."""
    return forecasts.detect_early_warnings(_load_stored_forecasts(spark, data_dir))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for the stored forecasts per gauge and horizon."""
    return verification.accuracy(_pairs(spark, data_dir))


def forecast_alert_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count forecast alert hits, misses and false alarms across all gauges."""
    return verification.alert_outcomes(_pairs(spark, data_dir))


def flood_warning_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the stored forecasts predicted each flood, and the lead time in hours."""
    return verification.warning_leads(
        _load_stored_forecasts(spark, data_dir), clean_readings(spark, data_dir)
    )


def forecast_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add 80% prediction intervals to current forecasts, based on each gauge's past errors."""
    current_predictions = checkpoint_dataframe(forecast_current(spark, data_dir))
    return verification.bands(current_predictions, _pairs(spark, data_dir))


def _load_stored_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "stored_forecasts")


def _build_river_statuses(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    conditions = river.latest_conditions(load(spark, data_dir, "gauge_readings"))
    return river.status(
        conditions,
        forecasts.current_runs(_load_stored_forecasts(spark, data_dir)),
        as_of,
    )


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return verification.pairs(
        _load_stored_forecasts(spark, data_dir), clean_readings(spark, data_dir)
    )
