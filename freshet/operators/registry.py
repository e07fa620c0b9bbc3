"""Model registry: select each station's loadable model and decide when to retrain it."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    expr,
    forall,
    isnotnull,
    lit,
    size,
    when,
)

from freshet.functions.numbers import is_finite, zero_if_null
from freshet.functions.times import hours_between, timestamp_literal
from freshet.model.spec import FEATURES, DEFAULT_SAMPLING, Sampling
from freshet.operators.joins import lookup_join
from freshet.operators.series import get_latest_row, add_running_aggregates, sum_before
from freshet.sources.scratch import checkpoint_dataframe

TRAIN = "train"
REUSE = "reuse"
INSUFFICIENT_DATA = "insufficient_data"

_SAVE_ORDER = ("trained_at", "model_id")


@dataclass(frozen=True)
class RetrainPolicy:
    """Retraining thresholds. A model is stale once both the age and new-reading minimums are met.

    Retraining is considered at `samples_to_consider` samples, but requires `samples_to_train`.
    """

    min_age_hours: int = 6
    min_new_readings: int = 10
    samples_to_consider: int = 50
    samples_to_train: int = 100

    def __post_init__(self) -> None:
        if self.min_new_readings < 1:
            raise ValueError("min_new_readings must be at least 1")

    def readings_to_train(self, sampling: Sampling) -> int:
        """Return the minimum number of readings required to train a model."""
        return sampling.sequence_length + self.samples_to_train


DEFAULT_POLICY = RetrainPolicy()


def validate_saved_models(models: DataFrame, network_index: DataFrame) -> DataFrame:
    """Add ``is_complete``, true if the feature list, both scalers and the network are valid."""
    intact_networks = network_index.filter("is_intact").select(
        "network_id", lit(True).alias("is_complete")
    )
    has_valid_preprocessing = (
        (size("feature_cols") == len(FEATURES))
        & _is_finite_array("x_mean", len(FEATURES))
        & _is_finite_array("x_scale", len(FEATURES))
        & is_finite("y_mean")
        & is_finite("y_scale")
        & (array_min("x_scale") > 0)
        & (col("y_scale") > 0)
    )
    flagged_models = models.withColumn("has_parts", has_valid_preprocessing)
    return (
        lookup_join(
            flagged_models, intact_networks, "network_id", "left", salt_on="model_id"
        )
        .withColumn("is_complete", expr("(has_parts AND is_complete) IS TRUE"))
        .drop("has_parts")
    )


def get_latest_saved_models(validated_models: DataFrame) -> DataFrame:
    """Return the latest complete and the latest incomplete saved model for each station."""
    return get_latest_row(validated_models, _SAVE_ORDER, ("station_id", "is_complete"))


def get_last_runs(models: DataFrame, forecast_runs: DataFrame) -> DataFrame:
    """Return the latest training record and latest forecast time for each station."""
    training_runs = models.select(
        "station_id", *_SAVE_ORDER, "data_count", "sequence_length", "feature_count"
    )
    latest_forecasts = forecast_runs.groupBy("station_id").agg(
        F.max("last_forecast_time").alias("last_forecast_time")
    )
    return get_latest_row(training_runs, _SAVE_ORDER).join(
        latest_forecasts, "station_id", "full"
    )


def decide_retraining(
    reading_counts: DataFrame,
    models: DataFrame,
    current_models: DataFrame,
    as_of: datetime | Column,
    policy: RetrainPolicy = DEFAULT_POLICY,
    sampling: Sampling = DEFAULT_SAMPLING,
) -> DataFrame:
    """Assign each station in `reading_counts` a decision: train, reuse or insufficient data.

    Model age and new readings are measured from the latest saved model, complete or not. A station
    that is due for retraining but has too few readings gets `INSUFFICIENT_DATA`, even if it has an
    older model.
    """
    latest_models = get_latest_row(
        models.select("station_id", "data_count", *_SAVE_ORDER), _SAVE_ORDER
    )
    readings = col("readings")
    has_training_record = isnotnull("trained_at")
    now = as_of if isinstance(as_of, Column) else timestamp_literal(as_of)
    age_hours = hours_between(col("trained_at"), now)
    new_readings = when(has_training_record, readings - zero_if_null("data_count"))
    is_stale = (age_hours >= policy.min_age_hours) & (
        new_readings >= policy.min_new_readings
    )
    sample_count = readings - sampling.sequence_length
    is_retrain_due = (sample_count >= policy.samples_to_consider) & (
        ~has_training_record | is_stale
    )
    has_model = isnotnull("network_id")
    decision = (
        when(has_model & ~is_retrain_due, REUSE)
        .when(sample_count >= policy.samples_to_train, TRAIN)
        .otherwise(INSUFFICIENT_DATA)
    )
    return (
        reading_counts.join(latest_models, "station_id", "left")
        .join(current_models.select("station_id", "network_id"), "station_id", "left")
        .select(
            *reading_counts.columns,
            age_hours.alias("age_hours"),
            new_readings.alias("new_readings"),
            is_retrain_due.alias("retrain_wanted"),
            has_model.alias("has_model"),
            decision.alias("decision"),
        )
    )


def _is_finite_array(col_name: str, expected_size: int) -> Column:
    all_finite = forall(col_name, lambda value: is_finite(value).eqNullSafe(True))
    return (size(col_name) == expected_size) & all_finite
