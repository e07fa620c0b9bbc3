"""Queries that prepare features and training data for the forecast model."""

from pyspark.sql import DataFrame, SparkSession

from freshet.jobs import gauges as jobs
from freshet.model.spec import FLAG_FEATURES, LEVEL_FEATURES, RAIN_FEATURES
from freshet.operators import features, feed, samples, scaling
from freshet.operators.gauges import READING_KEY, add_reading_numbers
from freshet.operators.joins import semi_join
from freshet.plans.gauges import clean_readings, create_seeded_history
from freshet.plans.models import current_models
from freshet.sources.readers import load
from freshet.sources.scratch import checkpoint_dataframe, new_scratch_path


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all 29 features for each reading."""
    return features.build_feature_matrix(clean_readings(spark, data_dir))


def level_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute water level lags, changes and moving averages."""
    return feature_matrix(spark, data_dir).select(
        *READING_KEY, "level", *LEVEL_FEATURES
    )


def rain_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rainfall lags and rolling sums."""
    return feature_matrix(spark, data_dir).select(*READING_KEY, "rain", *RAIN_FEATURES)


def flag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar features, heavy-rain and high-water flags, and their interactions."""
    with_flags = features.add_flag_features(clean_readings(spark, data_dir))
    return with_flags.select(*READING_KEY, *FLAG_FEATURES)


def feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store features, ingest the feed, and return refreshed features for gauges with new rows."""
    history = create_seeded_history(spark, data_dir)
    feature_table = jobs.feature_table(spark, new_scratch_path(spark, "features"))
    jobs.refresh_features(history, feature_table)
    polls = checkpoint_dataframe(feed.parse_polls(load(spark, data_dir, "feed_polls")))
    updated_station_ids = (
        jobs.extend_history(history, polls).select("station_id").distinct()
    )
    jobs.refresh_features(history, feature_table)
    return semi_join(feature_table.read(), updated_station_ids, salt_on="ts")


def forecast_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gauge's latest 72 feature rows, used as input to its next forecast."""
    return features.get_latest_features(clean_readings(spark, data_dir))


def scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each gauge's scalers on all rows and, separately, on the training split."""
    return scaling.fit_scalers(add_reading_numbers(clean_readings(spark, data_dir)))


def features_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize features and levels using the scalers from each gauge's saved model."""
    return scaling.standardize(
        feature_matrix(spark, data_dir), current_models(spark, data_dir)
    )


def training_sequences(
    spark: SparkSession, data_dir: str, with_inputs: bool = False
) -> DataFrame:
    """Build samples with input checksums, including the 72x29 input if `with_inputs` is set."""
    sequences = samples.sequences(add_reading_numbers(clean_readings(spark, data_dir)))
    return sequences if with_inputs else sequences.drop("input")


def chrono_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each gauge's samples chronologically into train, validation and test sets."""
    return samples.chrono_split(add_reading_numbers(clean_readings(spark, data_dir)))
