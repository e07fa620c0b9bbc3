"""Queries over the water level feed and gauge histories."""

from pyspark.sql import DataFrame, SparkSession

from freshet.jobs import gauges as jobs
from freshet.operators import features, feed, floods, gauge_csv, gauges, hydrology
from freshet.operators.series import get_latest_n_rows
from freshet.sources.readers import load, table_path
from freshet.sources.scratch import checkpoint_dataframe, new_scratch_path
from freshet.sources.tables import Table


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored readings, cleaned and deduplicated by gauge and timestamp."""
    return gauges.clean_readings(load(spark, data_dir, "gauge_readings"))


def create_seeded_history(spark: SparkSession, data_dir: str) -> Table:
    """Create a history table seeded with the stored readings."""
    history_path = new_scratch_path(spark, "history")
    return jobs.open_history(
        spark, history_path, table_path(data_dir, "gauge_readings")
    )


def feed_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all entries from parseable responses, with normalized timestamps and values."""
    return feed.entries(_load_parsed_polls(spark, data_dir)).drop("problem")


def feed_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each feed entry is eligible for ingestion, with the reason."""
    parsed_polls = checkpoint_dataframe(_load_parsed_polls(spark, data_dir))
    return feed.admission(parsed_polls, clean_readings(spark, data_dir))


def feed_newest_two(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two latest level readings from the feed for each gauge."""
    latest_readings = get_latest_n_rows(
        feed.first_arrivals(_load_parsed_polls(spark, data_dir)), 2
    )
    return latest_readings.select("station_id", "recency", "ts", "level", "poll_id")


def feed_first_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each response's first entry like the legacy reader, to compare with full ingestion."""
    return feed.first_entries(_load_parsed_polls(spark, data_dir))


def feed_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings for which the feed reported conflicting levels."""
    return feed.revisions(_load_parsed_polls(spark, data_dir))


def feed_poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize poll outcomes and received data per gauge and day."""
    parsed_polls = checkpoint_dataframe(_load_parsed_polls(spark, data_dir))
    return feed.poll_health(parsed_polls, clean_readings(spark, data_dir))


def gauge_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed into the stored history and return the full history."""
    output_dir = new_scratch_path(spark, "ingest")
    polls_path = table_path(data_dir, "feed_polls")
    readings_path = table_path(data_dir, "gauge_readings")
    jobs.ingest_feed(
        spark, polls_path, f"{output_dir}/history", output_dir, start_from=readings_path
    )
    history = jobs.history_table(spark, f"{output_dir}/history").read()
    return history.select("station_id", "ts", "level", "rain", "rain_ts", "origin")


def gauge_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the history, keeping the latest values, and return the changes."""
    history = create_seeded_history(spark, data_dir)
    return jobs.merge_corrections(history, table_path(data_dir, "feed_polls"))


def gauge_csv_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the uploaded CSV files and return the successfully parsed records."""
    return jobs.import_csv(
        load(spark, data_dir, "gauge_files"), new_scratch_path(spark, "csv")
    )


def gauge_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing columns or record counts for each uploaded CSV file."""
    return gauge_csv.file_report(load(spark, data_dir, "gauge_files"))


def gauge_csv_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the history from the uploaded CSV files and return the inserted readings."""
    files = load(spark, data_dir, "gauge_files")
    return jobs.backfill_from_csv(
        create_seeded_history(spark, data_dir), files
    ).selectExpr(
        "station_id",
        "ts",
        "level",
        "rain",
        "rain_ts",
        "source_id AS file_id",
        "source_row AS record_no",
    )


def gauge_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gauge's readings, deduplicated by timestamp and numbered in order."""
    numbered = gauges.add_reading_numbers(clean_readings(spark, data_dir))
    return numbered.select(
        "station_id", "ts", "reading_no", "seq", "level", "rain", "rain_ts"
    )


def gauge_dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gauge's raw row counts and most recently stored level and rainfall."""
    return gauges.summarize_dataset(load(spark, data_dir, "gauge_readings"))


def gauge_series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, time span, value range and latest reading of each cleaned series."""
    return gauges.profile_series(clean_readings(spark, data_dir))


def gauge_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in gauge histories, where row-based feature windows span extra time."""
    return gauges.find_gaps(clean_readings(spark, data_dir))


def gauge_stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each gauge's level last changed and whether its sensor appears stuck."""
    return hydrology.detect_flatlined_levels(clean_readings(spark, data_dir))


def gauge_alert_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each stored level using both the dashboard and forecast alert thresholds."""
    return floods.classify_alert_levels(load(spark, data_dir, "gauge_readings"))


def level_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate water level percentiles for each gauge."""
    return gauges.estimate_level_percentiles(clean_readings(spark, data_dir))


def flood_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gauge's latest level, recent rise, recent rainfall and alert."""
    return floods.build_flood_snapshot(clean_readings(spark, data_dir))


def flood_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous periods in which a gauge's level was above normal."""
    return floods.detect_flood_episodes(clean_readings(spark, data_dir))


def monsoon_rain_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize monsoon and non-monsoon rainfall and high water per gauge and year."""
    return features.summarize_seasons(clean_readings(spark, data_dir))


def rain_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each river's rainfall response: lag in hours and rise in metres per mm of rain."""
    return hydrology.estimate_rain_response(
        gauges.deduplicate_readings(load(spark, data_dir, "gauge_readings"))
    )


def _load_parsed_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.parse_polls(load(spark, data_dir, "feed_polls"))
