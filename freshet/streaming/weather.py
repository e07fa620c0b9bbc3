"""Streaming jobs for station telemetry. Records may arrive out of order and arbitrarily late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from freshet.functions.times import hour_of
from freshet.operators import telemetry, weather
from freshet.sources.readers import stream_input
from freshet.sources.schemas import METRIC_COLUMNS, METRIC_FIELDS, TELEMETRY
from freshet.sources.tables import Table
from freshet.streaming.runner import EVERY_30_SECONDS, Pace, start

MEASUREMENTS_SCHEMA = (
    f"station_id string, seq bigint, ts timestamp_ntz, {METRIC_FIELDS}"
)
HOURLY_SCHEMA = """
    station_id string, hour_start timestamp_ntz, observations bigint, temperature_mean double,
    humidity_mean double, pressure_mean double, wind_mean double, rainfall_1h_max double,
    rainfall_24h_max double"""

_HOUR_KEY = ["station_id", "hour_start"]


def conditions_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the table of each station's current conditions."""
    return Table(
        spark, f"{output_dir}/conditions", MEASUREMENTS_SCHEMA, key=["station_id"]
    )


def hourly_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the table of hourly aggregates for charts, with one row per station and hour."""
    return Table(
        spark,
        f"{output_dir}/hourly",
        HOURLY_SCHEMA,
        key=_HOUR_KEY,
        monthly_by="hour_start",
    )


def start_conditions(
    spark: SparkSession,
    telemetry_path: str,
    output_dir: str,
    pace: Pace = EVERY_30_SECONDS,
) -> StreamingQuery:
    """Keep `conditions_table` up to date. The state store holds one observation per station."""
    table = conditions_table(spark, output_dir)
    latest_df = weather.get_latest_observations(
        _read_measurements(spark, telemetry_path, pace)
    )
    return start(
        latest_df, table.merge, f"{output_dir}/_checkpoints/conditions", pace, "update"
    )


def start_hourly(
    spark: SparkSession,
    telemetry_path: str,
    output_dir: str,
    pace: Pace = EVERY_30_SECONDS,
) -> StreamingQuery:
    """Keep `hourly_table` up to date, handling duplicates, corrections and late data.

    A correction can affect any past hour. A watermark would drop it, and unbounded state would be
    too expensive. Measurements are therefore appended to a table partitioned by month, and each
    micro-batch recomputes the hours it affects.
    """
    hourly = hourly_table(spark, output_dir)
    history = Table(
        spark, f"{output_dir}/measurements", MEASUREMENTS_SCHEMA, monthly_by="ts"
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        is_first_batch = not history.exists()
        observations_df = new_df = history.append(
            telemetry.deduplicate_observations(batch_df), tag
        )
        if not is_first_batch:
            history_df = history.read(months_of=new_df).withColumn(
                "hour_start", hour_of("ts")
            )
            affected_hours_df = new_df.select(
                "station_id", hour_of("ts").alias("hour_start")
            ).distinct()
            observations_df = telemetry.deduplicate_observations(
                history_df.join(affected_hours_df, _HOUR_KEY, "left_semi")
            )
        hourly.append(weather.summarize_hourly(observations_df), tag)

    return start(
        _read_measurements(spark, telemetry_path, pace),
        process_batch,
        f"{output_dir}/_checkpoints/hourly",
        pace,
    )


def _read_measurements(
    spark: SparkSession, telemetry_path: str, pace: Pace
) -> DataFrame:
    telemetry_df = stream_input(spark, telemetry_path, TELEMETRY, pace.files_per_batch)
    return telemetry.get_timestamped_deliveries(telemetry_df).select(
        "station_id", "seq", "ts", *METRIC_COLUMNS
    )
