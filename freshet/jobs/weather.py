"""Jobs that load station telemetry and publish the data for the weather pages."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, rtrim, struct, to_json

from freshet.operators import telemetry, weather
from freshet.sources.readers import read_input
from freshet.sources.schemas import METRIC_COLUMNS, METRIC_FIELDS, TELEMETRY
from freshet.sources.scratch import checkpoint_dataframe
from freshet.sources.tables import Table, document_table

OBSERVATIONS_SCHEMA = f"""
    seq bigint, station_id string, ts timestamp_ntz, received_at timestamp_ntz, {METRIC_FIELDS},
    extra string"""

HISTORY_POINTS_SCHEMA = """
    station_id string, point_no bigint, seq bigint, timestamp string, metrics map<string, double>"""


class NoDataError(LookupError):
    """Raised when an explicitly requested station has no data in the requested period."""


def observation_table(spark: SparkSession, output_path: str) -> Table:
    """Return the flattened observations table that `load_telemetry` writes under `output_path`."""
    # Small Parquet pages let a single-station read skip most of a file.
    options = {"parquet.page.row.count.limit": "2000"}
    return Table(
        spark,
        f"{output_path}/observations",
        OBSERVATIONS_SCHEMA,
        monthly_by="ts",
        options=options,
    )


def quarantine_table(spark: SparkSession, output_path: str) -> Table:
    """Return the table of raw items that `load_telemetry` could not parse, with failure reasons."""
    return Table(spark, f"{output_path}/quarantine", f"{TELEMETRY}, reason string")


def load_telemetry(
    spark: SparkSession,
    export_path: str,
    output_path: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Load a nested station export (Parquet or JSON lines) into a flat observations table.

    Items without a parseable timestamp are quarantined. Items that are already stored are skipped,
    so exports may overlap and reruns are idempotent. Returns the full table.
    """
    raw_df = read_input(spark, export_path, TELEMETRY, file_format)
    table = observation_table(spark, output_path)
    table.verify()
    quarantine_table(spark, output_path).append_missing(
        telemetry.get_unparseable_items(raw_df), ["seq"]
    )
    observations = telemetry.observations(raw_df, with_extra=True, layout=table.layout)
    table.append_missing(observations, ["seq"], arranged=True)
    return table.read()


def publish_conditions(
    spark: SparkSession, export_path: str, output_path: str
) -> DataFrame:
    """Publish each station's latest payload as one JSON document per line.

    Returns the latest observations, with the payload in the ``document`` column.
    """
    deliveries = telemetry.get_timestamped_deliveries(
        read_input(spark, export_path, TELEMETRY)
    )
    latest = weather.get_latest_observations(deliveries.drop("received_at"))
    document = telemetry.payload_json().alias("document")
    conditions = checkpoint_dataframe(
        latest.select("station_id", "seq", "ts", *METRIC_COLUMNS, document)
    )
    json_prefix = rtrim(to_json(struct("station_id")), lit("}"))
    json_line = concat(json_prefix, lit(',"payload":'), "document", lit("}"))
    document_table(spark, output_path).replace(
        conditions.select(json_line.alias("document"))
    )
    return conditions


def publish_history(
    spark: SparkSession,
    export_path: str,
    output_path: str,
    today: date,
    days: int = 3,
    station: str | None = None,
) -> DataFrame:
    """Publish the last `days` calendar days for one or all stations as time-ordered JSON lines.

    Returns the points read back from the output. Raises `NoDataError` if `station` is given and
    has no data in that period.
    """
    raw_df = telemetry.filter_last_days(
        read_input(spark, export_path, TELEMETRY), today, days
    )
    if station is not None:
        raw_df = telemetry.filter_by_station(raw_df, station)
    observations = telemetry.observations(
        raw_df, with_extra=True, layout=weather.history_layout()
    )
    if station is not None and observations.isEmpty():
        raise NoDataError(
            f"Station {station!r} has no data in the {days} days up to {today}"
        )
    points = weather.history_points(observations, arranged=True)
    return Table(spark, output_path, HISTORY_POINTS_SCHEMA, file_format="json").replace(
        points
    )
