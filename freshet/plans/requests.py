"""Queries over the data request workflow."""

from pyspark.sql import DataFrame, SparkSession

from freshet.jobs import requests as jobs
from freshet.operators import requests
from freshet.sources.readers import load, table_path
from freshet.sources.scratch import new_scratch_path


def create_seeded_request_service(
    spark: SparkSession, data_dir: str
) -> jobs.RequestDesk:
    """Create a request store in a scratch directory, seeded with the existing requests."""
    location = new_scratch_path(spark, "requests")
    return jobs.RequestDesk(
        spark, location, start_from=table_path(data_dir, "data_requests")
    )


def request_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request form and return its error messages, one per field."""
    return requests.validate_forms(load(spark, data_dir, "request_forms"))


def request_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid forms into the request store and return the new requests."""
    return jobs.ingest_forms(
        create_seeded_request_service(spark, data_dir),
        table_path(data_dir, "request_forms"),
    )


def request_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the record count, date range and header of each stored request's extract."""
    requests_df = load(spark, data_dir, "data_requests")
    return requests.preview_extracts(requests_df, load(spark, data_dir, "telemetry"))


def request_approval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the approval calls, deliver the extracts, and return each call's outcome."""
    return jobs.approve_requests(
        create_seeded_request_service(spark, data_dir),
        *_get_calls_and_telemetry_paths(data_dir)
    )


def request_export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write CSV extracts for newly approved requests and return their records."""
    return jobs.export_extracts(
        create_seeded_request_service(spark, data_dir),
        *_get_calls_and_telemetry_paths(data_dir)
    )


def request_status_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge approvals into the request table and return the previous and current statuses."""
    merged_df = jobs.merge_approvals(
        create_seeded_request_service(spark, data_dir),
        *_get_calls_and_telemetry_paths(data_dir)
    )
    return merged_df.select(
        "request_id",
        "email",
        "station_id",
        "request_timestamp",
        "previous_status",
        "status",
        "call_id",
        "approved_at",
    )


def _get_calls_and_telemetry_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "approval_calls"), table_path(data_dir, "telemetry")
