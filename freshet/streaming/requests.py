"""Streaming jobs that process approval calls."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from freshet.jobs.archive import ArchiveService
from freshet.jobs.requests import RequestDesk
from freshet.operators.requests import make_export_item_finder, get_first_calls
from freshet.sources.readers import read_input, stream_input
from freshet.sources.schemas import APPROVAL_CALLS, TELEMETRY
from freshet.sources.tables import Table
from freshet.streaming.runner import EVERY_30_SECONDS, Pace, start

DELIVERIES_SCHEMA = """
    request_id string, call_id bigint, approved_at timestamp_ntz, recipient string,
    records_sent bigint, repeat_calls bigint"""


def deliveries_table(store: RequestDesk) -> Table:
    """Return the table of requests approved by the stream, with their repeat call counts."""
    return Table(
        store.spark,
        f"{store.location}/deliveries",
        DELIVERIES_SCHEMA,
        key=["request_id"],
    )


def start_approvals(
    store: RequestDesk,
    calls_path: str,
    telemetry_path: str,
    pace: Pace = EVERY_30_SECONDS,
) -> StreamingQuery:
    """Deliver each request's extract once, on its first approval call. Calls must arrive in order."""
    deliveries = deliveries_table(store)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        telemetry_df = read_input(store.spark, telemetry_path, TELEMETRY)
        approved_df = store.approve(
            batch_df, make_export_item_finder(telemetry_df), tag
        )
        # Start at -1: the micro-batch's call count includes the approving call, which isn't a repeat.
        new_deliveries_df = approved_df.selectExpr(
            "request_id",
            "call_id",
            "approved_at",
            "email AS recipient",
            "records AS records_sent",
            "-1L AS repeat_calls",
        )
        call_counts_df = get_first_calls(batch_df).select("request_id", "calls")
        affected_df = (
            deliveries.read()
            .unionByName(new_deliveries_df)
            .join(call_counts_df, "request_id")
        )
        deliveries.append(
            affected_df.withColumn("repeat_calls", expr("repeat_calls + calls")), tag
        )

    calls_df = stream_input(
        store.spark, calls_path, APPROVAL_CALLS, pace.files_per_batch
    )
    return start(
        calls_df, process_batch, f"{store.location}/_checkpoints/approvals", pace
    )


def start_archive(
    service: ArchiveService,
    telemetry_path: str,
    calls_path: str,
    pace: Pace = EVERY_30_SECONDS,
) -> StreamingQuery:
    """Archive telemetry and process approval calls. Both must arrive in timestamp order.

    `pace` rate-limits only the call files. Each micro-batch reads all available telemetry, so no
    call is processed ahead of an earlier record. Source files can be deleted once archived.
    """
    calls_df = stream_input(
        service.spark, calls_path, APPROVAL_CALLS, pace.files_per_batch
    )
    telemetry_df = stream_input(service.spark, telemetry_path, TELEMETRY)
    # Null out `extra`: each pass over a micro-batch reads all columns, and undeclared keys aren't archived.
    telemetry_df = telemetry_df.withColumn("extra", lit(None).cast("string"))

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        new_telemetry_df = batch_df.filter("seq IS NOT NULL").select(
            telemetry_df.columns
        )
        service.take(
            new_telemetry_df,
            batch_df.filter("call_id IS NOT NULL").select(calls_df.columns),
            tag,
        )

    combined_df = calls_df.unionByName(telemetry_df, allowMissingColumns=True)
    return start(
        combined_df, process_batch, f"{service.location}/_checkpoints/archive", pace
    )
