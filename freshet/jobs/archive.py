"""Extract service: archives incoming telemetry and serves approved requests from the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from freshet.jobs.requests import RequestDesk
from freshet.operators import extracts, requests
from freshet.sources.schemas import METRIC_FIELDS
from freshet.sources.scratch import checkpoint_dataframe
from freshet.sources.tables import Table

ITEMS_SCHEMA = f"""
    station_id string, date date, seq bigint, time_text string, received_at timestamp_ntz,
    {METRIC_FIELDS}"""
RESPONSES_SCHEMA = """
    call_id bigint, request_id string, outcome string, recipient string, called_at timestamp_ntz"""


class Archive:
    """Deduplicated history of all telemetry items, partitioned by event month and station.

    An item does not need a parseable time to appear in an extract. Items with an unparseable date
    are also stored, with a null ``date``, but never match a request.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.items = Table(
            spark, f"{location}/items", ITEMS_SCHEMA, monthly_by="date", by_station=True
        )
        self.items.verify()

    def add(self, telemetry: DataFrame, tag: str = "") -> DataFrame:
        """Append and return new items, scanning only the affected partitions for duplicates."""
        items_df = requests.items(telemetry, self.items.layout)
        # Only the duplicate check reads the items repeatedly, and an empty archive skips it.
        items_df = checkpoint_dataframe(items_df) if self.items.exists() else items_df
        return self.items.append_missing(items_df, ["seq"], tag, arranged=True)

    def items_for(self, requests_df: DataFrame) -> DataFrame:
        """Read candidate items for the given requests, pruning to their months and buckets."""
        ranges_df = checkpoint_dataframe(requests.get_requested_ranges(requests_df))
        stations_df = ranges_df.selectExpr("wanted AS station_id")
        items_df = self.items.read(
            stations_of=stations_df, periods=requests.merge_requested_periods(ranges_df)
        )
        return requests.filter_to_requested_spans(
            items_df, ranges_df, col("station_id"), col("date")
        )


class ArchiveService:
    """A telemetry archive, a request store and a table of call responses under one location.

    `start_from` is a Parquet path of existing requests used to bootstrap a new service.
    """

    def __init__(
        self, spark: SparkSession, location: str, start_from: str | None = None
    ):
        self.spark, self.location = spark, location
        self.archive = Archive(spark, location)
        self.desk = RequestDesk(spark, location, start_from)
        self.answers = Table(
            spark, f"{location}/answers", RESPONSES_SCHEMA, monthly_by="called_at"
        )

    def take(
        self,
        telemetry: DataFrame | None = None,
        calls: DataFrame | None = None,
        tag: str = "",
    ) -> None:
        """Archive new telemetry, then process new approval calls. Both inputs are optional.

        A call sees items received at or before its timestamp, in this batch or an earlier one, so
        results do not depend on batch boundaries as long as batches arrive in time order.
        Replaying a completed or interrupted batch is idempotent: nothing is stored or delivered
        twice.
        """
        if telemetry is not None and not telemetry.isEmpty():
            self.archive.add(telemetry, tag)
        # Streaming batches mix calls with telemetry, so checkpoint to filter the calls only once.
        if calls is not None and not (calls := checkpoint_dataframe(calls)).isEmpty():
            self._answer(calls, tag)

    def report(self) -> DataFrame:
        """Return each call's response, with its delivered file summary and late item count."""
        approvals_df = self.answers.read().filter(col("outcome") == requests.APPROVED)
        fulfilled_df = checkpoint_dataframe(
            self.desk.requests.read().join(approvals_df, "request_id", "left_semi")
        )
        archived_counts_df = requests.compute_extract_sizes(
            fulfilled_df, self.archive.items_for(fulfilled_df)
        )
        sent_counts_df = self.desk.manifest.read().selectExpr(
            "request_id", "records AS sent"
        )
        late_counts_df = archived_counts_df.join(sent_counts_df, "request_id")
        late_counts_df = late_counts_df.selectExpr(
            "request_id", "records - sent AS later_items"
        )
        file_stats_df = extracts.summarize_file_contents(
            self.desk.read_extracts(fulfilled_df)
        ).join(late_counts_df, "request_id")
        call_stats_df = approvals_df.select("call_id", "request_id").join(
            file_stats_df, "request_id"
        )
        responses_df = self.answers.read().drop("called_at")
        return responses_df.join(call_stats_df.drop("request_id"), "call_id", "left")

    def growing_tables(self) -> list[Table]:
        """Return the tables that each input batch appends to."""
        return [
            self.archive.items,
            self.answers,
            self.desk.requests,
            self.desk.manifest,
        ]

    def _answer(self, calls: DataFrame, tag: str) -> None:
        store = self.desk
        candidates_df = checkpoint_dataframe(
            requests.get_approval_candidates(store.requests.read(), calls)
        )
        if not candidates_df.isEmpty():
            items_df = checkpoint_dataframe(self.archive.items_for(candidates_df))
            approved_df = requests.approve_when_data_available(
                candidates_df, calls, items_df
            )
            store.deliver_and_approve(
                checkpoint_dataframe(approved_df), lambda requests_df: items_df, tag
            )
        responses_df = checkpoint_dataframe(
            requests.resolve_calls_in_time_order(calls, store.requests.read())
        )
        self.answers.append_missing(responses_df, ["call_id"], tag)
