"""Data request workflow: form ingestion, administrator approval and extract delivery.

This module does not send email. A mailer reads the ``notices`` and ``manifest`` tables, and picks
up each extract as a single CSV file under ``outbox``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from freshet.operators import extracts, requests
from freshet.operators.joins import lookup_join
from freshet.operators.requests import ItemFinder, make_export_item_finder
from freshet.sources import outbox, schemas
from freshet.sources.readers import read_input
from freshet.sources.scratch import checkpoint_dataframe
from freshet.sources.tables import Table

REQUESTS_SCHEMA = f"{schemas.DATA_REQUESTS}, form_id bigint, call_id bigint, approved_at timestamp_ntz"
REJECTED_FORMS_SCHEMA = f"{schemas.REQUEST_FORMS}, errors array<string>"
NOTIFICATIONS_SCHEMA = "request_id string, created_at timestamp_ntz, message string"
MANIFEST_SCHEMA = """
    request_id string, recipient string, file_name string, records bigint, path string,
    offsets array<bigint>, part_lines int"""

_LISTING_BYTES = 600


class RequestDesk:
    """The request workflow's tables, stored under one location.

    `start_from` is a Parquet path of existing requests used to bootstrap a new store.
    """

    def __init__(
        self, spark: SparkSession, location: str, start_from: str | None = None
    ):
        self.spark, self.location = spark, location
        self.requests = Table(
            spark, f"{location}/requests", REQUESTS_SCHEMA, key=["request_id"]
        )
        self.rejected_forms = Table(
            spark, f"{location}/rejected_forms", REJECTED_FORMS_SCHEMA
        )
        self.notices = Table(spark, f"{location}/notices", NOTIFICATIONS_SCHEMA)
        self.manifest = Table(
            spark, f"{location}/manifest", MANIFEST_SCHEMA, key=["request_id"]
        )
        self.requests.verify()
        if start_from:
            self.requests.start_with(
                read_input(spark, start_from, schemas.DATA_REQUESTS)
            )

    def write_extracts(
        self,
        requests_df: DataFrame,
        find_items: ItemFinder,
        part_lines: int = extracts.PART_LINES,
    ) -> None:
        """Write an extract for each request with matching items, then add it to the manifest.

        Lines are sorted and rendered in parallel parts, which are then streamed into one file. An
        extract is committed only once it is in the manifest, where new entries supersede old ones.
        """
        items_df = extracts.assign_item_slots(find_items(requests_df))
        layout_df = checkpoint_dataframe(
            extracts.build_extract_layout(requests_df, items_df)
        )
        counts_df = layout_df.groupBy("request_id", "header").agg(
            F.sum("items").alias("records")
        )
        manifest_df = checkpoint_dataframe(
            requests_df.join(counts_df, "request_id").select(
                *counts_df.columns,
                col("email").alias("recipient"),
                extracts.extract_file_name().alias("file_name"),
                extracts.extract_path().alias("path"),
                lit(part_lines).alias("part_lines"),
            )
        )
        parts_df = extracts.render_extract_parts(layout_df, items_df, part_lines)
        parts_df = lookup_join(
            parts_df,
            manifest_df,
            "request_id",
            salt_on="part",
            row_bytes=_LISTING_BYTES,
        )
        self.manifest.write(
            outbox.write_files(parts_df, self.location).join(
                manifest_df, "path", "left"
            )
        )

    def read_extracts(self, requests_df: DataFrame | None = None) -> DataFrame:
        """Read the records in delivered extracts, optionally only those for `requests_df`."""
        manifest_df = self.manifest.read().drop("recipient", "records")
        if requests_df is not None:
            manifest_df = manifest_df.join(requests_df, "request_id", "left_semi")
        return extracts.parse_parts(outbox.read_files(manifest_df, self.location))

    def approve(
        self, calls_df: DataFrame, find_items: ItemFinder, tag: str = ""
    ) -> DataFrame:
        """Approve each request with matching items on its first call; see `deliver_and_approve`."""
        candidates_df = checkpoint_dataframe(
            requests.get_approval_candidates(self.requests.read(), calls_df)
        )
        return self.deliver_and_approve(candidates_df, find_items, tag)

    def deliver_and_approve(
        self, candidates_df: DataFrame, find_items: ItemFinder, tag: str = ""
    ) -> DataFrame:
        """Deliver the extracts, then mark their requests as approved and return those rows.

        A request that is in the manifest but not approved was interrupted between the two steps.
        It is approved without being redelivered.
        """
        undelivered_df = candidates_df.join(
            self.manifest.read(), "request_id", "left_anti"
        )
        if not undelivered_df.isEmpty():
            self.write_extracts(undelivered_df, find_items)
        delivered_df = self.manifest.read().select("request_id", "records")
        approved_df = self.requests.append(
            candidates_df.join(delivered_df, "request_id", "left_semi"), tag
        )
        return approved_df.join(delivered_df, "request_id")


def ingest_forms(store: RequestDesk, forms_path: str) -> DataFrame:
    """Store valid forms as pending requests with one notification each, and quarantine the rest.

    Returns all stored requests that came from a form.
    """
    validated_df = requests.add_validation_errors(
        read_input(store.spark, forms_path, schemas.REQUEST_FORMS)
    )
    pending_df = requests.create_pending_requests(
        validated_df.filter("size(errors) = 0")
    )
    store.rejected_forms.append_missing(
        validated_df.filter("size(errors) > 0"), ["form_id"]
    )
    store.requests.append_missing(pending_df, ["request_id"])
    store.notices.append_missing(
        requests.build_approval_notices(pending_df), ["request_id"]
    )
    return (
        store.requests.read().filter("form_id IS NOT NULL").select(*pending_df.columns)
    )


def approve_requests(
    store: RequestDesk, calls_path: str, telemetry_path: str
) -> DataFrame:
    """Apply approval calls in order, delivering each extract once. Returns each call's outcome."""
    calls_df, telemetry_df = _read_inputs(store, calls_path, telemetry_path)
    existing_df = store.requests.read()
    return requests.get_call_outcomes(
        calls_df,
        existing_df,
        store.approve(calls_df, make_export_item_finder(telemetry_df)),
    )


def export_extracts(
    store: RequestDesk, calls_path: str, telemetry_path: str
) -> DataFrame:
    """Write or rewrite the extract for every unapproved request that has an approval call.

    Request statuses are unchanged. Returns the records of all extracts, read back from the files.
    """
    calls_df, telemetry_df = _read_inputs(store, calls_path, telemetry_path)
    candidates_df = checkpoint_dataframe(
        requests.get_approval_candidates(store.requests.read(), calls_df)
    )
    store.write_extracts(candidates_df, make_export_item_finder(telemetry_df))
    return store.read_extracts()


def merge_approvals(
    store: RequestDesk, calls_path: str, telemetry_path: str
) -> DataFrame:
    """Merge approvals into a new snapshot of the request table, without writing extracts.

    Returns every request with its ``previous_status``.
    """
    calls_df, telemetry_df = _read_inputs(store, calls_path, telemetry_path)
    existing_df = store.requests.read()
    approved_df = checkpoint_dataframe(
        requests.get_approved_requests(existing_df, calls_df, telemetry_df).select(
            *existing_df.columns
        )
    )
    merged_df = store.requests.replace(
        existing_df.join(approved_df, "request_id", "left_anti").unionByName(
            approved_df
        )
    )
    return merged_df.join(
        existing_df.selectExpr("request_id", "status AS previous_status"), "request_id"
    )


def _read_inputs(
    store: RequestDesk, calls_path: str, telemetry_path: str
) -> tuple[DataFrame, DataFrame]:
    return (
        read_input(store.spark, calls_path, schemas.APPROVAL_CALLS),
        read_input(store.spark, telemetry_path, schemas.TELEMETRY),
    )
