"""Data requests: validate forms, compute extract sizes and apply approvals.

A request specifies a station and a date range. Its *items* are that station's telemetry items
whose payload date is parseable and within the range, regardless of the payload time.
"""

from collections.abc import Callable, Mapping
from datetime import date
from heapq import nlargest
from itertools import accumulate, batched, chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_size,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    format_string,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    regexp_replace,
    sha2,
    struct,
    trunc,
    when,
)

from freshet.functions.numbers import zero_if_null
from freshet.functions.text import station_key
from freshet.functions.times import parse_date
from freshet.operators.joins import can_broadcast, lookup_join, salted_join
from freshet.operators.tasks import deduplicate_by_key
from freshet.operators.telemetry import PAYLOAD, flatten, filter_by_periods
from freshet.sources.schemas import METRIC_COLUMNS, METRICS
from freshet.sources.scratch import checkpoint_dataframe

PENDING = "pending"
APPROVED = "approved"

# Returns all items for the given requests, and may include additional items.
ItemFinder = Callable[[DataFrame], DataFrame]

# Maximum number of date ranges in a telemetry scan filter.
MAX_SCAN_PERIODS = 32

# User-facing validation messages for the request form.
EMAIL_REQUIRED = "Email is required"
START_REQUIRED = "Start date is required"
END_REQUIRED = "End date is required"
END_BEFORE_START = "End date must be after start date"
PURPOSE_REQUIRED = "Purpose is required"
STATION_REQUIRED = "Station is required"


def validate_forms(forms: DataFrame) -> DataFrame:
    """Validate each form, reporting at most one error per field. Whitespace counts as non-empty."""
    errors = _field_errors()
    validated_forms = forms.select(
        "form_id", *(error.alias(name) for name, error in errors.items())
    )
    return validated_forms.select(
        "form_id", coalesce(*errors).isNull().alias("is_valid"), *errors
    )


def add_validation_errors(forms: DataFrame) -> DataFrame:
    """Add an ``errors`` array listing the failures that prevent a form from becoming a request."""
    station_error = when(isnull("station_id"), STATION_REQUIRED)
    errors = array_compact(array(*_field_errors().values(), station_error))
    return forms.withColumn("errors", errors)


def create_pending_requests(accepted_forms: DataFrame) -> DataFrame:
    """Convert forms to pending requests. IDs are submission hashes, so are stable across reruns."""
    digest = sha2(concat_ws("|", "form_id", "submitted_at", "email"), 256)
    request_id = regexp_replace(
        digest, "^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
    )
    return accepted_forms.select(
        "form_id",
        request_id.alias("request_id"),
        "email",
        coalesce("organization", lit("N/A")).alias("organization"),
        parse_date(col("start_date")).alias("start_date"),
        parse_date(col("end_date")).alias("end_date"),
        "station_id",
        "data_parameters",
        "purpose",
        col("submitted_at").alias("request_timestamp"),
        lit(PENDING).alias("status"),
    )


def build_approval_notices(requests: DataFrame) -> DataFrame:
    """Build one message per request asking the administrator to approve it."""
    summary = format_string(
        "%s (%s) asks for %s from station %s, %s to %s.",
        "email",
        "organization",
        extract_header(),
        "station_id",
        col("start_date").cast("string"),
        col("end_date").cast("string"),
    )
    return requests.select(
        "request_id",
        col("request_timestamp").alias("created_at"),
        summary.alias("message"),
    )


def extract_header() -> Column:
    """Build a request's CSV header: date, time, then the requested metrics in payload order.

    An empty or null list selects all metrics. Unknown names are ignored.
    """
    requested_metrics = col("data_parameters")
    all_metrics = lit(list(METRICS))
    selected_metrics = when(
        array_size(requested_metrics) > 0,
        array_intersect(all_metrics, requested_metrics),
    )
    return concat_ws(
        ",", lit("date"), lit("time"), selected_metrics.otherwise(all_metrics)
    )


def prefilter_telemetry(telemetry: DataFrame, requests: DataFrame) -> DataFrame:
    """Filter out raw telemetry that cannot match any request before it is shuffled."""
    ranges = get_requested_ranges(requests)
    filtered_telemetry = filter_by_periods(telemetry, merge_requested_periods(ranges))
    payload_date = parse_date(col(f"{PAYLOAD}.date"))
    return filter_to_requested_spans(
        filtered_telemetry, ranges, station_key("device_id"), payload_date
    )


def make_export_item_finder(telemetry: DataFrame) -> ItemFinder:
    """Return an `ItemFinder` that reads from a raw telemetry export."""
    return lambda requests: get_dated_items(prefilter_telemetry(telemetry, requests))


def get_requested_ranges(requests: DataFrame) -> DataFrame:
    """Return the station key (``wanted``), ``first`` and ``last`` date of each non-empty range."""
    ranges = requests.filter("start_date <= end_date").select(
        station_key("station_id").alias("wanted"),
        greatest("start_date", expr("DATE '0001-01-01'")).alias("first"),
        least("end_date", expr("DATE '9999-12-31'")).alias("last"),
    )
    return ranges.filter("first <= last")


def filter_to_requested_spans(
    df: DataFrame, ranges: DataFrame, station_col: Column, date_col: Column
) -> DataFrame:
    """Keep each requested station's rows between its earliest and latest requested dates.

    If there are too many stations to broadcast, return `df` unfiltered.
    """
    spans = ranges.groupBy("wanted").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    if not can_broadcast(spans):
        return df
    join_condition = (station_col == col("wanted")) & date_col.between(
        col("first"), col("last")
    )
    return df.join(broadcast(spans), join_condition, "semi")


def merge_requested_periods(
    ranges: DataFrame, most: int = MAX_SCAN_PERIODS
) -> list[tuple[date, date]]:
    """Merge the date ranges into no more than `most` disjoint periods that cover them all.

    Ranges are first aggregated by start month, which bounds the rows collected to the driver.
    If too many periods remain, those separated by the shortest gaps are merged.
    """
    monthly_ranges = ranges.groupBy(trunc("first", "month")).agg(
        F.min("first"), F.max("last")
    )
    spans = sorted((start, end) for _, start, end in monthly_ranges.collect())
    starts = [start for start, _ in spans]
    ends = list(accumulate((end for _, end in spans), max))
    gaps = [
        (end, start) for end, start in zip(ends, starts[1:]) if (start - end).days > 1
    ]
    largest_gaps = sorted(nlargest(most - 1, gaps, key=lambda gap: gap[1] - gap[0]))
    return list(batched(chain(starts[:1], *largest_gaps, ends[-1:]), 2))


def items(
    telemetry: DataFrame, layout: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return deduplicated items with the columns an extract needs. ``date`` is null if unparseable.

    If a table `layout` is given, the result is range-partitioned to match it.
    """
    deliveries = flatten(telemetry).select(
        "station_id",
        parse_date(col("date_text")).alias("date"),
        "seq",
        "time_text",
        "received_at",
        *METRIC_COLUMNS,
    )
    return deduplicate_by_key(deliveries, ["seq", "station_id", "time_text"], layout)


def get_dated_items(telemetry: DataFrame) -> DataFrame:
    """Return the deduplicated items that have a parseable date."""
    return items(telemetry).filter("date IS NOT NULL")


def count_items_per_request_day(
    requests: DataFrame, items: DataFrame, *extra_keys: str
) -> DataFrame:
    """Compute the ``items`` count and ``first_arrival`` per request, day and `extra_keys`.

    Items are pre-aggregated by station and day before the date range filter, so a request costs
    at most one comparison per calendar day, regardless of its station's data volume.
    """
    daily_counts = items.groupBy("station_id", "date", *extra_keys).agg(
        count("*").alias("items"), F.min("received_at").alias("first_arrival")
    )
    ranges = requests.select(
        "request_id",
        station_key("station_id").alias("station_id"),
        "start_date",
        "end_date",
    )
    return (
        salted_join(ranges, daily_counts, "station_id", salt_on="request_id")
        .filter("date BETWEEN start_date AND end_date")
        .select("request_id", *daily_counts.columns)
    )


def compute_extract_sizes(requests: DataFrame, items: DataFrame) -> DataFrame:
    """Compute the item count, date range and earliest arrival time for each request with items."""
    daily_counts = count_items_per_request_day(requests, items)
    return daily_counts.groupBy("request_id").agg(
        F.sum("items").alias("records"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min("first_arrival").alias("first_arrival"),
    )


def preview_extracts(requests: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Summarize each request's extract without building it."""
    extract_sizes = compute_extract_sizes(requests, get_dated_items(telemetry))
    return requests.join(extract_sizes, "request_id", "left").select(
        "request_id",
        "status",
        zero_if_null("records").alias("records"),
        "first_date",
        "last_date",
        extract_header().alias("header"),
    )


def get_first_calls(calls: DataFrame) -> DataFrame:
    """Return the first approval link call and the total call count for each request ID."""
    return (
        calls.filter(_is_non_empty("request_id"))
        .groupBy("request_id")
        .agg(
            F.min("call_id").alias("call_id"),
            min_by("called_at", "call_id").alias("approved_at"),
            count("*").alias("calls"),
        )
    )


def get_approval_candidates(requests: DataFrame, calls: DataFrame) -> DataFrame:
    """Return unapproved requests that have an approval call, provisionally marked as approved.

    Final approval also requires items to send; a request without any keeps its original status.
    """
    return (
        requests.filter(col("status") != APPROVED)
        .drop("call_id", "approved_at")
        .join(get_first_calls(calls), "request_id")
        .withColumn("status", lit(APPROVED))
    )


def get_approved_requests(
    requests: DataFrame, calls: DataFrame, telemetry: DataFrame
) -> DataFrame:
    """Return the requests approved by `calls`, each with its ``records`` count."""
    candidates = checkpoint_dataframe(get_approval_candidates(requests, calls))
    return candidates.join(
        compute_extract_sizes(
            candidates, make_export_item_finder(telemetry)(candidates)
        ),
        "request_id",
    )


def approve_when_data_available(
    candidates: DataFrame, calls: DataFrame, items: DataFrame
) -> DataFrame:
    """Approve each candidate on its first call made at or after its first item's arrival.

    `candidates` comes from `get_approval_candidates`. Calls are ordered by time, then by ID.
    ``received_by`` limits the extract to the items received by the approval time.
    """
    arrivals = checkpoint_dataframe(
        compute_extract_sizes(candidates, items).select("request_id", "first_arrival")
    )
    first_call = F.min(struct("called_at", "call_id"))
    approving_calls = (
        lookup_join(calls, arrivals, "request_id", salt_on="call_id")
        .filter("called_at >= first_arrival")
        .groupBy("request_id")
        .agg(
            first_call["call_id"].alias("call_id"),
            first_call["called_at"].alias("approved_at"),
        )
    )
    approved_requests = candidates.drop("call_id", "approved_at").join(
        approving_calls, "request_id"
    )
    return approved_requests.withColumn("received_by", col("approved_at"))


def resolve_calls_in_time_order(calls: DataFrame, requests: DataFrame) -> DataFrame:
    """Add ``outcome`` and ``recipient`` to each call, given `requests` with approvals applied."""
    request_states = requests.selectExpr(
        "request_id", "status", "email", "approved_at", "call_id AS approving_call"
    )
    is_approving_call = col("call_id") == col("approving_call")
    is_before_approval = col("called_at") < col("approved_at")
    was_approved = (col("status") == APPROVED) & ~is_before_approval.eqNullSafe(True)
    return lookup_join(
        calls, request_states, "request_id", "left", salt_on="call_id"
    ).select(
        *calls.columns,
        _classify_outcome(is_approving_call, was_approved).alias("outcome"),
        when(is_approving_call, col("email")).alias("recipient"),
    )


def get_call_outcomes(
    calls: DataFrame, requests: DataFrame, approved_requests: DataFrame
) -> DataFrame:
    """Return each call's outcome, given the prior state of `requests` and those newly approved."""
    request_states = requests.select("request_id", "status", "email").join(
        approved_requests.select(
            "request_id", col("call_id").alias("approving_call"), "records"
        ),
        "request_id",
        "left",
    )
    is_approving_call = col("call_id") == col("approving_call")
    outcome = _classify_outcome(
        is_approving_call, (col("status") == APPROVED) | isnotnull("approving_call")
    )
    return lookup_join(
        calls, request_states, "request_id", "left", salt_on="call_id"
    ).select(
        "call_id",
        "request_id",
        outcome.alias("outcome"),
        when(is_approving_call, col("records")).alias("records_sent"),
        when(is_approving_call, col("email")).alias("recipient"),
    )


def _classify_outcome(is_approving_call: Column, was_approved: Column) -> Column:
    return (
        when(~_is_non_empty("request_id"), "missing_id")
        .when(isnull("status"), "not_found")
        .when(is_approving_call, APPROVED)
        .when(was_approved, "already_approved")
        .otherwise("no_data")
    )


def _field_errors() -> dict[str, Column]:
    start = parse_date(col("start_date"))
    end = parse_date(col("end_date"))
    return {
        "email_error": when(~_is_non_empty("email"), EMAIL_REQUIRED),
        "start_date_error": when(start.isNull(), START_REQUIRED),
        "end_date_error": when(end.isNull(), END_REQUIRED).when(
            start > end, END_BEFORE_START
        ),
        "purpose_error": when(~_is_non_empty("purpose"), PURPOSE_REQUIRED),
    }


def _is_non_empty(col_name: str) -> Column:
    return isnotnull(col_name) & (col(col_name) != "")
