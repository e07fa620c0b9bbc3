"""Flatten nested station telemetry into observations.

An *item* is one message in the station store, identified by ``seq``; the export may deliver it
several times. An *observation* is a deduplicated item with a parseable date and time. A station may
also *resend* an observation with the same timestamp, a new ``seq`` and possibly corrected values.
"""

from collections.abc import Iterable, Mapping
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    split,
    struct,
    to_json,
    when,
)

from freshet.functions.json_text import extend_object, extract_numeric_members
from freshet.functions.numbers import finite_or_null
from freshet.functions.text import station_key
from freshet.functions.times import add_hours, parse_timestamp
from freshet.operators.tasks import (
    prevent_filter_pushdown,
    repartition_bounded,
    deduplicate_by_key,
)
from freshet.sources.schemas import METRIC_COLUMNS, METRICS, PAYLOAD_KEYS

PAYLOAD = "data.decoded_payload"
OBSERVATION_COLUMNS = ("seq", "station_id", "ts", "received_at", *METRIC_COLUMNS)
LATE_AFTER_HOURS = 1


def flatten(telemetry: DataFrame) -> DataFrame:
    """Flatten to one row per delivery. ``ts`` is null if the device date or time is unparseable."""
    date_text = col(f"{PAYLOAD}.date")
    time_text = col(f"{PAYLOAD}.time")
    return telemetry.select(
        "seq",
        station_key("device_id").alias("station_id"),
        parse_timestamp(concat(date_text, lit(" "), time_text), " ").alias("ts"),
        "received_at",
        *(
            finite_or_null(f"{PAYLOAD}.{name}").alias(column)
            for name, column in METRICS.items()
        ),
        "extra",
        date_text.alias("date_text"),
        time_text.alias("time_text"),
        isnotnull(PAYLOAD).alias("has_payload"),
    )


def get_timestamped_deliveries(telemetry: DataFrame) -> DataFrame:
    """Return all deliveries with a valid timestamp. Use only where duplicates have no effect."""
    deliveries = flatten(telemetry).select(*OBSERVATION_COLUMNS, "extra")
    return prevent_filter_pushdown(deliveries, "ts").filter("ts IS NOT NULL")


def observations(
    telemetry: DataFrame,
    with_extra: bool = False,
    layout: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return deduplicated items with a valid timestamp, keeping all resent observations.

    If a table `layout` is given, the result is range-partitioned to match it.
    """
    # Duplicates match in every column. Keying on the string columns lets Spark use hash
    # aggregation instead of sort aggregation.
    extra_cols = ["extra"] if with_extra else []
    deliveries = flatten(telemetry).select(*OBSERVATION_COLUMNS, *extra_cols)
    items = deduplicate_by_key(deliveries, ["seq", "station_id", *extra_cols], layout)
    return prevent_filter_pushdown(items, "ts").filter("ts IS NOT NULL")


def deduplicate_observations(deliveries: DataFrame) -> DataFrame:
    """Keep the latest observation by ``seq`` for each station and timestamp."""
    keys = ("station_id", "ts")
    partitioned_df = repartition_bounded(deliveries, *keys)
    return partitioned_df.groupBy(*keys).agg(
        F.max("seq").alias("seq"),
        *(expr(f"max_by({column}, seq) AS {column}") for column in METRIC_COLUMNS),
    )


def is_in_date_range(start: Column | str, end: Column | str) -> Column:
    """Check whether a raw item's date is between two ISO date strings, inclusive.

    Valid dates sort lexicographically, and comparing the stored string enables row group skipping.
    """
    return col(f"{PAYLOAD}.date").between(start, end)


def filter_by_periods(
    telemetry: DataFrame, periods: Iterable[tuple[date, date]]
) -> DataFrame:
    """Keep raw items dated within any of the inclusive ``(start, end)`` periods."""
    predicates = (
        is_in_date_range(start.isoformat(), end.isoformat()) for start, end in periods
    )
    return telemetry.filter(reduce(or_, predicates, lit(False)))


def filter_by_date_range(telemetry: DataFrame, start: date, end: date) -> DataFrame:
    """Keep raw items dated from `start` to `end`, inclusive."""
    return filter_by_periods(telemetry, [(start, end)])


def filter_last_days(telemetry: DataFrame, today: date, days: int) -> DataFrame:
    """Keep raw items from the last `days` calendar days, up to and including `today`."""
    if days < 1:
        raise ValueError(f"days must be at least 1, not {days}")
    return filter_by_date_range(telemetry, today - timedelta(days=days - 1), today)


def filter_by_station(telemetry: DataFrame, station_id: str) -> DataFrame:
    """Keep one station's raw items, ignoring padding in either ID."""
    return telemetry.filter(station_key("device_id") == station_key(lit(station_id)))


def payload_numbers() -> Column:
    """Return an observation's declared and extra fields as an array of ``(key, value)`` structs.

    The value is null if the field is not a finite number.
    """
    declared_fields = (
        f"struct('{name}' AS key, {column} AS value)"
        for name, column in METRICS.items()
    )
    extra_fields = coalesce(
        extract_numeric_members(col("extra"), PAYLOAD_KEYS), array()
    )
    return concat(expr(f"array({', '.join(declared_fields)})"), extra_fields)


def payload_json() -> Column:
    """Serialize an observation's full payload as a JSON object with the device's field names."""
    date_and_time = split(col("ts").cast("string"), " ")
    declared_fields = struct(
        date_and_time[0].alias("date"),
        date_and_time[1].alias("time"),
        *(col(column).alias(name) for name, column in METRICS.items()),
    )
    declared_json = to_json(declared_fields, {"ignoreNullFields": "true"})
    return extend_object(declared_json, col("extra"), PAYLOAD_KEYS)


def get_unparseable_items(telemetry: DataFrame) -> DataFrame:
    """Return deduplicated raw items without a parseable timestamp, with the failure ``reason``."""
    date_text = col(f"{PAYLOAD}.date")
    time_text = col(f"{PAYLOAD}.time")

    def is_unparseable(time_col: Column) -> Column:
        return parse_timestamp(concat(date_text, lit(" "), time_col), " ").isNull()

    reason = (
        when(isnull(PAYLOAD), "no_payload")
        .when(is_unparseable(lit("00:00:00")), "unreadable_date")
        .otherwise("unreadable_time")
    )
    invalid_deliveries = telemetry.filter(is_unparseable(time_text))
    return invalid_deliveries.dropDuplicates(["seq"]).withColumn("reason", reason)


def build_quality_report(telemetry: DataFrame) -> DataFrame:
    """Summarize data quality per station: duplicates, parse failures, resends and late arrivals."""
    has_timestamp = isnotnull("ts")
    flagged_deliveries = flatten(telemetry).select(
        "station_id",
        "ts",
        "seq",
        "has_payload",
        (col("received_at") > add_hours(col("ts"), LATE_AFTER_HOURS)).alias("is_late"),
        expr(" OR ".join(f"{column} IS NULL" for column in METRIC_COLUMNS)).alias(
            "has_holes"
        ),
    )
    items = flagged_deliveries.groupBy(*flagged_deliveries.columns).count()
    # Also group items without a timestamp by seq to avoid skew on the null key.
    timestamp_stats = items.groupBy(
        "station_id", "ts", when(~has_timestamp, col("seq"))
    ).agg(
        F.sum("count").alias("deliveries"),
        count("*").alias("distinct_items"),
        count_if(~col("has_payload")).alias("no_payload"),
        count_if(col("has_payload") & ~has_timestamp).alias("unreadable_time"),
        count("ts").alias("observations"),
        greatest(count("ts") - 1, lit(0)).alias("resent"),
        count_if("is_late").alias("late"),
        count_if(has_timestamp & col("has_holes")).alias("incomplete"),
    )
    count_cols = timestamp_stats.columns[3:]
    return timestamp_stats.groupBy("station_id").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
