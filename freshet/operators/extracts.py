"""Render and parse CSV extracts.

Every request has its own columns. Rendering the lines with expressions lets one job write all
extracts, whereas Spark's CSV writer would need one job per distinct header.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    find_in_set,
    floor,
    format_string,
    get,
    lit,
    nullif,
    pmod,
    posexplode,
    row_number,
    sha2,
    sort_array,
    struct,
    when,
)

from freshet.functions.numbers import finite_or_null
from freshet.functions.text import (
    split_csv_fields,
    csv_quote,
    split_csv_records,
    csv_unquote,
)
from freshet.functions.times import parse_date
from freshet.operators.requests import count_items_per_request_day, extract_header
from freshet.operators.series import assign_balanced_slots
from freshet.operators.tasks import repartition_by_keys
from freshet.sources.schemas import METRICS

# Records per part when rendering or reading an extract (about 1 MB).
PART_LINES = 16_384

_SLOT_KEY = ["station_id", "date", "slot"]

# Bucketing avoids per-directory entry limits and allows parallel listing.
_NUM_BUCKETS = 64


def assign_item_slots(items: DataFrame) -> DataFrame:
    """Assign items to evenly sized slots in output line order."""
    return assign_balanced_slots(items, _line_sort_keys())


def build_extract_layout(requests: DataFrame, items: DataFrame) -> DataFrame:
    """Compute the header, item count and line offset for each request, day and slot.

    If the requests have a ``received_by`` cutoff, items received after it are excluded.
    """
    cutoff_cols = [name for name in requests.columns if name == "received_by"]
    headers = requests.select(
        "request_id", extract_header().alias("header"), *cutoff_cols
    )
    layout = count_items_per_request_day(requests, items, "slot").drop("first_arrival")
    layout = layout.join(headers, "request_id")
    if cutoff_cols:
        slots = layout.drop("items")
        received_items = items.join(slots, _SLOT_KEY).filter(
            "received_at <= received_by"
        )
        layout = received_items.groupBy(slots.columns).agg(count("*").alias("items"))
    window = Window.partitionBy("request_id").orderBy("date", "slot")
    return layout.withColumn("lines_before", F.sum("items").over(window) - col("items"))


def render_extract_parts(
    layout: DataFrame, items: DataFrame, lines_per_part: int = PART_LINES
) -> DataFrame:
    """Render the CSV ``text`` for each request and ``part``, distributing parts across tasks.

    Row numbering reuses the partitioning of the join that fans items out to their requests.
    Without a ``received_by`` cutoff, items are numbered only once, before the join.
    """

    def add_slot_position(df: DataFrame, *extra_keys: str) -> DataFrame:
        slot_window = Window.partitionBy(*_SLOT_KEY, *extra_keys).orderBy(
            *_line_sort_keys()
        )
        return df.withColumn("place", row_number().over(slot_window) - 1)

    if "received_by" in layout.columns:
        received_items = items.join(layout, _SLOT_KEY).filter(
            "received_at <= received_by"
        )
        request_items = add_slot_position(received_items, "request_id")
    else:
        request_items = add_slot_position(items).join(layout, _SLOT_KEY)
    metric_fields = [
        when(find_in_set(lit(name), "header") > 0, concat_ws("", column))
        for name, column in METRICS.items()
    ]
    record = concat_ws(",", "date", csv_quote(col("time_text")), *metric_fields)
    index = col("lines_before") + col("place")
    line = struct(index, concat(record, lit("\n")).alias("text")).alias("line")
    lines = request_items.select(
        "request_id", floor(index / lines_per_part).alias("part"), line
    )
    text = array_join(sort_array(collect_list("line"))["text"], "").alias("text")
    return (
        repartition_by_keys(lines, "request_id", "part")
        .groupBy("request_id", "part")
        .agg(text)
    )


def extract_path() -> Column:
    """Build an extract's path from the request ID, or from its hash if the ID is not path-safe."""
    request_id = col("request_id")
    is_safe = request_id.rlike(r"^[a-z0-9-]{1,60}\z")
    folder = when(is_safe, request_id).otherwise(sha2(request_id, 256))
    bucket = pmod(F.hash(request_id), lit(_NUM_BUCKETS))
    return format_string("outbox/%d/%s/%s", bucket, folder, extract_file_name())


def extract_file_name() -> Column:
    """Build an extract's file name from the request's date range."""
    start = col("start_date").cast("string")
    end = col("end_date").cast("string")
    return format_string("weather_data_%s_to_%s.csv", start, end)


def summarize_file_contents(records: DataFrame) -> DataFrame:
    """Aggregate `parse_parts` output into record and value counts and a date range per request."""
    value_count = sum(count(finite_or_null(column)) for column in METRICS.values())
    obs_date = parse_date(col("obs_date"))
    return records.groupBy("request_id", "file_name", "header").agg(
        count("*").alias("records_sent"),
        value_count.alias("values_sent"),
        F.min(obs_date).alias("first_date"),
        F.max(obs_date).alias("last_date"),
    )


def parse_parts(parts: DataFrame) -> DataFrame:
    """Parse each part's CSV ``text`` into numbered rows. Unparseable fields become null."""
    records = posexplode(split_csv_records(col("text")))
    rows = parts.select(
        "request_id", "file_name", "part", "part_lines", "header", records
    )
    rows = rows.withColumn("cells", split_csv_fields(col("col")))

    def get_field(name: str) -> Column:
        return get("cells", find_in_set(lit(name), "header") - 1)

    def null_if_empty(value: Column) -> Column:
        return nullif(value, lit(""))

    return rows.select(
        "request_id",
        expr("bigint(part) * part_lines + pos + 1 AS line_no"),
        "file_name",
        "header",
        get_field("date").alias("obs_date"),
        null_if_empty(csv_unquote(get_field("time"))).alias("obs_time"),
        *(
            null_if_empty(get_field(name)).try_cast("double").alias(column)
            for name, column in METRICS.items()
        ),
    )


def _line_sort_keys() -> tuple:
    return "date", coalesce("time_text", lit("")), "seq"
