"""Write web pages to WARC files with payload deduplication, and read WARC archives."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    format_string,
    lit,
    map_from_arrays,
    octet_length,
    regexp_extract,
    sha1,
    sha2,
    substring_index,
    unhex,
    when,
)

from freshet.llm.columns import text_or_empty
from freshet.llm.warc_source import FILTER_COLUMNS, HEADER_SCHEMA, WarcDataSource
from freshet.llm.workers import limit_arrow_batch_size
from freshet.operators.joins import lookup_join
from freshet.operators.tasks import prevent_filter_pushdown
from freshet.sources.scratch import Workspace

# The standard WARC profile for a revisit record with the same payload as the record it refers to.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_RECORD_ID_TEMPLATE = "<urn:page:%s>"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def read_warc(
    spark: SparkSession,
    location: str,
    where: Column | str = "true",
    payloads: bool = True,
    **options,
) -> DataFrame:
    """Read records at `location` that match `where`. See `WarcDataSource` for columns and options.

    Spark pushes predicates in `where` on the record type or other header columns down to the
    reader, which skips the blocks of non-matching records. Pushdown of later filters is blocked:
    Spark 4.1 applies the last filters pushed into a Python source to every use of its DataFrame.
    """
    _register_data_source(spark)
    options = {"minPartitions": spark.sparkContext.defaultParallelism, **options}
    records = spark.read.load(
        location, "warc", None if payloads else HEADER_SCHEMA, **options
    )
    return prevent_filter_pushdown(records.filter(where), *FILTER_COLUMNS)


def archive_pages(
    pages: DataFrame,
    location: str,
    captured_at: str,
    min_revisit_bytes: int = 1000,
    **options,
) -> None:
    """Append one record per row of ``page_id``, ``url`` and ``html`` to a WARC directory.

    The payload is the UTF-8 encoded HTML, and `captured_at` is an ISO 8601 timestamp in UTC.
    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest ID is
    stored as a response, and its duplicates as revisit records that refer to it. Only digests are
    shuffled to find duplicates. The lookup table of duplicate payloads is broadcast if its row
    count is small; otherwise a salted join is used.

    Null HTML becomes an empty payload, and a null URL becomes ``about:blank``. A page with a null
    ID is always stored as a response. Duplicate rows produce duplicate records, and other columns
    are ignored. Empty input leaves an empty directory.
    """
    html = text_or_empty("html")
    payload = col("payload")
    length = col("length")
    can_deduplicate = (length >= min_revisit_bytes) & col("page_id").isNotNull()
    # Take the length before casting to binary so that the filter does not copy every page.
    df = pages.select(
        "page_id",
        "url",
        html.cast("binary").alias("payload"),
        octet_length(html).alias("length"),
    )
    df = df.withColumn("content", when(can_deduplicate, unhex(sha2(payload, 256))))
    by_digest = df.filter(can_deduplicate).groupBy("content")
    digest_stats = by_digest.agg(
        F.max("page_id").alias("original"), count("*").alias("pages")
    )

    is_revisit = coalesce(col("page_id") != col("original"), lit(False))
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": format_string(_RECORD_ID_TEMPLATE, "page_id"),
        "WARC-Date": lit(captured_at),
        "WARC-Target-URI": coalesce("url", lit("about:blank")),
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1(payload)),
        "WARC-Refers-To": when(
            is_revisit, format_string(_RECORD_ID_TEMPLATE, "original")
        ),
        "WARC-Profile": when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
        "Payload-Length": length.cast("string"),
        "Content-Type": lit("application/http; msgtype=response"),
    }
    http_header = format_string(_HTTP_HEADER_TEMPLATE, length).cast("binary")
    _register_data_source(pages.sparkSession)
    limit_arrow_batch_size(pages.sparkSession)
    with Workspace(pages.sparkSession, "originals") as workspace:
        originals = workspace.table(digest_stats.filter("pages > 1").drop("pages"))
        records = lookup_join(
            df, originals, "content", "left", salt_on="page_id"
        ).select(
            map_from_arrays(lit(list(headers)), array(*headers.values())).alias(
                "headers"
            ),
            when(is_revisit, http_header)
            .otherwise(concat(http_header, payload))
            .alias("block"),
        )
        records.write.format("warc").options(**options).mode("append").save(location)


def list_archived_pages(spark: SparkSession, location: str) -> DataFrame:
    """List the pages written by `archive_pages`, one row per record.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest`` (hex SHA-1),
    ``record_type``, ``refers_to`` (a page ID) and ``url``. Size and digest are computed from the
    stored payload for responses, and read from the headers for revisits.
    """

    def list_records(
        record_type: str, size: Column, digest: Column, payloads: bool
    ) -> DataFrame:
        return read_warc(
            spark, location, col("record_type") == record_type, payloads
        ).select(
            _page_id("record_id").alias("page_id"),
            size.cast("long").alias("payload_bytes"),
            digest.alias("payload_digest"),
            "record_type",
            _page_id("refers_to").alias("refers_to"),
            col("target_uri").alias("url"),
        )

    payload_cols = octet_length("payload"), sha1("payload")
    header_cols = col("headers")["payload-length"], substring_index(
        "payload_digest", ":", -1
    )
    responses = list_records("response", *payload_cols, payloads=True)
    return responses.union(list_records("revisit", *header_cols, payloads=False))


def _page_id(record_id_col: str) -> Column:
    return regexp_extract(record_id_col, _RECORD_ID_TEMPLATE % "(.*)", 1).try_cast(
        "long"
    )


def _register_data_source(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
