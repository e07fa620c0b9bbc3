"""Test WARC round trips, third-party files, filter pushdown and corrupt file handling."""

import gzip
import hashlib
import io
import random
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from freshet.llm.queries import page_archive
from freshet.llm.warc import archive_pages, list_archived_pages, read_warc
from freshet.llm.warc_records import encode_record, read_records
from freshet.llm.warc_source import WarcReader, WarcWriter
from tests.llm.support import EDGE_CASE_TEXTS, get_executed_plan

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = "2024-06-12T12:00:00Z"

# Synthetic third-party crawler records, including a folded header and a WARC record in a payload.
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nNote: one\r\n two\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n",
    b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI: http://a.example/\r\n"
    b"Content-Type: application/http\r\nContent-Length: 31\r\n\r\n"
    b"HTTP/1.1 200 OK\r\n\r\nWARC/1.0\r\n\r\n\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: request\r\nWARC-Target-URI: http://b.example/\r\n"
    b"Content-Length: 0\r\n\r\n\r\n\r\n",
]


def compute_expected_records(pages) -> list[tuple]:
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    max_id_by_payload = {payload: page_id for page_id, payload in sorted(payloads)}
    return sorted(
        (page_id, len(payload), hashlib.sha1(payload).hexdigest())
        + (
            ("revisit", max_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        for page_id, payload in payloads
        for is_revisit in [
            len(payload) >= 1000 and page_id != max_id_by_payload[payload]
        ]
    )


@pytest.fixture(scope="module")
def foreign_folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("foreign")
    (folder / "plain.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    (folder / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS))
    )
    (folder / "whole.warc.gz").write_bytes(gzip.compress(b"".join(THIRD_PARTY_RECORDS)))
    (folder / "empty.warc").touch()
    (folder / "notes.txt").write_text("not an archive")
    return str(folder)


def test_edge_case_pages_round_trip_with_revisits(spark, tmp_path, no_broadcasts):
    texts = [
        *EDGE_CASE_TEXTS,
        *["é" * 500, "a" * 999, "\r\n\r\nWARC/1.1\r\n"] * 2,
        "big " * 2_000_000,
    ]
    texts += ["crowd " * 200] * 40
    urls = [None, "http://a.example/\r\nWARC-Type: forged", "http://é.example/"]
    pages = [(n - 3, urls[n % 3], html) for n, html in enumerate(texts)]
    pages += [pages[-1], pages[-2]]
    pages_df = spark.createDataFrame([*pages, (None, None, texts[-1])], PAGES_SCHEMA)
    pages_df = pages_df.selectExpr("*", "'x' AS payload", "'x' AS original")
    archive_pages(pages_df, str(tmp_path), CAPTURED_AT, fileBytes=2000)

    null_id_row, *rows = (
        list_archived_pages(spark, str(tmp_path)).orderBy("page_id").collect()
    )
    assert [row[:5] for row in rows] == compute_expected_records(pages)
    assert (null_id_row.page_id, null_id_row.record_type) == (None, "response")
    files = list(tmp_path.iterdir())
    assert len(files) > 8 and all(
        gzip.decompress(f.read_bytes())[:8] == b"WARC/1.1" for f in files
    )


def test_page_archive_handles_sample_data_and_empty_input(spark, medium_data, tmp_path):
    page_columns = pq.read_table(f"{medium_data}/pages.parquet").to_pydict().values()
    rows = page_archive(spark, medium_data).orderBy("page_id").collect()
    assert [row[:5] for row in rows] == compute_expected_records(
        list(zip(*page_columns))
    )

    spark.createDataFrame([], PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert page_archive(spark, str(tmp_path)).count() == 0


def test_reads_third_party_files(spark, foreign_folder):
    records_df = read_warc(spark, foreign_folder).selectExpr(
        "record_type", "headers.note", "payload"
    )
    expected = [("request", None, b""), ("response", None, b"WARC/1.0\r\n\r\n")]
    expected += [("warcinfo", "one two", b"hi")]
    assert records_df.orderBy("record_type").collect() == [
        row for row in expected for _ in range(3)
    ]


@pytest.mark.parametrize(
    ("condition", "types", "is_pushed"),
    [
        (
            "record_type IN ('request', 'warcinfo') AND content_length > 1",
            ["warcinfo"],
            True,
        ),
        ("NOT startswith(target_uri, 'http://a')", ["request"], True),
        ("target_uri IS NULL OR length(payload) > 5", ["response", "warcinfo"], False),
    ],
)
def test_header_filters_are_pushed_down(
    spark, foreign_folder, condition, types, is_pushed
):
    records_df = read_warc(spark, foreign_folder, condition)
    assert sorted(row.record_type for row in records_df.collect()) == sorted(types * 3)
    assert ("Filter " not in get_executed_plan(records_df)) == is_pushed


def test_dataframe_is_reusable_with_different_filters(spark, foreign_folder):
    records_df = read_warc(spark, foreign_folder)
    requests_df = records_df.filter("record_type = 'request'")
    assert (
        requests_df.count(),
        records_df.count(),
        requests_df.union(records_df).count(),
    ) == (3, 9, 12)


def test_skipped_payloads_are_not_decompressed():
    skipped_record = encode_record(
        {"WARC-Type": "resource"}, random.Random(15).randbytes(50_000)
    )
    # Corrupt the record after its headers, so reading only fails if the block is decompressed.
    archive = (
        skipped_record[:-20_000]
        + bytes(20_000)
        + encode_record({"WARC-Type": "response"}, b"ok")
    )
    responses = read_records(
        io.BytesIO(archive), lambda h: h["warc-type"] == "response", True
    )
    assert [block for _, block in responses] == [b"ok"]
    assert len(list(read_records(io.BytesIO(archive), bool, with_blocks=False))) == 2
    with pytest.raises(Exception, match="decompressing"):
        list(read_records(io.BytesIO(archive), bool, with_blocks=True))


def test_each_file_is_packed_into_one_partition_by_size(tmp_path):
    for index, size in enumerate([900, 60, 50, 40, 30, 0]):
        (tmp_path / f"{index}.warc").write_bytes(bytes(size))
    reader = WarcReader(StructType(), {"path": str(tmp_path), "partitionBytes": "100"})
    partition_files = [
        [split.path[-6] for split in partition.value]
        for partition in reader.partitions()
    ]
    assert partition_files == [["0"], ["1"], ["2", "3"], ["4", "5"]]


@pytest.mark.parametrize(
    ("pack", "can_be_cut"),
    [
        (b"".join, True),
        (
            lambda members: b"".join(
                gzip.compress(gzip.decompress(m)) for m in members
            ),
            True,
        ),
        (
            lambda members: b"".join(
                gzip.compress(gzip.decompress(m), 0) for m in members
            ),
            True,
        ),
        (lambda members: gzip.compress(gzip.decompress(b"".join(members)), 0), False),
    ],
)
def test_byte_ranges_read_each_record_once_with_nested_archives(pack, can_be_cut):
    rng = random.Random(16)
    nested_records = [
        encode_record({"WARC-Type": "inner"}, rng.randbytes(3000)) for _ in range(50)
    ]
    blocks = [rng.randbytes(rng.choice([0, 40, 9000])) for _ in range(30)]
    blocks[10], blocks[20], blocks[-1] = (
        b"".join(nested_records),
        rng.randbytes(300_000),
        nested_records[0],
    )
    members = [encode_record({"WARC-Type": "resource"}, block) for block in blocks]
    archive = pack(members)
    assert nested_records[0] in archive

    offsets_near_boundary = [len(members[0]) + shift for shift in range(-3, 4)]
    for split_offsets in (
        offsets_near_boundary,
        range(1, len(archive), 7919),
        [len(archive) - 3200],
    ):
        ranges = pairwise([0, *split_offsets, len(archive)])
        splits = [
            list(read_records(io.BytesIO(archive), bool, True, *bounds))
            for bounds in ranges
        ]
        assert [block for split in splits for _, block in split] == blocks
        assert len(split_offsets) == 1 or any(splits[1:]) == can_be_cut


def test_large_file_is_split_across_partitions(spark, tmp_path):
    rng = random.Random(17)
    members = [
        encode_record({"WARC-Record-ID": str(n)}, rng.randbytes(2000))
        for n in range(400)
    ]
    (tmp_path / "large.warc.gz").write_bytes(b"".join(members))
    (tmp_path / "empty.warc.gz").touch()
    records_df = read_warc(spark, str(tmp_path), payloads=False, partitionBytes=100_000)
    record_ids, partition_ids = zip(
        *records_df.select("record_id", spark_partition_id()).collect()
    )
    assert sorted(map(int, record_ids)) == list(range(400))
    assert max(map(partition_ids.count, partition_ids)) <= 50


@pytest.mark.parametrize(
    "pack", [bytes, gzip.compress, lambda _: encode_record({}, b"x" * 99) * 3]
)
def test_truncated_file_fails_unless_ignoring_corrupt_files(tmp_path, pack):
    (tmp_path / "cut.warc").write_bytes(pack(b"".join(THIRD_PARTY_RECORDS))[:-12])

    def count_records(**options) -> int:
        reader = WarcReader(
            StructType().add("file", "string"), {"path": str(tmp_path), **options}
        )
        (partition,) = reader.partitions()
        return sum(map(len, reader.read(partition)))

    assert count_records(ignoreCorruptFiles="true") == 2
    with pytest.raises(ValueError, match="cut.warc is damaged"):
        count_records()


def test_only_committed_task_attempt_is_published(tmp_path):
    headers = pa.array([[("WARC-Type", "resource")]], pa.map_(pa.string(), pa.string()))
    batch = pa.record_batch({"headers": headers, "block": [b"x"]})
    writer = WarcWriter(str(tmp_path), 99)
    writer.write(iter([batch]))
    writer.commit([writer.write(iter([batch]))])
    assert len(list(tmp_path.glob("*.warc.gz"))) == 1


def test_aborted_write_removes_only_its_own_temp_files(tmp_path):
    headers = pa.array([[("WARC-Type", "resource")]], pa.map_(pa.string(), pa.string()))
    batch = pa.record_batch({"headers": headers, "block": [b"x"]})
    failing_writer, concurrent_writer = (
        WarcWriter(str(tmp_path), 99) for _ in range(2)
    )
    failing_writer.write(iter([batch]))
    commit_message = concurrent_writer.write(iter([batch]))
    failing_writer.abort([None])
    assert [str(path) for path in tmp_path.iterdir()] == commit_message.paths


def test_oversized_header_line_is_rejected_not_truncated(tmp_path):
    headers = b"WARC/1.1\r\nNote: " + b"x" * 2**24 + b"\r\nContent-Length: 0\r\n"
    (tmp_path / "long.warc").write_bytes(headers + b"\r\n" * 3)
    reader = WarcReader(StructType().add("file", "string"), {"path": str(tmp_path)})
    with pytest.raises(ValueError, match="long.warc is damaged"):
        list(reader.read(*reader.partitions()))
