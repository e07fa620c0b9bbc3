"""Tests for output tables, table maintenance jobs and the scratch directory."""

from datetime import date, datetime
from pathlib import Path
from unittest.mock import Mock

import pytest

from freshet.sources import scratch, tables
from freshet.sources.tables import SchemaError, Table
from tests.compare import count_scanned_files, collect_sorted_rows

SCHEMA = "id int, value string"
MAY = datetime(2024, 5, 31, 23)
JUNE = datetime(2024, 6, 1)
LATE_JUNE = datetime(2024, 6, 20)


@pytest.fixture
def frame(spark):
    def make_df(*rows: tuple):
        values = ", ".join(map(repr, rows))
        return spark.sql(f"SELECT * FROM VALUES {values} AS t(id, value)")

    return make_df


@pytest.fixture
def times(spark):
    def make_df(*timestamps: datetime | None):
        values = ", ".join(f"('{ts}')" for ts in timestamps)
        return spark.sql(
            f"SELECT try_cast(col1 AS timestamp_ntz) AS ts FROM VALUES {values}"
        )

    return make_df


@pytest.fixture
def monthly(spark, tmp_path):
    return Table(spark, str(tmp_path), "ts timestamp_ntz", monthly_by="ts")


def test_table_without_writes_is_empty(spark, tmp_path):
    table = Table(spark, str(tmp_path / "new"), SCHEMA)
    assert not table.exists()
    assert table.read().dtypes == [("id", "int"), ("value", "string")]
    assert table.read().isEmpty()


def test_writes_upsert_by_key(spark, tmp_path, frame):
    table = Table(spark, str(tmp_path), SCHEMA, key=["id"])
    table.append(frame((1, "a"), (2, "a"), (3, "a")))
    table.append(frame((2, "b"), (3, "b")))
    table.append(frame((3, "c"), (4, "c")))
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "b"), (3, "c"), (4, "c")]
    table.merge(frame((1, "d")))
    assert collect_sorted_rows(table.read()) == [(1, "d"), (2, "b"), (3, "c"), (4, "c")]
    assert len(tables.list_unused_dirs(spark, table.path)) == 3


def test_append_is_idempotent_per_tag(spark, tmp_path, frame):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.append(frame((1, "first")), "batch-1")
    assert collect_sorted_rows(table.append(frame((1, "again")), "batch-1")) == [
        (1, "first")
    ]
    table.append(frame((2, "other")), "batch-11")
    assert collect_sorted_rows(table.read()) == [(1, "first"), (2, "other")]
    assert collect_sorted_rows(
        spark.read.parquet(table.path), "id", "value"
    ) == collect_sorted_rows(table.read())


def test_failed_write_leaves_table_unchanged(spark, tmp_path, frame):
    table = Table(spark, str(tmp_path), SCHEMA)
    original_df = table.append(frame((1, "kept")))
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(
            spark.range(1).selectExpr(
                "1 AS id", "string(raise_error('disk on fire')) value"
            )
        )
    assert collect_sorted_rows(table.read()) == [(1, "kept")]
    table.replace(frame((2, "new")))
    assert collect_sorted_rows(table.read()) == [(2, "new")]
    assert collect_sorted_rows(original_df) == [(1, "kept")]


@pytest.mark.parametrize(
    "write, cut_off",
    [
        (Table.append, tables.Batch(2, tag="batch")),
        (Table.log, tables.Batch(0, tag="batch-0")),
    ],
)
def test_files_without_success_marker_are_ignored(
    spark, tmp_path, frame, write, cut_off
):
    table = Table(spark, str(tmp_path), SCHEMA)
    write(table, frame((1, "kept")), "first")
    no_marker_writer = frame((2, "cut off")).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    no_marker_writer.parquet(str(tmp_path / cut_off.folder))
    for value in ("retried", "replayed"):
        write(table, frame((2, value)), "batch")
    assert collect_sorted_rows(table.read()) == [(1, "kept"), (2, "retried")]


def test_writer_limits_retained_snapshots_and_expires_only_its_own(
    spark, tmp_path, frame, monkeypatch
):
    def write_success_marker(table, df, batch):
        Path(table.path, batch.folder).mkdir()
        Path(table.path, batch.folder, "_SUCCESS").touch()

    previous_run_df = Table(spark, str(tmp_path), SCHEMA).replace(frame((0, "earlier")))
    table = Table(spark, str(tmp_path), SCHEMA)
    df = frame((1, "a"))
    dir_counts = {}
    monkeypatch.setattr(Table, "save", write_success_marker)
    for batch_no in range(1, 201):
        table.write(df, f"batch-{batch_no}", tables.REPLACE)
        dir_counts[batch_no] = len(list(tmp_path.iterdir()))
    assert dir_counts[200] == dir_counts[10] == 1 + tables.NUM_RETAINED_SNAPSHOTS
    assert [batch.tag for batch in table.batches()] == ["batch-200"]
    assert collect_sorted_rows(previous_run_df) == [(0, "earlier")]


def test_read_by_month_prunes_other_partitions(monthly, times):
    monthly.append(times(MAY, JUNE, None))
    late_june_df = times(LATE_JUNE)
    assert collect_sorted_rows(monthly.read(months_of=late_june_df)) == [(JUNE,)]
    assert count_scanned_files(monthly.read(months_of=late_june_df)) == 1
    assert collect_sorted_rows(monthly.read(months_of=late_june_df.limit(0))) == []
    assert collect_sorted_rows(monthly.read(months_of=times(None))) == [(None,)]
    assert collect_sorted_rows(
        monthly.read(periods=[(date(2024, 5, 31), date(2024, 5, 31))])
    ) == [(MAY,)]
    assert collect_sorted_rows(monthly.read(periods=[(date.min, date.max)])) == [
        (MAY,),
        (JUNE,),
    ]
    monthly.append(late_june_df.limit(0))
    monthly.verify()


def test_verify_rejects_incompatible_schema_or_layout(spark, tmp_path, frame):
    Table(spark, str(tmp_path / "other"), SCHEMA).append(frame((1, "a")))
    frame((1, "a")).write.parquet(str(tmp_path / "plain"))
    (tmp_path / "file").write_text("id,level\n")
    for name in ("other", "plain", "file"):
        with pytest.raises(SchemaError):
            Table(spark, str(tmp_path / name), "id int, level double").verify()


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path, second_path = (scratch.new_scratch_path(spark, "job") for _ in range(2))
    assert first_path != second_path
    assert Path(first_path).parent == Path(scratch.get_checkpoint_dir(spark))


def test_cluster_requires_configured_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(mock_spark)
