"""Tests that telemetry is aggregated in tasks of bounded size and written with a single shuffle."""

import re

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from freshet.jobs.archive import Archive
from freshet.operators import tasks
from freshet.plans import weather
from freshet.sources.readers import load, table_path
from freshet.sources.schemas import METRICS
from tests.compare import get_formatted_plan

ITEMS, DELIVERIES, TASK_ROWS = 1200, 2400, 100


@pytest.fixture
def export(spark, tmp_path, monkeypatch) -> str:
    """Write synthetic telemetry for one station: one item per minute, each delivered twice."""
    monkeypatch.setattr(tasks, "TASK_ROWS", TASK_ROWS, raising=False)
    time_expr = "format_string('%02d:%02d:00', seq DIV 60, seq % 60) AS time"
    metric_exprs = ", ".join(f"double(seq) AS {name}" for name in METRICS)
    df = spark.range(DELIVERIES, numPartitions=1).selectExpr(f"id % {ITEMS} AS seq")
    df.selectExpr(
        "seq",
        "'mast' AS device_id",
        "TIMESTAMP_NTZ '2024-06-12' AS received_at",
        f"struct(struct('2024-06-11' AS date, {time_expr}, {metric_exprs}) AS decoded_payload) AS data",
        "'{}' AS extra",
    ).write.parquet(table_path(tmp_path, "telemetry"))
    return str(tmp_path)


@pytest.fixture
def shuffles_before_sorts(spark, monkeypatch) -> list[int]:
    """Record the number of shuffles in the plan at each ``sortWithinPartitions`` call."""
    shuffle_counts = []
    df_class = type(spark.range(1))
    original_sort = df_class.sortWithinPartitions

    def spy_sort(df, *sort_cols):
        shuffle_counts.append(
            len(re.findall(r"\(\d+\) Exchange", get_formatted_plan(df)))
        )
        return original_sort(df, *sort_cols)

    monkeypatch.setattr(df_class, "sortWithinPartitions", spy_sort)
    return shuffle_counts


def test_loaded_observations_are_shuffled_once(spark, export, shuffles_before_sorts):
    assert weather.telemetry_load(spark, export).count() == ITEMS
    assert shuffles_before_sorts == [1]


def count_first_shuffle_tasks(plan: str) -> int:
    """Return the first shuffle's partition count, asserting that no aggregation precedes it."""
    before_shuffle, after_shuffle = re.split(r"\(\d+\) Exchange", plan, maxsplit=1)
    assert not re.search(r"\(\d+\) \w*Aggregate", before_shuffle)
    return int(re.search(r"partitioning\(.*, (\d+)\)", after_shuffle)[1])


def test_load_deduplicates_in_bounded_tasks(spark, export, plans_run):
    assert weather.telemetry_load(spark, export).count() == ITEMS
    assert count_first_shuffle_tasks(plans_run[-1]) >= DELIVERIES / TASK_ROWS


def test_initial_archive_write_shuffles_once_without_staging(
    spark, export, plans_run, shuffles_before_sorts
):
    archive = Archive(spark, f"{export}/archive")
    telemetry_df = load(spark, export, "telemetry")
    assert archive.add(telemetry_df.filter("seq < 700")).count() == 700
    assert len(plans_run) == 1 and shuffles_before_sorts == [1]
    assert archive.add(telemetry_df).count() == ITEMS - 700
    assert sorted(row.seq for row in archive.items.read().collect()) == list(
        range(ITEMS)
    )


def test_history_deduplicates_in_bounded_tasks(spark, export, plans_run):
    assert weather.weather_history(spark, export).count() == ITEMS * len(METRICS)
    assert count_first_shuffle_tasks(plans_run[0]) >= DELIVERIES / TASK_ROWS


def test_history_is_numbered_and_sorted_in_bounded_tasks(spark, export, plans_run):
    history_df = weather.weather_history(spark, export).filter("metric = 'humidity'")
    assert {(row.point_no, row.seq) for row in history_df.collect()} == set(
        enumerate(range(ITEMS), 1)
    )
    for plan in (plans_run[0], plans_run[-1]):
        (num_partitions,) = re.findall(r"rangepartitioning\(.*, (\d+)\)", plan)
        assert int(num_partitions) >= ITEMS / TASK_ROWS


def test_metric_census_deduplicates_in_bounded_tasks(spark, export):
    census_df = weather.payload_metric_census(spark, export)
    assert (
        count_first_shuffle_tasks(get_formatted_plan(census_df))
        >= DELIVERIES / TASK_ROWS
    )
    assert [row.points for row in census_df.collect()] == [ITEMS] * len(METRICS)


def test_metric_census_aggregates_few_stations_per_partition(
    spark, export, monkeypatch
):
    num_stations = 60
    network_dir = f"{export}/network"
    station_partitions = []
    telemetry_df = load(spark, export, "telemetry")
    network_df = telemetry_df.withColumn(
        "device_id", expr(f"concat('mast-', seq % {num_stations})")
    )
    network_df.write.parquet(table_path(network_dir, "telemetry"))
    original_metric_census = weather.weather.metric_census

    def spy_metric_census(observations):
        station_partitions.extend(
            observations.select("station_id", spark_partition_id()).collect()
        )
        return original_metric_census(observations)

    monkeypatch.setattr(weather.weather, "metric_census", spy_metric_census)
    point_counts = [
        row.points
        for row in weather.payload_metric_census(spark, network_dir).collect()
    ]
    assert point_counts == [ITEMS // num_stations] * num_stations * len(METRICS)
    assert len(set(station_partitions)) < num_stations + len(
        {partition_id for _, partition_id in station_partitions}
    )


def test_percentiles_deduplicate_in_bounded_tasks(spark, export):
    percentiles_df = weather.weather_percentiles_approx(spark, export)
    assert (
        count_first_shuffle_tasks(get_formatted_plan(percentiles_df))
        >= DELIVERIES / TASK_ROWS
    )
    assert [row.points for row in percentiles_df.collect()] == [ITEMS] * (
        len(METRICS) - 1
    )
