"""Scalability tests for jobs running on a large station network with skewed data."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lit,
    row_number,
    spark_partition_id,
    when,
)
from freshet.operators import joins, schedule, series
from freshet.operators.features import build_feature_matrix
from freshet.operators.gauges import add_reading_numbers
from freshet.operators.requests import prefilter_telemetry, merge_requested_periods
from freshet.operators.weather import build_metric_series
from freshet.plans import features, forecasts, gauges, requests, weather
from freshet.sources.readers import load
from tests.compare import assert_same, get_formatted_plan, collect_sorted_rows

NUM_ROWS = 120_000


@pytest.fixture
def skewed(spark):
    """Return readings at one-minute intervals, with two thirds belonging to a single gauge."""
    return spark.range(NUM_ROWS).selectExpr(
        "id AS seq",
        "IF(id % 3 > 0, 'hot', string(id % 100)) AS station_id",
        "TIMESTAMP_NTZ '2024-01-01' + INTERVAL 1 MINUTE * id AS ts",
        "double(id % 7) AS level",
        "0D AS rain",
    )


@pytest.fixture
def fixed_partitions(spark):
    """Prevent AQE from coalescing the small test partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def plan_of(plans_run):
    """Return a helper that formats the executed intermediate plans, then a DataFrame's own plan."""

    def explain(df) -> str:
        plans = "\n".join([*plans_run, get_formatted_plan(df)])
        plans_run.clear()
        return plans

    return explain


def largest_task_share(df) -> float:
    sizes = [
        size
        for (size,) in collect_sorted_rows(
            df.groupBy(spark_partition_id()).count(), "count"
        )
    ]
    return max(sizes) / sum(sizes)


def test_skewed_gauge_features_are_distributed_across_partitions(skewed):
    assert largest_task_share(add_reading_numbers(skewed)) < 0.25
    assert largest_task_share(build_feature_matrix(skewed, block_rows=1024)) < 0.25


def test_high_frequency_gauge_is_partitioned_by_row_count(skewed):
    dense_df = skewed.withColumn(
        "ts", expr("TIMESTAMP_NTZ '2024-01-01' + INTERVAL 1 SECOND * seq")
    )
    numbered_df = add_reading_numbers(dense_df.withColumn("station_id", lit("hot")))
    assert largest_task_share(numbered_df) < 0.25
    assert numbered_df.where(
        f"reading_no != seq + 1 OR readings != {NUM_ROWS}"
    ).isEmpty()
    blocks_df = schedule.build_time_blocks(numbered_df, 172, 40_000)
    assert collect_sorted_rows(blocks_df.selectExpr("size(times)")) == [
        (40_000 - 171,),
        (40_000,),
        (40_000,),
    ]
    schedule_df = schedule.compute_retrain_schedule(numbered_df, block_readings=40_000)
    assert collect_sorted_rows(schedule_df, "data_count") == [
        (count,) for count in range(172, NUM_ROWS, 6 * 3600)
    ]


def test_feature_matrix_scans_readings_once(spark, small_data, plan_of):
    assert (
        plan_of(features.feature_matrix(spark, small_data)).count(
            "gauge_readings.parquet"
        )
        == 1
    )


def test_identical_timestamps_do_not_cause_partition_skew(skewed):
    constant_ts_df = skewed.selectExpr(
        "seq",
        "station_id",
        "TIMESTAMP_NTZ '2000-01-01' AS ts",
        "double(seq) AS temperature",
    )
    points_df = build_metric_series(constant_ts_df, ["temperature"])
    assert largest_task_share(points_df) < 0.3
    station_window = Window.partitionBy("station_id").orderBy("seq")
    expected_df = constant_ts_df.select(
        col("temperature").alias("metric_value"),
        row_number().over(station_window).cast("bigint").alias("point_no"),
    )
    assert_same(points_df.select("metric_value", "point_no"), expected_df)


@pytest.mark.parametrize("descending", [False, True])
def test_running_aggregates_match_window_over_full_series(skewed, descending):
    value = when(col("seq") % 5 > 0, F.hash("seq"))
    aggregates = {
        "total": series.sum_before(value),
        "least": series.min_before(value),
        "greatest": series.max_before(value),
    }
    preceding_window = Window.partitionBy("station_id").orderBy(
        desc("ts") if descending else "ts"
    )
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.select(
        "seq",
        coalesce(F.sum(value).over(preceding_window), lit(0)).alias("total"),
        F.min(value).over(preceding_window).alias("least"),
        F.max(value).over(preceding_window).alias("greatest"),
    )
    assert_same(
        series.add_running_aggregates(skewed, aggregates, descending=descending).select(
            "seq", *aggregates
        ),
        expected_df,
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_salts_hot_key_when_too_large_to_broadcast(
    spark, skewed, fixed_partitions, monkeypatch, how
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 2 * joins.NARROW_ROW_BYTES)
    facts_df = skewed.selectExpr("nullif(station_id, '3') AS station_id", "seq")
    lookup_df = spark.sql(
        "SELECT * FROM VALUES ('hot', 1), ('6', 2), ('absent', 3) t(station_id, name)"
    )
    joined_df = joins.lookup_join(facts_df, lookup_df, how=how, salt_on="seq")
    assert not joins.can_broadcast(lookup_df) and joins.can_broadcast(
        lookup_df.where("name < 3")
    )
    assert largest_task_share(joined_df) < 0.5
    assert_same(joined_df, facts_df.join(lookup_df, "station_id", how))


@pytest.mark.parametrize(
    "query",
    [
        weather.payload_metric_census,
        weather.history_point_counts,
        requests.request_preview,
        gauges.feed_parse,
        gauges.flood_episodes,
        features.feature_matrix,
        features.training_sequences,
        features.scaler_fit,
        forecasts.forecast_accuracy,
        forecasts.river_report,
    ],
)
def test_plans_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, small_data, plan_of, query
):
    plan = plan_of(query(spark, small_data))
    assert "Scan parquet" in plan
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize("query", [gauges.flood_snapshot, features.forecast_context])
def test_latest_readings_are_selected_before_shuffle(spark, small_data, plan_of, query):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(query(spark, small_data)))


def test_date_filter_is_pushed_down_and_unused_fields_are_pruned(
    spark, small_data, plan_of
):
    plan = plan_of(weather.history_point_counts(spark, small_data))
    assert "GreaterThanOrEqual(data.decoded_payload.date,2024-05-14)" in plan
    assert "data:struct<decoded_payload:struct<date:string,time:string>>>" in plan


def test_prefilter_pushes_down_only_requested_date_ranges(spark, small_data):
    rows = [
        ("a", date(2023, 7, 1), date(2023, 7, 2)),
        ("b", date(2024, 6, 1), date(2024, 6, 3)),
    ]
    rows += [("c", None, date(2024, 1, 1)), ("d", date(2024, 3, 1), date(2023, 9, 1))]
    requests_df = spark.createDataFrame(
        rows, "station_id string, start_date date, end_date date"
    )
    plan = get_formatted_plan(
        prefilter_telemetry(load(spark, small_data, "telemetry"), requests_df)
    )
    pushed_dates = re.findall(
        r"ThanOrEqual\(data.decoded_payload.date,([\d-]+)\)", plan
    )
    assert pushed_dates == ["2023-07-01", "2023-07-02", "2024-06-01", "2024-06-03"]


def test_requested_periods_over_limit_are_merged_across_shortest_gaps(spark):
    def make_period(first_month: int, last_month: int) -> tuple:
        return date(2024, first_month, 1), date(2024, last_month, 20)

    months = [(1, 3), (2, 2), (5, 5), (11, 11), (12, 12)]
    ranges_df = spark.createDataFrame(
        [make_period(*pair) for pair in months], "first date, last date"
    )
    assert merge_requested_periods(ranges_df) == [
        make_period(1, 3),
        make_period(5, 5),
        make_period(11, 11),
        make_period(12, 12),
    ]
    assert merge_requested_periods(ranges_df, most=2) == [
        make_period(1, 5),
        make_period(11, 12),
    ]
    assert merge_requested_periods(ranges_df.limit(0)) == []


def test_sample_inputs_are_built_only_on_request(spark, small_data, plan_of):
    assert "collect_list" not in plan_of(features.training_sequences(spark, small_data))
    assert "collect_list" in plan_of(
        features.training_sequences(spark, small_data, True)
    )
