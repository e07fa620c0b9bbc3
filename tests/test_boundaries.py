"""Boundary tests for each rule, using synthetic rows and hand-calculated expected results."""

from datetime import date, datetime, timedelta

import pytest
from freshet.plans import DEFAULT_AS_OF as NOW
from freshet.plans import forecasts, gauges, weather
from tests.brute_force import HOUR
from tests.compare import assert_rows, collect_sorted_rows
from tests.odd_tables import make_feed_body, write_tables

TICK = timedelta(microseconds=1)
DAY = NOW.date()


def at(hour: float) -> datetime:
    return datetime(2024, 6, 12) + hour * HOUR


def make_reading_rows(**series: list[tuple]) -> list[tuple]:
    """Build ``gauge_readings`` rows from each gauge's ``(ts, level)`` pairs."""
    rows = [
        (station, *pair, None, None)
        for station, pairs in series.items()
        for pair in pairs
    ]
    return [(seq, *row) for seq, row in enumerate(rows)]


def make_prediction_rows(*runs: tuple) -> list[tuple]:
    """Build ``stored_forecasts`` rows from ``(station, run_ts, start_level, values)`` tuples."""
    rows = [
        (station, run_ts, hour, value, run_ts, start_level)
        for station, run_ts, start_level, values in runs
        for hour, value in enumerate(values, 1)
    ]
    return [(seq, *row) for seq, row in enumerate(rows)]


def test_flood_episodes_start_at_three_metres_and_can_be_open_ended(spark, tmp_path):
    levels = [2.999, 3, 4, 4, 2.999, 3.999, 1, 5]
    series = [(at(hour), level) for hour, level in enumerate(levels)]
    data_dir = write_tables(tmp_path, gauge_readings=make_reading_rows(g=series))
    assert collect_sorted_rows(gauges.flood_episodes(spark, data_dir)) == [
        ("g", at(1), at(3), at(4), 3, 4, at(2), "warning"),
        ("g", at(5), at(5), at(6), 1, 3.999, at(5), "watch"),
        ("g", at(7), at(7), None, 1, 5, at(7), "critical"),
    ]


def test_interval_of_exactly_one_hour_is_not_a_gap(spark, tmp_path):
    series = [
        (at(0), 1),
        (at(1), 2),
        (at(2) + TICK, 3),
        (at(3), None),
        (at(4) + TICK, 4),
    ]
    gaps_df = gauges.gauge_gaps(
        spark, write_tables(tmp_path, gauge_readings=make_reading_rows(g=series))
    )
    expected = [
        ("g", at(1), at(2) + TICK, 1, 2, 3),
        ("g", at(2) + TICK, at(4) + TICK, 2, 3, 4),
    ]
    assert_rows(gaps_df, expected)


def test_forecast_is_due_after_exactly_six_hours(spark, tmp_path):
    runs = [
        ("due", at(6), 6),
        ("soon", at(6) + TICK, 6),
        ("later", at(1), 6),
        ("later", at(10), 6),
    ]
    data_dir = write_tables(
        tmp_path, forecast_runs=runs, gauge_readings=make_reading_rows(new=[(NOW, 1)])
    )
    actual_df = forecasts.forecast_due(spark, data_dir).select(
        "station_id", "is_due", "hours_left"
    )
    expected = [
        ("due", True, 0),
        ("soon", False, 0),
        ("later", False, 4),
        ("new", True, 0),
    ]
    assert_rows(actual_df, expected)


def test_early_warning_requires_higher_alert_level_and_complete_run(spark, tmp_path):
    runs = [
        ("rises", at(0), 4.999, [4.999, 5, 9, 6, 1, 1]),
        ("rises", at(6), 5, [5.999] * 6),
        ("cut", at(0), 1, [9] * 5),
    ]
    data_dir = write_tables(tmp_path, stored_forecasts=make_prediction_rows(*runs))
    expected = [("rises", at(0), "normal", 2, at(2), 9, "critical", False)]
    assert (
        collect_sorted_rows(forecasts.flood_early_warning(spark, data_dir)) == expected
    )


def test_current_forecast_is_latest_run_with_all_six_hours(spark, tmp_path):
    runs = [
        ("g", at(0), 1, [1] * 6),
        ("g", at(1), 1, [2] * 7),
        ("g", at(2), 1, [3] * 5),
    ]
    data_dir = write_tables(tmp_path, stored_forecasts=make_prediction_rows(*runs))
    expected = [("g", hour, at(1), at(1), 2, 1) for hour in range(1, 7)]
    assert collect_sorted_rows(forecasts.forecast_current(spark, data_dir)) == expected


def test_forecasts_are_verified_at_exact_target_time(spark, tmp_path):
    runs = [("g", at(0), 1, [5, 7]), ("g", at(6), 1, [4])]
    readings = make_reading_rows(g=[(at(1), 4), (at(2) + TICK, 7), (at(7), 7)])
    data_dir = write_tables(
        tmp_path, stored_forecasts=make_prediction_rows(*runs), gauge_readings=readings
    )
    # The forecast errors are +1 and -3, and the variance of the observed levels is 2.25.
    expected_scores = [("g", 1, 2, -1, 2, 5**0.5, 1 - 5 / 2.25)]
    assert_rows(forecasts.forecast_accuracy(spark, data_dir), expected_scores)
    expected_outcomes = [
        (1, "normal", "warning", 1, 1, 1),
        (1, "watch", "normal", 1, 1, 1),
    ]
    assert (
        collect_sorted_rows(forecasts.forecast_alert_outcomes(spark, data_dir))
        == expected_outcomes
    )


def test_warning_counts_only_if_issued_before_flood_onset(spark, tmp_path):
    series = [(at(hour), level) for hour, level in enumerate([2.999, 2.999, 3, 7, 1])]
    runs = [
        ("early", at(0), 1, [1, 1, 3]),
        ("early", at(1), 1, [9]),
        ("just late", at(2), 3, [3]),
        ("low", at(0), 1, [9, 2.999, None, 9]),
    ]
    readings = make_reading_rows(
        **dict.fromkeys(["early", "just late", "low", "none"], series)
    )
    data_dir = write_tables(
        tmp_path, stored_forecasts=make_prediction_rows(*runs), gauge_readings=readings
    )
    assert collect_sorted_rows(forecasts.flood_warning_leads(spark, data_dir)) == [
        ("early", at(2), 7, 3, at(0), 2, "warned"),
        ("just late", at(2), 7, 1, at(2), 0, "late"),
        ("low", at(2), 7, 1, None, None, "missed"),
        ("none", at(2), 7, 0, None, None, "not_forecast"),
    ]


def test_forecast_band_requires_four_errors_and_excludes_largest_of_nine(
    spark, tmp_path
):
    error_counts = {"eight": 8, "four": 4, "nine": 9, "three": 3}
    runs = [(station, at(20), 1, [4] * 6) for station in error_counts]
    for station, count in error_counts.items():
        runs += [
            (station, at(n), 1, [3 + (-1) ** n * n / 4]) for n in range(1, count + 1)
        ]
    # Hour 21 is the outcome of the current run and must not leak into that run's band.
    series = [*((at(hour), 3) for hour in range(12)), (at(21), 11)]
    readings = make_reading_rows(**dict.fromkeys(error_counts, series))
    data_dir = write_tables(
        tmp_path, stored_forecasts=make_prediction_rows(*runs), gauge_readings=readings
    )
    next_hour_df = forecasts.forecast_bands(spark, data_dir).filter("hour_ahead = 1")
    assert collect_sorted_rows(
        next_hour_df, "station_id", "pairs", "low", "high", "high_alert"
    ) == [
        ("eight", 8, 2, 6, "warning"),
        ("four", 4, 3, 5, "watch"),
        ("nine", 9, 2, 6, "warning"),
        ("three", 3, None, None, None),
    ]


def test_sensor_is_stuck_when_unchanged_for_one_day_and_twelve_readings(
    spark, tmp_path
):
    timestamps = [*map(at, range(11)), at(24)]
    readings = make_reading_rows(
        brief=[(ts, 2) for ts in [*timestamps[:-1], at(24) - TICK]],
        empty=[(ts, 0) for ts in timestamps],
        freed=[*((ts, 2) for ts in timestamps), (at(25), 2.01)],
        sparse=[(ts, 2) for ts in [*timestamps[:10], at(99)]],
        still=[(at(-2), 2), (at(-1), 3), *((ts, 2) for ts in timestamps)],
    )
    actual_df = gauges.gauge_stuck_sensors(
        spark, write_tables(tmp_path, gauge_readings=readings)
    )
    assert collect_sorted_rows(
        actual_df, "station_id", "unchanged_since", "readings", "state"
    ) == [
        ("brief", at(0), 12, "moving"),
        ("empty", at(0), 12, "dry"),
        ("freed", at(25), 1, "moving"),
        ("sparse", at(0), 11, "moving"),
        ("still", at(0), 12, "stuck"),
    ]


def test_rain_response_lag_uses_clock_hours_across_outage(spark, tmp_path):
    rain = [float(hour**3 % 41) for hour in range(60)]
    hours = [*range(30), *range(32, 60)]
    rows = [
        ("g", at(hour), sum(rain[: max(0, hour - 2)]) / 50, rain[hour])
        for hour in hours
    ]
    rows += [("flat", at(hour), 1, rain[hour]) for hour in hours]
    rows += [("no rain gauge", at(hour), rain[hour], None) for hour in hours]
    data_dir = write_tables(
        tmp_path, gauge_readings=[(seq, *row, None) for seq, row in enumerate(rows)]
    )
    # Of the 57 pairs at a 3-hour lag, the outage removes three level changes and two rain values.
    assert_rows(gauges.rain_response(spark, data_dir), [("g", 3, 52, 1, 1 / 50)])


@pytest.fixture
def feed_data(tmp_path) -> str:
    responses = [
        (399, make_feed_body("g", (at(2).isoformat(), 0), (at(1).isoformat(), 9))),
        (400, make_feed_body("g", (at(3).isoformat(), 3))),
        (200, make_feed_body("g", ("soon", 4), (at(2).isoformat(), 5))),
        (200, make_feed_body("other", (at(4).isoformat(), 6))),
        (200, "[]"),
        (200, '[{"id":'),
    ]
    polls = [
        (poll_id, "g", at(5), *response) for poll_id, response in enumerate(responses)
    ]
    return write_tables(
        tmp_path, feed_polls=polls, gauge_readings=make_reading_rows(g=[(at(1), 1)])
    )


def test_feed_admission_accepts_only_first_entry_per_new_timestamp(spark, feed_data):
    assert collect_sorted_rows(gauges.feed_admission(spark, feed_data)) == [
        (0, 1, "g", at(2), 0, True, "new_timestamp"),
        (0, 2, "g", at(1), 9, False, "duplicate_timestamp"),
        (2, 1, "g", None, 4, False, "no_valid_data"),
        (2, 2, "g", at(2), 5, False, "duplicate_timestamp"),
        (3, 1, "g", at(4), 6, False, "filtered_out"),
    ]


def test_first_entries_and_poll_health(spark, feed_data):
    expected_entries = [(0, "g", at(2), None, False, 1), (2, "g", at(5), 4, True, 1)]
    assert (
        collect_sorted_rows(gauges.feed_first_entry(spark, feed_data))
        == expected_entries
    )
    expected_health = [("g", DAY, 6, 1, 1, 1, 1, 2, 1, 3 * 3600)]
    assert (
        collect_sorted_rows(gauges.feed_poll_health(spark, feed_data))
        == expected_health
    )


def test_non_object_id_with_duplicate_keys_does_not_drop_entries(spark, tmp_path):
    valid_entry = make_feed_body("g", (at(1).isoformat(), 2))[1:-1]
    bodies = [
        f'[{{"id":"x","dataValue":1,"dataValue":3}},{valid_entry}]',
        f'[{valid_entry[:-1]},"id":5}},{valid_entry}]',
        f'[{{"id":5,{valid_entry[1:]}]',
        f'[{{"id":"x","dataValue":1,"dataValue":3}},{valid_entry[:-1]}',
    ]
    polls = [(poll_id, "g", at(5), 200, body) for poll_id, body in enumerate(bodies)]
    data_dir = write_tables(tmp_path, feed_polls=polls, gauge_readings=[])
    assert collect_sorted_rows(
        gauges.feed_parse(spark, data_dir), "poll_id", "entry_no", "ts", "level"
    ) == [
        *[(0, 1, None, 3), (0, 2, at(1), 2)],
        *[(1, 1, None, 2), (1, 2, at(1), 2)],
        (2, 1, at(1), 2),
    ]
    assert collect_sorted_rows(gauges.gauge_ingest(spark, data_dir), "ts", "level") == [
        (at(1), 2)
    ]


@pytest.fixture
def weather_data(tmp_path) -> str:
    def make_item(seq: int, time: str, received_at: datetime, **metrics) -> tuple:
        payload = {"date": DAY.isoformat(), "time": time, **metrics}
        return seq, " s", received_at, {"decoded_payload": payload}, None

    items = [
        make_item(1, "00:00:00", at(1), temperature=99, windDirection=180),
        make_item(
            2,
            "00:00:00",
            at(1) + TICK,
            temperature=10,
            windDirection=11.25,
            rainfall24h=7,
        ),
        make_item(
            3, "01:00:00", at(1), temperature=20, windDirection=11.24, rainfall24h=5
        ),
        make_item(
            4, "23:59:59", at(24), windDirection=348.75, WindSpeedAvg=2, windSpeedMax=6
        ),
        make_item(5, "24:00:00", at(24), temperature=50),
        (6, "s", at(1), None, None),
    ]
    return write_tables(tmp_path, telemetry=[*items, items[2]])


def test_compass_points_round_half_up(spark, weather_data):
    expected = [("s", "N", 2, 2 / 3, 2, 6), ("s", "NNE", 1, 1 / 3, None, None)]
    assert_rows(weather.wind_rose(spark, weather_data), expected)


def test_daily_summary_uses_corrections_and_latest_rain_total(spark, weather_data):
    expected = [("s", date(2024, 6, 12), 3, 10, 15, 20, None, None, 2, 6, 5)]
    assert (
        collect_sorted_rows(weather.weather_daily_summary(spark, weather_data))
        == expected
    )


def test_item_is_late_when_delay_exceeds_one_hour(spark, weather_data):
    report_df = weather.telemetry_quality_report(spark, weather_data)
    assert collect_sorted_rows(report_df) == [("s", 7, 6, 1, 1, 4, 1, 1, 4)]
