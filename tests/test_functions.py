"""Edge-case tests for column expressions."""

import csv
import json
import math
import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pytest
from pyspark.sql.functions import array_size, col, lit, transform

from freshet.functions import alerts, display, json_text, numbers, text, times
from freshet.sources.schemas import FEED_BODY

NAN = math.nan
FOUR_PM = datetime(2025, 10, 16, 16)
IN_DAYLIGHT_SAVING_GAP = datetime(2024, 3, 10, 2, 30, 15, 250000)


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column expression on each input value."""

    def evaluate(function, values) -> list:
        df = spark.createDataFrame(pa.table({"x": list(values)}), _infer_schema(values))
        return df.select(function(col("x"))).toArrow()[0].to_pylist()

    return evaluate


@pytest.fixture
def check(apply):
    """Return a helper that checks an expression against an ``{input: expected}`` dictionary."""

    def assert_cases(function, cases: dict) -> None:
        assert dict(zip(cases, apply(function, cases))) == cases

    return assert_cases


def _infer_schema(values) -> str:
    spark_types = {str: "string", float: "double", datetime: "timestamp_ntz"}
    return f"x {spark_types[type(next(iter(values)))]}"


def test_alert_thresholds_are_inclusive_lower_bounds(check):
    check(
        lambda level: alerts.alert_level(level, alerts.DASHBOARD_THRESHOLDS),
        {
            2.99: "normal",
            3.0: "watch",
            4.0: "warning",
            5.0: "critical",
            None: None,
            NAN: None,
        },
    )
    check(
        lambda level: alerts.alert_level(level, alerts.FORECAST_THRESHOLDS),
        {4.99: "normal", 5.0: "watch", 6.0: "warning", 9.0: "critical", math.inf: None},
    )


def test_clamp_returns_null_for_null_and_non_finite_values(check):
    cases = {-1.0: 0.1, 5.0: 5.0, 13.0: 12.0, NAN: None, None: None, math.inf: None}
    check(lambda value: numbers.clamp(value, 0.1, 12.0), cases)


def test_parse_decimal_accepts_only_finite_decimals(check):
    valid = {"0": 0.0, " -2.5 ": -2.5, "+1e3": 1000.0, ".5": 0.5, "5.": 5.0}
    invalid = [
        "",
        "NaN",
        "inf",
        "1d",
        "0x10",
        "1e999",
        "2,41",
        "1.9 m",
        "\t1",
        "1\n",
        None,
    ]
    check(numbers.parse_decimal, valid | dict.fromkeys(invalid))


def test_parse_feed_time_accepts_only_iso_and_epoch_millis(check):
    valid = ["2025-10-16T16:00:00", "2025-10-16T16:00:00.999+05:30", "1760630400999"]
    invalid = [
        "1760630400",
        "17606304009990",
        "2025-10-16 16:00:00",
        "2025-02-30T16:00:00",
        "",
    ]
    check(times.parse_feed_time, dict.fromkeys(valid, FOUR_PM) | dict.fromkeys(invalid))


def test_parse_timestamp_requires_valid_datetime_in_exact_format(check):
    invalid = [
        "2025-10-16 24:00:00",
        "2025-10-16 16:00",
        "0000-01-01 00:00:00",
        "2025-10-16",
    ]
    check(
        times.parse_timestamp, {"2025-10-16 16:00:00": FOUR_PM} | dict.fromkeys(invalid)
    )


def test_time_functions_ignore_session_time_zone(check):
    gap_ts = IN_DAYLIGHT_SAVING_GAP
    check(times.hour_of, {gap_ts: datetime(2024, 3, 10, 2)})
    check(times.iso_text, {gap_ts: "2024-03-10T02:30:15"})
    check(lambda ts: times.add_hours(ts, 24), {gap_ts: gap_ts + timedelta(days=1)})
    check(lambda ts: times.hours_between(times.add_hours(ts, -3), ts), {gap_ts: 3.0})
    check(lambda ts: times.from_epoch_micros(times.epoch_micros(ts)), {gap_ts: gap_ts})
    delhi_ts = FOUR_PM.replace(
        hour=21, minute=30, tzinfo=timezone(timedelta(hours=5.5))
    )
    check(lambda ts: ts == times.timestamp_literal(delhi_ts), {FOUR_PM: True})


def test_compass_point_rounds_ties_clockwise_and_wraps(check):
    cases = {0.0: "N", 11.24: "N", 11.25: "NNE", 348.74: "NNW", 348.75: "N", 360.0: "N"}
    check(
        display.compass_point,
        cases | {-30.0: "NNW", -11.25: "N", 405.0: "NE", None: None},
    )


def test_display_formatting(check):
    unit_cases = {
        27.0: "27 mm",
        27.5: "27.5 mm",
        1e-7: "0.0000001 mm",
        1e10: "10000000000 mm",
    }
    check(
        lambda value: display.format_with_unit(value, " mm"),
        unit_cases | {-0.0: "0 mm", None: None},
    )
    two_decimal_cases = {
        3.4: "3.40m",
        1234.567: "1234.57m",
        -0.001: "-0.00m",
        None: None,
    }
    check(lambda value: display.format_two_decimals(value, "m"), two_decimal_cases)
    check(
        display.local_time_text,
        {
            datetime(2024, 6, 5, 11, 0, 59): "5 Jun 2024, 04:30 pm",
            datetime(2024, 6, 5, 18, 30): "6 Jun 2024, 12:00 am",
            datetime(2024, 3, 9, 21): "10 Mar 2024, 02:30 am",
        },
    )


def test_station_key_trims_only_ascii_whitespace(check):
    nbsp_key = "\N{NO-BREAK SPACE}a"
    check(
        text.station_key,
        {" \ta B\r\n": "a B", "\v\fÉ": "É", nbsp_key: nbsp_key, " ": ""},
    )


def test_csv_field_parsing_matches_standard_library(check):
    records = ["a,b", ",a,,", '"a,b",c', '"say ""hi"", twice",x']
    records += ['5" pipe,x', '"2.5" ,""', '"open,x']
    check(
        lambda record: transform(text.split_csv_fields(record), text.csv_unquote),
        {record: next(csv.reader([record])) for record in records},
    )


def test_csv_quoting_round_trips(check):
    values = ["plain", "a,b", '"', ' "a"', "two\r\nlines", ""]
    check(
        lambda value: text.csv_unquote(text.csv_quote(value)), dict(zip(values, values))
    )


def _generate_corrupted_json(document: str, count: int) -> list[str]:
    """Return ``count`` distinct fuzz inputs: the JSON document and random mutations of it."""
    rng, variants = random.Random(1), {document}
    while len(variants) < count:
        offset = rng.randrange(len(document) + 1)
        token = rng.choice([*"{}[]\",: '\\0a.-\n", "", "null", "NaN", "{}"])
        variants.add(
            document[:offset]
            + token
            + document[offset + rng.choice([0, 1, 2, 5, 500]) :]
        )
    return sorted(variants)


def _parse_strict_json(document: str):
    try:
        return json.loads(document, parse_constant=int)
    except ValueError:
        return None


def test_feed_bodies_parse_only_when_well_formed(apply):
    bodies = _generate_corrupted_json(
        '[{"id":{"stationCode":"G","x":[1]},"dataValue":2.5},{"id":1}]', 3000
    )
    sizes = apply(
        lambda body: array_size(json_text.parse_json(body, FEED_BODY)), bodies
    )
    for body, size in zip(bodies, sizes):
        entries = _parse_strict_json(body)
        is_valid = isinstance(entries, list) and all(
            isinstance(e, dict | None) for e in entries
        )
        assert size == (len(entries) if is_valid else None), body


def test_json_object_members_match_standard_library(apply):
    escaped_quote = "\\" + "u0022"
    extras = _generate_corrupted_json(
        '{"a":1,"b":"2","c":{"x":1,"y":"z"},"q\\" ":[1,"r"],"a":2.5,"e":null}', 3000
    )
    extras.append(f'{{"k\\" ":1,"k{escaped_quote} ":2,"skip":3}}')
    extracted = apply(
        lambda extra: json_text.extract_numeric_members(extra, ["skip"]), extras
    )
    merged = apply(
        lambda extra: json_text.extend_object(lit('{"z":0}'), extra, ["skip"]), extras
    )
    for extra, members, document in zip(extras, extracted, merged):
        parsed = _parse_strict_json(extra)
        parsed = parsed if isinstance(parsed, dict) else {}
        parsed.pop("skip", None)
        expected = {
            key: value for key, value in parsed.items() if type(value) in (int, float)
        }
        assert {
            m["key"]: m["value"] for m in members or [] if m["value"] is not None
        } == expected
        assert json.loads(document) == {"z": 0} | parsed
