"""Small, seeded raw tables covering the data quality issues that the jobs must handle.

All data is synthetic, including the addresses and the deliberately malformed JSON and CSV.
The gauge series span a daylight-saving gap in the test session's time zone.
"""

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from freshet.model.spec import FEATURES
from freshet.plans import DEFAULT_AS_OF as NOW
from freshet.sources.schemas import METRICS, RAW_TABLE_SCHEMAS

HOUR = timedelta(hours=1)
MISSING_VALUES = [None, math.nan, math.inf, -math.inf]

WEATHER_STATIONS = ["busy", "Busy", "site Ré 5", "in-development", "unlisted", ""]

# Number of readings per gauge. "dense" reports every few minutes, with fractional seconds.
GAUGE_READING_COUNTS = {
    "dense": 700,
    "hourly": 260,
    ' a,"b" ': 172,
    "gappy": 171,
    "short": 80,
    "tiny": 70,
}

EXTRAS = [
    None,
    "{}",
    '{"battery":3.5,"Battery":4,"rssi":-89}',
    '{"battery":"3.9","on":true,"dew":null,"gps":{"fix":1},"gusts":[1,2]}',
    '{"temperature":12,"date":5,"pm2.5":52,"leak µA":2.5e-07,"say \\"hi\\"":1}',
    '{"a":1,"a":2,"b":3,"b":"x","deep":{"k":1,"k":2}}',
    '{"battery":3.2,"rss',
    '{"battery":3.2} trailing',
    "{'battery':3.2}",
    "[1,2]",
    "7",
]

MALFORMED_BODIES = [
    None,
    "",
    "[]",
    "null",
    "<html>Back soon</html>",
    '{"dataValue":1}',
    '[{"dataValue":1},3]',
    '[{"dataValue":1},null]',
    '[{"dataValue":1}] trailing',
    '[{"id":{]"dataTime":1},"dataValue":1}]',
    '[{"id":{"stationCo',
]


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from rows using the schema of the raw table `name`."""
    schema = to_arrow_schema(StructType.fromDDL(RAW_TABLE_SCHEMAS[name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write raw tables to `folder` as Parquet files and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def make_feed_body(station: str, *entries: tuple) -> str:
    """Build a JSON feed response from ``(time, value)`` water level entries."""
    id_fields = {"stationCode": station, "datatypeCode": "HHS"}
    return json.dumps(
        [
            {"id": id_fields | {"dataTime": time}, "dataValue": value}
            for time, value in entries
        ]
    )


def _maybe_inject_edge_case(
    rng: random.Random, default, edge_cases: list, probability: float = 0.1
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _make_telemetry(rng: random.Random) -> list[tuple]:
    rows = []
    for seq in range(1, 1500, 3):
        station = rng.choice(WEATHER_STATIONS + ["busy"] * 3)
        ts = NOW - rng.randrange(-40, 300) * HOUR / 2
        ts = _maybe_inject_edge_case(
            rng, ts, [datetime(2000, 1, 1), datetime(2024, 3, 10, 2, 30)]
        )
        malformed_dates = [
            None,
            "",
            "11/06/2024",
            "2024-06-31",
            "2024-6-11",
            "2024-06-11\n",
        ]
        malformed_times = [
            None,
            "",
            "7:05",
            "24:00:00",
            "10:00:60",
            ' "a",b',
            "line\r\nbreak",
        ]
        payload = {
            "date": _maybe_inject_edge_case(rng, f"{ts:%Y-%m-%d}", malformed_dates),
            "time": _maybe_inject_edge_case(rng, f"{ts:%H:%M:%S}", malformed_times),
            **{
                name: _maybe_inject_edge_case(
                    rng, rng.randrange(-120, 1700) / 4, MISSING_VALUES
                )
                for name in METRICS
            },
        }
        data = _maybe_inject_edge_case(
            rng, {"decoded_payload": payload}, [None, {"decoded_payload": None}], 0.05
        )
        device = (
            rng.choice(["", " ", " ", "\t ", "\n"])
            + station
            + rng.choice(["", "", " \r"])
        )
        received_at = ts + rng.choice([0, 1, 1.001, 30]) * HOUR
        rows += [(seq, device, received_at, data, rng.choice(EXTRAS))] * rng.choice(
            [1, 1, 1, 3]
        )
    rng.shuffle(rows)
    return rows


def _make_stations() -> list[tuple]:
    return [
        ("busy", "Busy mast", "Ridge", [10.5, 76.25], "active", "Reports most"),
        ("Busy", None, None, [10.5], None, None),
        ("site Ré 5", "Harbour", "Coast", None, "active", ""),
        ("in-development", "New mast", "Ridge", [], "development", None),
        ("silent", "Silent mast", "Marsh", [None, 1.0], "active", None),
    ]


def _make_parameters(rng: random.Random) -> list | None:
    parameters = rng.sample([*METRICS, "windspeedavg", "bogus", None], 3)
    return _maybe_inject_edge_case(
        rng, parameters + parameters[:1], [None, [], ["bogus"], [None]], 0.4
    )


def _make_request_forms(rng: random.Random) -> list[tuple]:
    def make_text(default: str) -> str | None:
        return _maybe_inject_edge_case(rng, default, [None, "", " "], 0.2)

    def make_date() -> str | None:
        malformed_dates = [None, "", "2024-02-30", " 2024-06-01", "2024-06-1"]
        return _maybe_inject_edge_case(
            rng, f"2024-06-{rng.randrange(9, 12):02d}", malformed_dates, 0.15
        )

    return [
        (
            form_id,
            NOW,
            make_text("ada@example.org"),
            make_text("Water Board"),
            make_text('A "study"\n'),
        )
        + (make_date(), make_date(), make_text(" busy"), "csv", _make_parameters(rng))
        for form_id in range(60)
    ]


def _make_data_requests(rng: random.Random) -> list[tuple]:
    rows = []
    for request_id in [
        "",
        "Über/../x y=%",
        "A",
        "a",
        "x" * 300,
        *(f"r-{n}" for n in range(25)),
    ]:
        is_regular_id = request_id.startswith("r-")
        start = date(2024, 6, rng.randrange(7, 13))
        end = start + timedelta(days=rng.randrange(-1, 4) if is_regular_id else 2)
        station = (
            rng.choice([*WEATHER_STATIONS, "silent", None])
            if is_regular_id
            else " busy\t"
        )
        status = (
            rng.choice(["pending", "pending", "approved"])
            if is_regular_id
            else "Approved"
        )
        start, end = _maybe_inject_edge_case(
            rng, (start, end), [(None, end), (date.min, date.max)], 0.15
        )
        email = _maybe_inject_edge_case(rng, "ada@example.org", [None])
        rows.append(
            (
                request_id,
                email,
                "",
                start,
                end,
                station,
                _make_parameters(rng),
                "",
                NOW,
                status,
            )
        )
    return rows


def _make_approval_calls(rng: random.Random, requests: list[tuple]) -> list[tuple]:
    request_ids = [row[0] for row in requests[:-3]] + [None, "unknown", " r-1", "R-2"]
    called_ids = request_ids + rng.choices(request_ids, k=20) + ["a"] * 25
    rng.shuffle(called_ids)
    return [
        (7 * n, request_id, NOW - rng.random() * HOUR)
        for n, request_id in enumerate(called_ids)
    ]


def _make_gauge_readings(rng: random.Random) -> list[tuple]:
    rows = [("dry", NOW, math.nan, 2.0, NOW), ("dry", None, 1.0, None, None)]
    for station, count in GAUGE_READING_COUNTS.items():
        ts = datetime(2024, 3, 14) if station == ' a,"b" ' else NOW - 20 * HOUR
        for n in range(count):
            level = _maybe_inject_edge_case(
                rng, round(4 + 3 * math.sin(n / 7), 2), [0, -0.5, 3, 5, 6, 9], 0.05
            )
            rain = _maybe_inject_edge_case(
                rng, 0.0, [0.4, 3.3, 10, 10.5, 25, 31, *MISSING_VALUES], 0.4
            )
            rain_ts = _maybe_inject_edge_case(rng, ts, [None, ts - HOUR / 2])
            rows.append((station, ts, level, rain, rain_ts))
            if rng.random() < 0.1:
                revised_level = rng.choice([level + 1, *MISSING_VALUES])
                rows.append(
                    (
                        station,
                        _maybe_inject_edge_case(rng, ts, [None], 0.3),
                        revised_level,
                        1.5,
                        ts,
                    )
                )
            step_hours = {
                "dense": 0.1037,
                "gappy": rng.choice([1, 1, 1.01, 0.2, 60]),
            }.get(station, 1)
            ts -= step_hours * HOUR
    rows += [
        ("dense", NOW - 20 * HOUR, rng.choice([2.0, 3.5]), None, None)
        for _ in range(150)
    ]
    rows.sort(
        key=lambda row: (row[1] or NOW)
        + _maybe_inject_edge_case(rng, 0, [3, 50]) * HOUR
    )
    return [(11 * n, *row) for n, row in enumerate(rows)]


def _make_feed_polls(rng: random.Random) -> list[tuple]:
    def make_entry(ts: datetime) -> tuple:
        millis = int((ts - datetime(1970, 1, 1)).total_seconds()) * 1000 + 350
        valid_times = [
            ts.isoformat(),
            f"{ts.isoformat()}.000+05:30",
            millis,
            str(millis),
        ]
        time = _maybe_inject_edge_case(
            rng, rng.choice(valid_times), [None, "", millis // 1000, str(ts)]
        )
        edge_case_values = [0, "0.00", " 2.5 ", "+1e0", None, "", "NaN", "1d", True]
        return time, _maybe_inject_edge_case(
            rng, rng.randrange(100, 700) / 100, edge_case_values, 0.2
        )

    rows = []
    for n in range(360):
        station = rng.choice([*GAUGE_READING_COUNTS, "hourly", "feed-only"])
        polled_at = (
            NOW
            - (360 - n) * HOUR / 14
            - _maybe_inject_edge_case(rng, 0, [2, 9], 0.05) * HOUR
        )
        poll_hour = polled_at.replace(minute=0, second=0, microsecond=0)
        earlier_ts = poll_hour - _maybe_inject_edge_case(rng, 1, [0, 40.5, 5000]) * HOUR
        body = make_feed_body(
            _maybe_inject_edge_case(rng, station, ["other"], 0.05),
            make_entry(poll_hour),
            make_entry(earlier_ts),
        )
        edge_case_bodies = [
            *MALFORMED_BODIES,
            body.replace("HHS", "FLW", 1),
            '[{"id":5,"dataValue":2},{}]',
        ]
        status = _maybe_inject_edge_case(rng, 200, [None, 399, 400, 503])
        rows.append(
            (
                5 * n,
                station,
                polled_at,
                status,
                _maybe_inject_edge_case(rng, body, edge_case_bodies, 0.2),
            )
        )
    return rows + [(9000, "never-answers", NOW, None, None)]


def _make_gauge_files(rng: random.Random) -> list[tuple]:
    headers = [
        "level,date_level,rain,date_rain",
        'date_level,remark,"rain",level,level',
        "remark,level,date_level",
        "Level,Date_Level",
        "level,rain",
    ]
    csv_texts = [None, "", "level,date_level\n"]
    for header in headers * 2:
        lines = [header]
        for _ in range(25):
            ts = NOW - rng.randrange(60) * HOUR / 2
            time = _maybe_inject_edge_case(
                rng, ts.isoformat(rng.choice(" T")), ["", "2024-06-31 00:00:00"]
            )
            number = _maybe_inject_edge_case(
                rng, "2.5", ['"3.07"', " -1e-1 ", '"2,41"', "inf", "1.9 m", ""], 0.5
            )
            remark = rng.choice(
                ["", '"silt, weed"', '"marked ""high"", twice"', '5" pipe']
            )
            fields = [
                time if "date" in name else remark if name == "remark" else number
                for name in header.split(",")
            ]
            edge_case_lines = [
                "",
                " ",
                header,
                fields[0],
                ",".join(fields + ["surplus"]),
            ]
            lines.append(
                _maybe_inject_edge_case(rng, ",".join(fields), edge_case_lines, 0.25)
            )
        prefix = rng.choice(["", "\N{BYTE ORDER MARK}", "\n"])
        csv_texts.append(prefix + rng.choice(["\n", "\r\n"]).join(lines))
    stations = ["hourly", "gappy", "file-only"]
    return [
        (3 * n, rng.choice(stations), NOW, text) for n, text in enumerate(csv_texts)
    ]


def _make_gauge_models(rng: random.Random) -> list[tuple]:
    def make_model(
        station: str,
        age_hours: float,
        count: int | None,
        network_id: int | None,
        **overrides,
    ) -> tuple:
        fields = {
            "feature_cols": list(FEATURES),
            "x_mean": [rng.uniform(0, 4) for _ in FEATURES],
            "x_scale": [rng.uniform(1, 9) for _ in FEATURES],
            "y_mean": 4.0,
            "y_scale": 90.0 if station == "short" else 6.0,
        }
        return (
            station,
            NOW - age_hours * HOUR,
            count,
            72,
            29,
            *(fields | overrides).values(),
            network_id,
        )

    models = [
        make_model("dense", 30, 100, 2),
        make_model("dense", 5.9, 100, 1),
        *(
            make_model("dense", 5.9, 100, network_id)
            for network_id in (3, 4, 5, 6, 99, None)
        ),
        make_model("hourly", 6, 250, 1),
        make_model("hourly", 9, 250, 2),
        make_model("gappy", 48, None, 2),
        make_model("short", 48, 500, 2),
        make_model("tiny", 48, 10, 1),
        make_model("retired", 900, 10, 1),
        make_model(' a,"b" ', 1, 172, 1, feature_cols=None),
        make_model(' a,"b" ', 1, 172, 1, x_mean=[0.0] * 28),
        make_model(' a,"b" ', 1, 172, 1, x_mean=[None] + [0.0] * 28),
        make_model(' a,"b" ', 1, 172, 1, x_scale=[0.0] + [1.0] * 28),
        make_model(' a,"b" ', 1, 172, 1, y_scale=math.nan),
        make_model(' a,"b" ', 1, 172, 1, y_mean=None),
    ]
    return [(n, *row) for n, row in enumerate(models, 1)]


def _make_stored_forecasts(rng: random.Random, readings: list[tuple]) -> list[tuple]:
    origins = [(row[1], row[2]) for row in readings if row[2] and row[1] != "tiny"]
    rows = []
    for station, origin_ts in rng.sample(origins, 90) + [
        ("", NOW),
        ("two\r\nlines", NOW),
    ]:
        generated_at = origin_ts + timedelta(seconds=rng.random() * 3000)
        start_level = _maybe_inject_edge_case(
            rng, rng.choice([1.0, 5.0, 7.5, 9.0]), [math.nan]
        )
        lead_hours = list(range(1, _maybe_inject_edge_case(rng, 6, [3, 12], 0.3) + 1))
        for lead_hour in lead_hours + rng.sample(lead_hours, 1):
            value = _maybe_inject_edge_case(
                rng, rng.uniform(-1, 13), MISSING_VALUES, 0.04
            )
            based_on = _maybe_inject_edge_case(rng, origin_ts, [origin_ts - HOUR], 0.05)
            rows.append(
                (station, generated_at, lead_hour, value, based_on, start_level)
            )
    rng.shuffle(rows)
    return [(n, *row) for n, row in enumerate(rows)]


def _make_forecast_runs() -> list[tuple]:
    return [
        ("hourly", NOW - 40 * HOUR, 6),
        ("hourly", NOW - 22 * HOUR, 6),
        ("hourly", NOW - 22 * HOUR, 6),
        ("hourly", None, None),
        ("dense", NOW - 6 * HOUR, 24),
        ("short", NOW - 6 * HOUR + timedelta(microseconds=1), 6),
        ("retired", NOW + HOUR, 6),
        ("tiny", None, 6),
    ]
