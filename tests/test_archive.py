"""Test that the extract service uses all archived data, regardless of how the input is batched."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq

from freshet.jobs.archive import Archive, ArchiveService
from freshet.sources.readers import load, table_path
from freshet.sources.tables import station_bucket
from tests.compare import count_scanned_files, get_formatted_plan, collect_sorted_rows
from tests.odd_tables import write_tables

MAY_31 = date(2024, 5, 31)
JUNE_1 = date(2024, 6, 1)


def at(hour: int, minute: int = 0) -> datetime:
    return datetime(2024, 6, 12, hour, minute)


def item(
    seq: int, day, time: str | None, received_hour: int, station: str = " mast"
) -> tuple:
    payload = {
        "date": day and str(day),
        "time": time,
        "temperature": seq,
        "humidity": None,
    }
    return (seq, station, at(received_hour), {"decoded_payload": payload}, None)


def request(request_id: str, start: date, end: date, station: str = "mast") -> tuple:
    parameters = ["humidity", "temperature"]
    return (
        request_id,
        f"{request_id}@example.org",
        "",
        start,
        end,
        station,
        parameters,
        "",
        at(0),
        "pending",
    )


def test_extract_is_an_immutable_snapshot_as_of_approval_call(spark, tmp_path):
    early_items = [
        item(1, MAY_31, "23:00:00", 2),
        item(2, JUNE_1, "7:05", 3),
        item(3, None, None, 3),
    ]
    late_items = [
        *early_items[1:],
        item(4, MAY_31, "01:00:00", 5),
        item(5, JUNE_1, "08:00:00", 7),
    ]
    # Call 3 precedes the item it needs. Calls 2 and 4 occur exactly when that item is received.
    calls = [
        (3, "june", at(2)),
        (4, "june", at(3)),
        (2, "june", at(3)),
        (1, "june", at(4)),
    ]
    batches = [
        {"telemetry": early_items},
        {"approval_calls": calls},
        {
            "telemetry": late_items,
            "approval_calls": [(5, "both", at(6)), (6, "", at(6)), *calls[:1]],
        },
    ]
    requests = [request("june", JUNE_1, JUNE_1), request("both", MAY_31, JUNE_1)]
    requests_path = table_path(
        write_tables(tmp_path / "raw", data_requests=requests), "data_requests"
    )
    for batch_id, batch in enumerate(batches):
        folder = write_tables(tmp_path / f"lot-{batch_id}", **batch)
        service = ArchiveService(spark, f"{tmp_path}/service", requests_path)
        input_tables = ("telemetry", "approval_calls")
        service.take(
            *(
                load(spark, folder, name) if name in batch else None
                for name in input_tables
            )
        )
        write_tables(Path(folder), **dict.fromkeys(batch, []))

    report_df = service.report().drop("request_id", "recipient", "file_name", "header")
    null_fields = (None,) * 5
    assert collect_sorted_rows(report_df) == [
        (1, "already_approved", *null_fields),
        (2, "approved", 1, 1, JUNE_1, JUNE_1, 1),
        (3, "no_data", *null_fields),
        (4, "already_approved", *null_fields),
        (5, "approved", 3, 3, MAY_31, JUNE_1, 1),
        (6, "missing_id", *null_fields),
    ]
    assert collect_sorted_rows(service.archive.items.read(), "seq") == [
        (seq,) for seq in range(1, 6)
    ]
    (extract_file,) = tmp_path.glob("service/outbox/*/both/*")
    assert extract_file.name == "weather_data_2024-05-31_to_2024-06-01.csv"
    assert extract_file.read_text().splitlines() == [
        "date,time,temperature,humidity",
        "2024-05-31,01:00:00,4.0,",
        "2024-05-31,23:00:00,1.0,",
        "2024-06-01,7:05,2.0,",
    ]


def test_empty_check_does_not_scan_approval_calls(spark, tmp_path, monkeypatch):
    calls_df = load(
        spark, write_tables(tmp_path, approval_calls=[(1, "", at(1))]), "approval_calls"
    )
    service = ArchiveService(spark, f"{tmp_path}/out")
    plans = []
    original_is_empty = type(calls_df).isEmpty

    def spy_is_empty(df) -> bool:
        plans.append(get_formatted_plan(df))
        return original_is_empty(df)

    monkeypatch.setattr(type(calls_df), "isEmpty", spy_is_empty)
    service.take(calls=calls_df)
    assert plans and not any("Scan parquet" in plan for plan in plans)
    assert collect_sorted_rows(service.answers.read(), "call_id", "outcome") == [
        (1, "missing_id")
    ]


def test_extract_prunes_partitions_by_month_and_station_bucket(spark, tmp_path):
    stations = ("mast", "pier", "roof", "dam")
    station_days = [(station, day) for station in stations for day in (MAY_31, JUNE_1)]
    items = [
        item(seq, day, "12:00:00", 0, station)
        for seq, (station, day) in enumerate(station_days)
    ]
    data_dir = write_tables(
        tmp_path, telemetry=items, data_requests=[request("june", JUNE_1, JUNE_1)]
    )
    archive = Archive(spark, str(tmp_path))
    archived_df = archive.add(load(spark, data_dir, "telemetry"))

    extract_df = archive.items_for(load(spark, data_dir, "data_requests"))
    assert collect_sorted_rows(extract_df, "station_id", "date") == [("mast", JUNE_1)]
    assert len(set(collect_sorted_rows(archived_df.select(station_bucket())))) > 1
    assert count_scanned_files(extract_df) == 1 < count_scanned_files(archived_df) / 2
