"""Tests for request storage and delivery, including interrupted runs and reruns."""

import csv
import io

import pytest
from pyspark.errors import PythonException
from freshet.operators.requests import get_approval_candidates
from freshet.plans import requests, requests_sql
from freshet.sources import outbox
from freshet.sources.readers import load
from tests.compare import assert_same, collect_sorted_rows, run_sql

ACCEPTED_FORMS_SQL = f"""
SELECT form_id, email, coalesce(organization, 'N/A') AS organization,
    start_date::date AS start_date, end_date::date AS end_date, station_id, data_parameters,
    purpose, submitted_at AS request_timestamp, 'pending' AS status
FROM request_forms JOIN ({requests_sql.FORM_ERRORS}) USING (form_id)
WHERE is_valid AND station_id IS NOT NULL"""


def test_valid_forms_become_pending_requests_with_deterministic_ids(spark, small_data):
    first_df, second_df = (requests.request_intake(spark, small_data) for _ in range(2))
    assert_same(first_df.drop("request_id"), run_sql(ACCEPTED_FORMS_SQL, small_data))
    assert_same(first_df, second_df)


def test_failed_delivery_preserves_existing_file_and_leaves_no_temp_file(
    spark, tmp_path
):
    def deliver(*texts):
        rows = [
            ("request/a.csv", part, "date", text) for part, text in enumerate(texts)
        ]
        parts_df = spark.createDataFrame(
            rows, "path string, part int, header string, text string"
        )
        return collect_sorted_rows(
            outbox.write_files(parts_df, str(tmp_path)), "offsets"
        )

    assert deliver("1\n", "2\n") == [([5, 7],)]
    # Inject a part with null text so the task fails partway through writing the file.
    with pytest.raises(PythonException):
        deliver("3\n", None)
    assert [file.read_text() for file in (tmp_path / "request").iterdir()] == [
        "date\n1\n2\n"
    ]
