"""Fixtures shared by all tests."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from freshet.session import build_session
from freshet.sources.tables import Table
from tests.compare import get_formatted_plan


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "freshet-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.explainMode": "simple",
            # Use a zone with daylight saving to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of the sample data sets", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins to simulate large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def plans_run(spark, monkeypatch) -> list[str]:
    """Record the physical plan of every checkpoint and every write to an output table."""
    plans, dataframe_cls = [], type(spark.range(1))
    original_checkpoint = dataframe_cls.checkpoint
    original_save = Table.save

    def record_plan(df):
        plans.append(get_formatted_plan(df))
        return df

    def spy_save(table, df, *args, **kwargs):
        return original_save(table, record_plan(df), *args, **kwargs)

    monkeypatch.setattr(
        dataframe_cls, "checkpoint", lambda df: original_checkpoint(record_plan(df))
    )
    monkeypatch.setattr(Table, "save", spy_save)
    return plans


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the process running a job."""


@pytest.fixture
def stop_before_writing(monkeypatch):
    """Return a context manager that crashes a job just before it writes the named table."""

    @contextmanager
    def crash_before_write(table_name: str):
        original_save = Table.save

        def save_or_crash(table, *args, **kwargs):
            if table.path.endswith(f"/{table_name}"):
                raise SimulatedCrash(f"stopped before writing {table_name}")
            return original_save(table, *args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped before"
        ):
            patch.setattr(Table, "save", save_or_crash)
            yield

    return crash_before_write
