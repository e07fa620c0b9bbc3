"""The weather service: load telemetry, process data requests, and serve station lookups."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from freshet.functions.numbers import zero_if_null
from freshet.functions.text import station_key
from freshet.jobs.archive import Archive
from freshet.jobs.requests import RequestDesk, ingest_forms
from freshet.jobs.weather import load_telemetry, observation_table, quarantine_table
from freshet.operators import weather
from freshet.operators.requests import PENDING
from freshet.sources.readers import load, table_path, list_tables
from freshet.sources.schemas import STATIONS
from freshet.sources.tables import Table


class WeatherService:
    """Manages the weather service tables, all stored under one location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location
        self.observations = observation_table(spark, location)
        self.stations = Table(spark, f"{location}/stations", STATIONS)
        self.archive = Archive(spark, location)
        self.desk = RequestDesk(spark, location)

    def cycle(self, data_dir: str, today: date, days: int = 3) -> DataFrame:
        """Ingest telemetry and request forms from `data_dir`, and deliver approved extracts.

        The directory only needs the tables that have new data. Extracts draw on the telemetry
        loaded by all cycles, and each step skips work done by an earlier or interrupted cycle.

        Returns every station referenced in any table, with its response, the ``extracts`` and
        ``records_sent`` counts for this cycle, and its ``pending_requests``.
        """
        spark, store = self.spark, self.desk
        approved = self._take_in(data_dir)
        records_by_request = store.read_extracts(approved).groupBy("request_id")
        sent_counts = records_by_request.agg(count("*").alias("records"))
        observations = self.observations.read()
        stations = self.stations.read()

        requests = store.requests.read().join(sent_counts, "request_id", "left")
        request_stats = requests.groupBy(
            station_key("station_id").alias("station_id")
        ).agg(
            count("records").alias("extracts"),
            F.sum("records").alias("records_sent"),
            count_if(col("status") == PENDING).alias("pending_requests"),
        )
        raw_ids = quarantine_table(spark, self.location).read().select("device_id")
        for df in (
            observations,
            stations,
            store.requests.read(),
            store.rejected_forms.read(),
        ):
            raw_ids = raw_ids.union(df.select("station_id"))
        station_ids = (
            raw_ids.select(station_key("device_id").alias("station_id"))
            .dropna()
            .distinct()
        )
        responses = weather.build_station_responses(
            station_ids, stations, observations, today, days
        )
        counts = {name: zero_if_null(name) for name in request_stats.columns[1:]}
        return responses.join(request_stats, "station_id", "left").withColumns(counts)

    def answer(self, station: str, today: date, days: int = 3) -> DataFrame:
        """Return a station's outcome, current conditions and point count for the last `days` days."""
        station_ids = self.spark.range(1).select(
            station_key(lit(station)).alias("station_id")
        )
        filtered_dfs = (
            self._rows_of(table, station)
            for table in (self.stations, self.observations)
        )
        return weather.build_station_responses(station_ids, *filtered_dfs, today, days)

    def history(self, station: str, today: date, days: int = 3) -> DataFrame:
        """Return a station's observations for the last `days` days, in time order."""
        observations = self._rows_of(self.observations, station)
        return observations.filter(weather.is_in_last_days(today, days)).orderBy(
            "ts", "seq"
        )

    def _take_in(self, data_dir: str) -> DataFrame:
        """Ingest the tables in `data_dir` and return the requests approved by its approval calls."""
        spark = self.spark
        store = self.desk
        available_tables = list_tables(self.spark, data_dir)
        if "telemetry" in available_tables:
            load_telemetry(spark, table_path(data_dir, "telemetry"), self.location)
            self.archive.add(load(spark, data_dir, "telemetry"))
        if "stations" in available_tables:
            self.stations.replace(load(spark, data_dir, "stations"))
        if "data_requests" in available_tables:
            store.requests.append_missing(
                load(spark, data_dir, "data_requests"), ["request_id"]
            )
        if "request_forms" in available_tables:
            ingest_forms(store, table_path(data_dir, "request_forms"))
        if "approval_calls" not in available_tables:
            return store.requests.read([])
        return store.approve(
            load(spark, data_dir, "approval_calls"), self.archive.items_for
        )

    @staticmethod
    def _rows_of(table: Table, station: str) -> DataFrame:
        """Read one station's rows from `table`.

        Stored ids are unpadded and sorted, so the scan skips other stations' files and pages.
        """
        return table.read().filter(col("station_id") == station_key(lit(station)))
