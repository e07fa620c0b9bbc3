"""Command-line interface: ``python -m freshet <command> ...``.

Each command is a function below. Its positional parameters become CLI arguments and its
keyword-only parameters become options. This is the only module that reads the system clock.
"""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from freshet.functions.times import to_utc
from freshet.jobs import forecasting, gauges, requests, river, training, weather
from freshet.jobs.archive import ArchiveService
from freshet.jobs.weather_service import WeatherService
from freshet.model.learning import Recipe
from freshet.model.spec import HORIZON, DEFAULT_SAMPLING, Sampling
from freshet.operators.forecasts import FORECAST_INTERVAL_HOURS, deduplicate_predictions
from freshet.operators.gauge_csv import DEFAULT_COLUMN_NAMES, Headings
from freshet.operators.gauges import clean_readings
from freshet.operators.registry import DEFAULT_POLICY, RetrainPolicy
from freshet.operators.verification import skill
from freshet.session import build_session
from freshet.sources import readers, tables, upkeep
from freshet.sources.model_store import ModelStore
from freshet.sources.schemas import APPROVAL_CALLS, GAUGE_FILES, TELEMETRY
from freshet.streaming import forecasts as forecast_streams
from freshet.streaming import gauges as gauge_streams
from freshet.streaming import weather as weather_streams
from freshet.streaming.requests import start_approvals, start_archive
from freshet.streaming.runner import EVERY_15_MINUTES, EVERY_30_SECONDS, Pace
from freshet.streaming.service import catch_up, start_service

COMMANDS: list[Callable] = []


class _Setup(NamedTuple):
    """River service settings, including the raw table directory used to bootstrap a new service."""

    policy: RetrainPolicy
    interval_hours: int
    start_from: str | None


def command(function: Callable) -> Callable:
    """Register a function as a CLI subcommand named after it."""
    COMMANDS.append(function)
    return function


@command
def load_telemetry(spark, export, output, *, file_format="parquet"):
    """Load a nested station export, Parquet or JSON lines, into a flat table."""
    return weather.load_telemetry(spark, export, output, file_format)


@command
def publish_conditions(spark, export, output):
    """Publish each station's latest payload as JSON."""
    return weather.publish_conditions(spark, export, output)


@command
def publish_history(spark, export, output, *, as_of, days=3, station=None):
    """Publish recent history for one station or all stations as JSON."""
    return weather.publish_history(spark, export, output, as_of.date(), days, station)


@command
def weather_cycle(spark, raw_tables, service, *, as_of, days=3):
    """Run the weather service once: load telemetry, store forms and deliver approved extracts."""
    return WeatherService(spark, service).cycle(raw_tables, as_of.date(), days)


@command
def show_station(spark, service, station, *, as_of, days=3):
    """Print one station's conditions and recent history from the weather service's tables."""
    weather_service = WeatherService(spark, service)
    weather_service.answer(station, as_of.date(), days).show(vertical=True)
    return weather_service.history(station, as_of.date(), days)


@command
def archive(spark, service, *, export=None, calls=None, start_from=None):
    """Run the extract service on new telemetry, approval calls or both, and list its responses."""
    archive_service = ArchiveService(spark, service, start_from)
    inputs = ((export, TELEMETRY), (calls, APPROVAL_CALLS))
    archive_service.take(
        *(path and readers.read_input(spark, path, schema) for path, schema in inputs)
    )
    return archive_service.answers.read()


@command
def take_in_forms(spark, forms, desk, *, start_from=None):
    """Ingest valid request forms as pending requests."""
    return requests.ingest_forms(requests.RequestDesk(spark, desk, start_from), forms)


@command
def approve_requests(spark, calls, export, desk, *, start_from=None):
    """Apply approval calls and deliver each extract once."""
    return requests.approve_requests(
        requests.RequestDesk(spark, desk, start_from), calls, export
    )


@command
def export_extracts(spark, calls, export, desk, *, start_from=None):
    """Write the extracts that the calls would approve, without updating request statuses."""
    return requests.export_extracts(
        requests.RequestDesk(spark, desk, start_from), calls, export
    )


@command
def merge_approvals(spark, calls, export, desk, *, start_from=None):
    """Merge approvals into the request table without writing extracts."""
    return requests.merge_approvals(
        requests.RequestDesk(spark, desk, start_from), calls, export
    )


@command
def ingest_feed(spark, polls, history, reports, *, start_from=None):
    """Append new readings from landed feed responses to the gauge history."""
    return gauges.ingest_feed(spark, polls, history, reports, start_from)


@command
def merge_corrections(spark, polls, history, *, start_from=None):
    """Upsert feed entries into the gauge history (last write wins)."""
    return gauges.merge_corrections(
        gauges.open_history(spark, history, start_from), polls
    )


@command
def import_csv(
    spark, files, output, *, from_table=False, headings=DEFAULT_COLUMN_NAMES
):
    """Import gauge CSV files from FILES/<station>/*.csv, or from a table of uploads."""
    return gauges.import_csv(
        _read_csv_files(spark, files, from_table), output, headings
    )


@command
def backfill_csv(
    spark,
    files,
    history,
    *,
    from_table=False,
    headings=DEFAULT_COLUMN_NAMES,
    start_from=None,
):
    """Backfill gaps in the gauge history from CSV files."""
    table = gauges.open_history(spark, history, start_from)
    return gauges.backfill_from_csv(
        table, _read_csv_files(spark, files, from_table), headings
    )


@command
def refresh_features(spark, history, features):
    """Create the feature table, or sync it with the gauge history."""
    feature_table = gauges.feature_table(spark, features)
    return gauges.refresh_features(gauges.open_history(spark, history), feature_table)


@command
def train(spark, history, models, *, as_of, recipe, shared=False):
    """Train, save and score one forecaster per gauge, or one shared by all."""
    train_fn = training.train_shared if shared else training.train_per_station
    return train_fn(
        _load_readings(spark, history), ModelStore(spark, models), as_of, recipe
    ).scores()


@command
def walk_forward(spark, history, models, output, *, recipe, policy):
    """Backtest the retraining policy over the history, and score the resulting forecasts."""
    readings = _load_readings(spark, history)
    store = ModelStore(spark, models)
    backtest_df = training.backfill_models(readings, store, output, recipe, policy)
    return skill(backtest_df.filter("error IS NOT NULL"))


@command
def forecast(spark, history, models, output, *, as_of, recipe, policy, hours=HORIZON):
    """Forecast every gauge over the given horizon, training models as needed."""
    return forecasting.run_forecast(
        spark, history, models, output, as_of, recipe, hours, policy
    )


@command
def publish_forecasts(spark, predictions, output):
    """Write predictions as the forecast CSV."""
    predictions_df = readers.read_predictions(spark, predictions)
    return forecasting.publish_csv(deduplicate_predictions(predictions_df), output)


@command
def publish_status(
    spark, history, predictions, output, *, as_of, file_format="parquet"
):
    """Publish each gauge's status as JSON, from Parquet predictions or a forecast CSV."""
    return river.publish_status(spark, history, predictions, output, as_of, file_format)


@command
def update_cycle(spark, polls, service, *, as_of, recipe, setup, force=False):
    """Run the river service once: ingest the feed and forecast the gauges that are due."""
    return _build_river_service(spark, service, setup).update_cycle(
        polls, as_of, force, recipe
    )


@command
def check_forecasts(spark, service, *, as_of, recipe, setup, force=False):
    """Forecast the river service's due gauges and publish its status, without ingesting polls."""
    river_service = _build_river_service(spark, service, setup)
    outcomes = river_service.check_forecasts(as_of, force, recipe)
    river_service.publish_status(as_of)
    return outcomes


@command
def run_service(spark, polls, service, *, recipe, setup, pace=EVERY_15_MINUTES):
    """Run the river service continuously: ingest, check every gauge hourly, retrain and publish."""
    river_service = _build_river_service(spark, service, setup)
    if pace.interval is None:
        return catch_up(river_service, polls, _now(), pace.files_per_batch, recipe)
    return start_service(river_service, polls, _now, pace, recipe).wait()


@command
def run_archive(
    spark, export, calls, service, *, pace=EVERY_30_SECONDS, start_from=None
):
    """Run the extract service continuously: archive telemetry and serve approved extracts."""
    return start_archive(
        ArchiveService(spark, service, start_from), export, calls, pace
    )


@command
def stream_conditions(spark, export, output, *, pace=EVERY_30_SECONDS):
    """Continuously update each station's current conditions."""
    return weather_streams.start_conditions(spark, export, output, pace)


@command
def stream_hourly(spark, export, output, *, pace=EVERY_30_SECONDS):
    """Continuously update each station's hourly chart points."""
    return weather_streams.start_hourly(spark, export, output, pace)


@command
def stream_approvals(
    spark, calls, export, desk, *, pace=EVERY_30_SECONDS, start_from=None
):
    """Deliver extracts as approval calls arrive."""
    return start_approvals(
        requests.RequestDesk(spark, desk, start_from), calls, export, pace
    )


@command
def stream_ingest(
    spark, polls, history, reports, *, pace=EVERY_15_MINUTES, start_from=None
):
    """Append feed readings to the gauge history as responses land."""
    table = gauges.open_history(spark, history, start_from)
    return gauge_streams.start_ingest(polls, table, reports, pace)


@command
def stream_alerts(spark, readings, predictions, output, *, pace=EVERY_30_SECONDS):
    """Continuously update each gauge's flood alert and forecast outlook."""
    return gauge_streams.start_alerts(spark, readings, predictions, output, pace)


@command
def stream_alert_changes(spark, readings, output, *, pace=EVERY_30_SECONDS):
    """Log every alert level transition for each gauge."""
    return gauge_streams.start_alert_changes(spark, readings, output, pace)


@command
def stream_snapshot(spark, readings, output, *, pace=EVERY_30_SECONDS):
    """Continuously update each gauge's latest level, recent rise and recent rainfall."""
    return gauge_streams.start_snapshot(spark, readings, output, pace)


@command
def stream_forecasts(spark, polls, service, *, setup, pace=EVERY_15_MINUTES):
    """Ingest the feed and forecast every six hours with the saved models, without retraining."""
    return forecast_streams.start_forecasts(
        _build_river_service(spark, service, setup), polls, pace
    )


@command
def stream_scores(spark, predictions, readings, output, *, pace=EVERY_15_MINUTES):
    """Score predictions against actual readings as they arrive."""
    return forecast_streams.start_scoring(spark, predictions, readings, output, pace)


@command
def compact(spark, service):
    """Compact the small batches of a stopped river service or extract service."""
    river_service = river.RiverService(spark, service)
    archive_service = ArchiveService(spark, service)
    for table in (*river_service.growing_tables(), *archive_service.growing_tables()):
        upkeep.compact(table)


@command
def unused_folders(spark, table):
    """List the directories that an output table no longer references."""
    for directory in tables.list_unused_dirs(spark, table):
        print(directory)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit status."""
    args = vars(_build_parser().parse_args(argv))
    function = args.pop("function")
    rows_to_show = args.pop("show")
    if "epochs" in args:
        sampling = Sampling(
            **{name: args.pop(name) for name in asdict(DEFAULT_SAMPLING)}
        )
        args["recipe"] = Recipe(
            args.pop("epochs"), seed=args.pop("seed"), sampling=sampling
        )
    if "retrain_hours" in args:
        args["policy"] = RetrainPolicy(
            *map(args.pop, ("retrain_hours", "retrain_readings"))
        )
    if "interval_hours" in args:
        args["setup"] = _Setup(*map(args.pop, _Setup._fields))
    if "every" in args:
        trigger_interval = args.pop("every")
        run_once = args.pop("once")
        args["pace"] = Pace(
            None if run_once else trigger_interval, args.pop("files_per_batch")
        )
    try:
        result = function(SparkSession.getActiveSession() or build_session(), **args)
    except (tables.SchemaError, weather.NoDataError) as error:
        print(error, file=sys.stderr)
        return 1
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and rows_to_show:
        result.show(rows_to_show)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="freshet")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for function in COMMANDS:
        name = function.__name__.replace("_", "-")
        help_text = function.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(function=function)
        subparser.add_argument(
            "--show", type=int, default=0, help="print this many rows of the result"
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_argument(subparser, parameter)
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = _to_cli_flag(parameter.name)
    default = parameter.default
    if parameter.kind is not parameter.KEYWORD_ONLY:
        parser.add_argument(parameter.name, metavar=parameter.name.upper())
    elif parameter.name == "as_of":
        now = _now().isoformat()
        parser.add_argument(
            flag, type=_utc_time, default=now, help="ISO time; default: now"
        )
    elif parameter.name == "recipe":
        parser.add_argument(
            "--epochs", type=int, default=Recipe.epoch_limit, help="epoch limit"
        )
        parser.add_argument("--seed", type=int, default=Recipe.seed)
        for name, default_info in asdict(DEFAULT_SAMPLING).items():
            parser.add_argument(
                _to_cli_flag(name), type=type(default_info), default=default_info
            )
    elif parameter.name in ("policy", "setup"):
        parser.add_argument(
            "--retrain-hours", type=int, default=DEFAULT_POLICY.min_age_hours
        )
        parser.add_argument(
            "--retrain-readings", type=int, default=DEFAULT_POLICY.min_new_readings
        )
        if parameter.name == "setup":
            parser.add_argument(
                "--interval-hours", type=int, default=FORECAST_INTERVAL_HOURS
            )
            parser.add_argument("--start-from")
    elif parameter.name == "pace":
        parser.add_argument(
            "--every", default=default.interval, help="default: %(default)s"
        )
        parser.add_argument(
            "--once", action="store_true", help="stop after what has landed"
        )
        parser.add_argument("--files-per-batch", type=int)
    elif parameter.name == "headings":
        default_info = f"column names in the order of the default, {','.join(default)}"
        parser.add_argument(flag, type=_headings, default=default, help=default_info)
    elif default is False:
        parser.add_argument(flag, action="store_true")
    else:
        parser.add_argument(
            flag, default=default, type=str if default is None else type(default)
        )


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _headings(text: str) -> Headings:
    return Headings(*text.split(","))


def _utc_time(text: str) -> datetime:
    return to_utc(datetime.fromisoformat(text))


def _now() -> datetime:
    return datetime.now(UTC)


def _read_csv_files(spark: SparkSession, location: str, from_table: bool) -> DataFrame:
    if from_table:
        return readers.read_input(spark, location, GAUGE_FILES)
    return readers.read_csv_folder(spark, location)


def _load_readings(spark: SparkSession, history: str) -> DataFrame:
    return clean_readings(readers.read_gauge_history(spark, history))


def _build_river_service(
    spark: SparkSession, location: str, setup: _Setup
) -> river.RiverService:
    service = river.RiverService(spark, location, setup.policy, setup.interval_hours)
    if setup.start_from:
        service.start_from(setup.start_from, with_forecasts=True)
    return service
