"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import SparkSession

from hazecast.config import DEFAULT_RULES, BoundingBox, Rules
from hazecast.models.network import Forecaster
from hazecast.models.stopping import StoppingRule
from hazecast.plans import end_to_end, ingest, prepare, promote, serve, train
from hazecast.plans.observations import Observations
from hazecast.queries import SERVING_MODEL
from hazecast.queries.registry import QUERIES
from hazecast.session import build_session
from hazecast.sources.files import Folder
from hazecast.sources.models import ModelStore, read_forecaster
from hazecast.sources.staging import read_staged
from hazecast.sources.storage import store_table
from hazecast.sources.tables import Tables
from hazecast.streaming.deliveries import ArchiveIngest, WeatherUpsert
from hazecast.streaming.job import StreamJob, read_landed
from hazecast.streaming.readings import HourlyUpsert, StationRuns, StationState
from hazecast.streaming.requests import ForecastRequests, ResponseMatching
from hazecast.streaming.retrain import Retraining

STREAM_JOBS = {
    "archive": ArchiveIngest,
    "weather": WeatherUpsert,
    "hourly": HourlyUpsert,
    "station-state": StationState,
    "station-runs": StationRuns,
    "responses": ResponseMatching,
}

_OPTIONS = {
    "query": {
        "choices": QUERIES,
        "metavar": "query",
        "help": f"one of: {', '.join(QUERIES)}",
    },
    "job": {"choices": STREAM_JOBS},
    "--data": {"required": True, "help": "folder of input tables"},
    "--output": {"required": True, "help": "folder in which the job keeps its tables"},
    "--archive": {
        "required": True,
        "help": "folder of locationid=/year=/month= folders",
    },
    "--staging": {"required": True, "help": "folder of staged station files"},
    "--from-staging": {
        "help": "take the readings from this staging folder, not from --data"
    },
    "--from-archive": {
        "help": "take the readings from this archive folder, not from --data"
    },
    "--json": {"action": "store_true", "help": "write JSON documents; needs --models"},
    "--month": {
        "required": True,
        "type": date.fromisoformat,
        "help": "any day of the test month",
    },
    "--samples": {"required": True, "help": "output folder of the prepare command"},
    "--landing": {
        "required": True,
        "help": "folder with one subfolder of new files per table",
    },
    "--models": {
        "help": "folder of trained versions; by default the model tables in --data"
    },
    "--model": {
        "help": f"version or model name; by default that in service, or {SERVING_MODEL}"
    },
    "--save-to": {
        "help": "keep the result and the query's other tables in this folder"
    },
    "--box": {"nargs": 4, "type": float, "metavar": ("WEST", "SOUTH", "EAST", "NORTH")},
    "--as-of": {
        "type": date.fromisoformat,
        "help": "train on the months before this day",
    },
    "--run-at": {
        "type": datetime.fromisoformat,
        "help": "time of the run in UTC; by default now",
    },
    "--family": {"choices": train.FAMILIES, "default": train.TrainingSettings.family},
    "--epochs": {
        "type": int,
        "default": StoppingRule.max_epochs,
        "help": "limit of the final fit",
    },
    "--batch-size": {"type": int, "default": train.TrainingSettings.batch_size},
    "--interval": {
        "help": "poll this often, such as '1 minute'; by default stop when caught up"
    },
    "--files-per-batch": {
        "type": int,
        "help": "take in at most this many files per batch",
    },
    "--part-days": {
        "type": int,
        "help": "days per part of the table; fixed by the first run",
    },
}

_CommandHandler = Callable[[SparkSession, argparse.Namespace], None]
_COMMANDS: dict[str, tuple[_CommandHandler, Sequence[str]]] = {}
_TRAINING_OPTIONS = ("--family", "--epochs", "--batch-size")
_STREAMING_OPTIONS = (
    "--landing",
    "--output",
    "--interval",
    "--files-per-batch",
    "--part-days",
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "hazecast", description="PM2.5 forecasting on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(handler=handler)
        for option in options:
            command.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("hazecast").setLevel(logging.INFO)
    args.handler(build_session(), args)


def _register_command(
    name: str, *options: str
) -> Callable[[_CommandHandler], _CommandHandler]:
    def register(handler: _CommandHandler) -> _CommandHandler:
        _COMMANDS[name] = handler, options
        return handler

    return register


@_register_command("ingest", "--data", "--archive", "--staging", "--box", "--as-of")
def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage the region's archive files as one CSV per station and record each station's status."""
    catalog = Tables(spark, args.data)["station_catalog"]
    staging = Folder(spark, args.staging)
    status = ingest.stage_archive(
        catalog, args.archive, staging, _resolve_as_of_date(args), _build_rules(args)
    )
    store_table(status, staging, "status").groupBy("success").count().show()


@_register_command("combine", "--staging", "--output")
def _combine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Combine the staged PM2.5 readings into one sorted table."""
    ingest.combine_staged(Folder(spark, args.staging), Folder(spark, args.output))


@_register_command(
    "prepare",
    "--data",
    "--output",
    "--from-archive",
    "--from-staging",
    "--box",
    "--as-of",
)
def _prepare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean readings, join them with weather data and write scaled training samples."""
    tables = Tables(spark, args.data)
    output = Folder(spark, args.output)
    filter_args = _resolve_as_of_date(args), _build_rules(args)
    if args.from_staging:
        if args.from_archive or args.box or args.as_of:
            raise SystemExit(
                "--from-staging takes all staged readings; choose them with ingest"
            )
        readings = read_staged(Folder(spark, args.from_staging))
        prepare.build_training_set(readings, tables.checked("weather_archive"), output)
    elif args.from_archive:
        catalog = tables.checked("station_catalog")
        weather = tables.checked("weather_archive")
        prepare.archive_to_training_set(
            catalog, args.from_archive, weather, output, *filter_args
        )
    else:
        prepare.prepare_training_set(
            *prepare.checked_inputs(tables), output, *filter_args
        )


@_register_command("train", "--samples", "--output", *_TRAINING_OPTIONS)
def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Tune, train and evaluate a model, then save it as a new version in the model store."""
    model_store = ModelStore(Folder(spark, args.output))
    train.train_and_evaluate(
        Folder(spark, args.samples), model_store, _build_training_settings(args)
    )


@_register_command("promote", "--data", "--models", "--model", "--month")
def _promote(spark: SparkSession, args: argparse.Namespace) -> None:
    """Promote a version if it outperforms the serving model on a month held out from both."""
    if not (args.models and args.model):
        raise SystemExit("promote needs --models and --model")
    model_store = ModelStore(Folder(spark, args.models))
    observations = Observations.from_tables(Tables(spark, args.data))
    promote.evaluate_challenger(observations, model_store, args.model, args.month)
    print(f"in service: {model_store.locate()[0]}")


@_register_command("forecast", "--data", "--output", "--models", "--model", "--json")
def _forecast(spark: SparkSession, args: argparse.Namespace) -> None:
    """Forecast 24 hourly AQI values for each row in a table of address requests."""
    if args.json and not args.models:
        raise SystemExit("--json needs --models")
    tables = Tables(spark, args.data)
    output = Folder(spark, args.output)
    inputs = serve.checked_requests(tables)
    if args.json:
        serve.serve_version(
            *inputs, ModelStore(Folder(spark, args.models)), args.model, output
        )
    else:
        serve.forecast_addresses(*inputs, _model(tables, args), output)


@_register_command(
    "run",
    "--data",
    "--output",
    "--from-archive",
    "--box",
    "--as-of",
    *_TRAINING_OPTIONS,
)
def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run prepare, train and forecast in order, resuming after the last completed stage."""
    tables = Tables(spark, args.data)
    output = Folder(spark, args.output)
    pipeline_args = (
        _resolve_as_of_date(args),
        _build_rules(args),
        _build_training_settings(args),
        args.from_archive,
    )
    end_to_end.readings_to_forecast(tables, output, *pipeline_args)


@_register_command(
    "retrain",
    "--data",
    "--landing",
    "--output",
    "--run-at",
    "--box",
    *_TRAINING_OPTIONS,
)
def _retrain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest newly landed readings and train a new model version on the trailing months."""
    tables = Tables(spark, args.data)
    inputs = tables.checked("station_catalog"), tables.checked("weather_archive")
    job = Retraining(
        Folder(spark, args.output),
        *inputs,
        _build_rules(args),
        _build_training_settings(args),
    )
    readings = read_landed(Folder(spark, args.landing), "readings")
    job.run(readings, args.run_at or datetime.now(UTC))
    job.history().show(truncate=False)


@_register_command("stream", "job", *_STREAMING_OPTIONS)
def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update a table as new files arrive."""
    _run_streaming_job(
        STREAM_JOBS[args.job](Folder(spark, args.output), part_days=args.part_days),
        args,
    )


@_register_command("answer", "--data", "--models", "--model", *_STREAMING_OPTIONS)
def _answer(spark: SparkSession, args: argparse.Namespace) -> None:
    """Serve forecasts for a stream of address requests with exactly-once semantics."""
    tables = Tables(spark, args.data)
    output = Folder(spark, args.output)
    _run_streaming_job(
        ForecastRequests(
            output, tables, _model(tables, args), part_days=args.part_days
        ),
        args,
    )


@_register_command("query", "query", "--data", "--save-to")
def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query and show its first rows."""
    query = QUERIES[args.query]
    accepts_output = "output" in inspect.signature(query).parameters
    result = query(
        spark, args.data, **({"output": args.save_to} if accepts_output else {})
    )
    if args.save_to:
        result = store_table(
            result, Folder(spark, args.save_to) / "results", args.query
        )
    result.show()


def _run_streaming_job(job: StreamJob, args: argparse.Namespace) -> None:
    landing = Folder(job.folder.spark, args.landing)
    streams = (
        read_landed(landing, table, args.files_per_batch) for table in job.inputs
    )
    job.start(*streams, interval=args.interval).awaitTermination()


def _build_rules(args: argparse.Namespace) -> Rules:
    return (
        replace(DEFAULT_RULES, box=BoundingBox(*args.box))
        if args.box
        else DEFAULT_RULES
    )


def _resolve_as_of_date(args: argparse.Namespace) -> date:
    return args.as_of or datetime.now(ZoneInfo(DEFAULT_RULES.zone)).date()


def _build_training_settings(args: argparse.Namespace) -> train.TrainingSettings:
    return train.TrainingSettings(
        args.family, stopping=StoppingRule(args.epochs), batch_size=args.batch_size
    )


def _model(tables: Tables, args: argparse.Namespace) -> Forecaster:
    if args.models:
        return ModelStore(Folder(tables.spark, args.models)).load(args.model)
    return read_forecaster(tables, args.model or SERVING_MODEL)
