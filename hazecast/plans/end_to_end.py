"""End-to-end pipeline: data preparation, training and serving."""

import hashlib
from collections.abc import Callable
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from hazecast.config import DEFAULT_RULES, Rules
from hazecast.plans.prepare import (
    archive_to_training_set,
    checked_inputs,
    prepare_training_set,
)
from hazecast.plans.serve import checked_requests, forecast_addresses
from hazecast.plans.train import TrainingReport, TrainingSettings, train_and_evaluate
from hazecast.sources.files import Folder
from hazecast.sources.models import ModelStore
from hazecast.sources.tables import Tables


class NoTrainingSamplesError(RuntimeError):
    """Raised when the readings yield no usable training samples."""


def readings_to_forecast(
    tables: Tables,
    output: Folder,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
    settings: TrainingSettings = TrainingSettings(),
    archive_root: str | None = None,
) -> DataFrame:
    """Prepare samples, train a model and generate forecasts for all requests.

    Readings come from ``archive_root`` if given, otherwise from ``tables``. Each combination of
    date, rules, settings and archive gets its own folder under ``runs``. Stages share only their
    persisted outputs, and each writes a completion marker so that a restarted run can skip it.
    """
    config_hash = hashlib.sha256(
        repr((rules, settings, archive_root)).encode()
    ).hexdigest()[:12]
    run_folder = output / "runs" / f"{as_of}-{config_hash}"
    models = ModelStore(output / "models")
    prepared_folder = run_folder / "prepared"
    marker_folder = run_folder / "finished"

    def prepare() -> None:
        if archive_root:
            catalog = tables.checked("station_catalog")
            weather = tables.checked("weather_archive")
            archive_to_training_set(
                catalog, archive_root, weather, prepared_folder, as_of, rules
            )
        else:
            prepare_training_set(*checked_inputs(tables), prepared_folder, as_of, rules)

    def train() -> str:
        return require_trained_version(
            train_and_evaluate(prepared_folder, models, settings)
        )

    def serve() -> None:
        forecast_addresses(
            *checked_requests(tables, rules), models.load(version), run_folder
        )

    _run_stage_once(marker_folder, prepare)
    version = _run_stage_once(marker_folder, train)
    _run_stage_once(marker_folder, serve)
    return output.spark.read.parquet((run_folder / "forecasts").path)


def require_trained_version(report: TrainingReport) -> str:
    """Return the model version saved by a training job, or raise `NoTrainingSamplesError`."""
    if report.version is None:
        raise NoTrainingSamplesError(
            f"{report.samples} samples, {report.left_out} with nulls"
        )
    return report.version


def _run_stage_once(marker_folder: Folder, stage: Callable[[], Any]) -> Any:
    """Run a stage unless its completion marker exists. Return the result stored in the marker."""
    marker_file = f"{stage.__name__}.json"
    if not marker_folder.has(marker_file):
        marker_folder.publish_json(marker_file, stage())
    return marker_folder.read_json(marker_file)
