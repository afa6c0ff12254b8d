"""Model persistence: a weights table and a scalers table, both keyed by ``model_name``."""

from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from hazecast.models.network import Forecaster, Network
from hazecast.models.scaler import IncompatibleModelError, Scaler
from hazecast.session import run_concurrently, create_small_df
from hazecast.sources.commits import CommitLog
from hazecast.sources.files import Folder
from hazecast.sources.storage import store_table
from hazecast.sources.tables import SCHEMAS, Tables

# Models are sent to every task. The largest supported model has fewer than 1,000 matrix rows.
_MAX_ROWS_PER_MODEL = 20_000


def read_forecaster(tables: Tables, name: str) -> Forecaster:
    """Load the named model and its scaler, rejecting a model incompatible with the features."""
    forecasters = read_forecasters(tables, name)
    if name not in forecasters:
        raise IncompatibleModelError(f"there is no model named {name}")
    return forecasters[name]


def read_forecasters(tables: Tables, *names: str) -> dict[str, Forecaster]:
    """Load the named models, or all models if no names are given."""
    if not names:
        names_df = tables["model_weights"].select("model_name").distinct()
        names = [name for (name,) in names_df.collect()]
    weights, scalers = run_concurrently(
        tables.spark,
        lambda: _collect_model_rows(tables["model_weights"], names),
        lambda: _collect_model_rows(tables["model_scalers"], names),
    )
    return {
        name: Forecaster(
            Network.from_rows(row for row in weights if row.model_name == name),
            Scaler.from_rows(row for row in scalers if row.model_name == name),
        )
        for name in sorted({row.model_name for row in weights})
    }


def read_scaler(tables: Tables, name: str) -> Scaler:
    """Load the scaler of the named model."""
    return Scaler.from_rows(_collect_model_rows(tables["model_scalers"], [name]))


def _collect_model_rows(df: DataFrame, names: Sequence[str]) -> list[Row]:
    filtered_df = df.filter(F.col("model_name").isin(list(names)))
    rows = filtered_df.coalesce(1).take(len(names) * _MAX_ROWS_PER_MODEL + 1)
    for name, row_count in Counter(row.model_name for row in rows).items():
        if row_count > _MAX_ROWS_PER_MODEL:
            raise IncompatibleModelError(
                f"{name} has more than {_MAX_ROWS_PER_MODEL} rows"
            )
    return rows


def write_forecaster(model: Forecaster, folder: Folder, name: str) -> None:
    """Write the weights, scaler and channel order together so that they stay in sync."""
    spark = folder.spark
    rows = ((name, *row) for row in model.network.to_rows())
    weights_df = create_small_df(spark, rows, SCHEMAS["model_weights"])
    scaler_df = (
        model.scaler.to_frame(spark)
        .select(F.lit(name).alias("model_name"), "*")
        .drop("n")
    )
    run_concurrently(
        spark,
        lambda: store_table(weights_df, folder, "model_weights.parquet"),
        lambda: store_table(scaler_df, folder, "model_scalers.parquet"),
    )


def make_version_name(trained_at: datetime | None = None) -> str:
    """Build a version name from the UTC training time, which defaults to now."""
    return f"forecaster-{trained_at or datetime.now(UTC):%Y-%m-%d-%H-%M-%S}"


@dataclass(frozen=True)
class ModelStore:
    """A file-based registry of immutable model versions, each published atomically.

    The latest version is served until the first promotion decision is recorded. After that,
    only another decision changes the serving version.
    """

    folder: Folder

    @contextmanager
    def new_version(self, version: str | None = None) -> Iterator[tuple[str, Folder]]:
        """Yield a version name and an empty folder, and commit the version if the block succeeds.

        A numeric suffix is appended if the name already exists.
        """
        latest_commit = self._log.latest_number()
        existing = self._paths()
        base_name = version or make_version_name()
        candidates = chain(
            [base_name], (f"{base_name}-{suffix}" for suffix in count(2))
        )
        version = next(name for name in candidates if name not in existing)
        path = self._log.new_data_folder()
        yield version, self.folder / path
        self._log.commit({"version": version, "path": path}, after=latest_commit)

    def save(
        self, model: Forecaster, version: str | None = None, **artifacts: DataFrame
    ) -> str:
        """Save a new version with any training artifact tables and return its name."""
        with self.new_version(version) as (version, folder):
            writes = (
                partial(store_table, df, folder, f"{name}.parquet")
                for name, df in artifacts.items()
            )
            run_concurrently(
                folder.spark, partial(write_forecaster, model, folder, version), *writes
            )
        return version

    def versions(self) -> list[str]:
        """Return all version names, oldest first."""
        return list(self._paths())

    def decisions(self) -> list[dict[str, Any]]:
        """Return all promotion decisions, oldest first. Each names the ``in_service`` version."""
        return [
            self._service.read(number + 1)
            for number in range(self._service.latest_number())
        ]

    def decide(self, in_service: str, **metadata: Any) -> None:
        """Atomically set the serving version and record the reasons for the decision."""
        self.locate(in_service)
        self._service.commit(
            {"in_service": in_service, **metadata}, self._service.latest_number()
        )

    def locate(self, version: str | None = None) -> tuple[str, Folder]:
        """Return the name and folder of a version, defaulting to the serving version."""
        paths = self._paths()
        if version is None:
            serving_history = [decision["in_service"] for decision in self.decisions()]
            version = next(reversed(serving_history or paths), None)
        if version not in paths:
            raise FileNotFoundError(
                f"{self.folder.path} holds no model {version or 'at all'}"
            )
        return version, self.folder / paths[version]

    def load(self, version: str | None = None) -> Forecaster:
        version, folder = self.locate(version)
        return read_forecaster(Tables(folder.spark, folder.path), version)

    @property
    def _log(self) -> CommitLog:
        return CommitLog(self.folder)

    @property
    def _service(self) -> CommitLog:
        return CommitLog(self.folder / "service")

    def _paths(self) -> dict[str, str]:
        entries = map(self._log.read, range(1, self._log.latest_number() + 1))
        return {entry["version"]: entry["path"] for entry in entries}
