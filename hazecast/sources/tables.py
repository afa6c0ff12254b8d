"""The input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.session import apply_defaults
from hazecast.sources.files import Folder

_RESPONSE_SCHEMA = """
    payload_id bigint, request_id bigint, attempt int, landed_at timestamp_ntz,
    http_status int, body string"""

SCHEMAS = {
    "readings": """
        ingest_seq bigint, location_id bigint, location string, datetime string,
        lat double, lon double, parameter string, value double,
        folder_year int, folder_month int, landed_at timestamp_ntz""",
    "station_catalog": """
        id bigint, coordinates struct<latitude double, longitude double>,
        sensors array<struct<id bigint, parameter struct<id int>>>""",
    "archive_files": """
        file_id bigint, location_id bigint, folder_year int, folder_month int,
        file_name string, landed_at timestamp_ntz, content string""",
    "weather_archive": "payload_id bigint, fetched_at timestamp_ntz, http_status int, body string",
    "gazetteer": "place_id bigint, address string, lat double, lon double",
    "forecast_requests": """
        request_id bigint, address string, requested_at timestamp_ntz, landed_at timestamp_ntz""",
    "history_responses": _RESPONSE_SCHEMA,
    "weather_responses": _RESPONSE_SCHEMA,
    "training_logs": """
        job_id bigint, phase string, trial int, run int, epoch int,
        params struct<units array<int>, dropout array<double>, learning_rate double>,
        loss double, val_loss double""",
    "model_scalers": "model_name string, channel_no int, channel string, mean double, scale double",
    "model_weights": """
        model_name string, layer_no int, layer_kind string, tensor string, row_no int,
        weights array<double>""",
}


class MissingColumnsError(ValueError):
    """Raised when an input table is missing required columns."""


class Tables:
    """A folder with one Parquet file or directory per input table, named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        apply_defaults(spark)
        self.spark = spark
        self._folder = Folder(spark, data_dir)

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def checked(self, name: str) -> DataFrame:
        """Read a table, validating that its files contain every declared column.

        With an explicit schema, a missing column is read as null, which could cause a job to
        overwrite valid output with an empty table.
        """
        df = self[name]
        actual_columns = self.spark.read.parquet(self._path(name)).columns
        missing = [column for column in df.columns if column not in actual_columns]
        if missing:
            raise MissingColumnsError(f"{name} lacks the columns {', '.join(missing)}")
        return df

    def _path(self, name: str) -> str:
        return (self._folder / f"{name}.parquet").path
