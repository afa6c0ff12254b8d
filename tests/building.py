"""Builders for small test tables. All names, addresses, payloads and values are synthetic."""

import json
from collections.abc import Iterable
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazecast.layout import CHANNELS, WEATHER_VARIABLES
from hazecast.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")
START = datetime(2024, 1, 1)
HEADER = "location_id,location,datetime,lat,lon,parameter,value"

_RESPONSE_DEFAULTS = {
    "request_id": 1,
    "attempt": 1,
    "landed_at": START,
    "http_status": 200,
}
_FOLDER_DEFAULTS = {
    "location_id": 1,
    "folder_year": 2024,
    "folder_month": 1,
    "landed_at": START,
}
_DEFAULTS = {
    "readings": {
        **_FOLDER_DEFAULTS,
        "location": "Pier",
        "datetime": "2024-01-01T00:00:00-08:00",
        "lat": 37.5,
        "lon": -122.0,
        "parameter": "pm25",
        "value": 1.0,
    },
    "station_catalog": {
        "coordinates": {"latitude": 37.5, "longitude": -122.0},
        "sensors": [{"id": 1, "parameter": {"id": 2}}],
    },
    "archive_files": {**_FOLDER_DEFAULTS, "file_name": "day.csv.gz"},
    "weather_archive": {"fetched_at": START, "http_status": 200},
    "gazetteer": {"address": "1 Main Street", "lat": 37.5, "lon": -122.0},
    "forecast_requests": {
        "address": "1 Main Street",
        "requested_at": START,
        "landed_at": START,
    },
    "history_responses": _RESPONSE_DEFAULTS,
    "weather_responses": _RESPONSE_DEFAULTS,
    "training_logs": {"job_id": 1, "phase": "search", "trial": 1, "run": 1, "epoch": 1},
}


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an input table from partial rows, filling in defaults and sequential IDs from 1."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    records = [
        {schema.names[0]: row_id, **_DEFAULTS[name], **row}
        for row_id, row in zip(count(1), rows)
    ]
    return pa.Table.from_pylist(records, schema)


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def evaluate_expression(
    spark: SparkSession, expression: Column, data_type: str, values: list
) -> list:
    """Evaluate an expression for each value, exposed as column ``v``."""
    df = spark.createDataFrame(
        [(value,) for value in values], f"v {data_type}"
    ).coalesce(1)
    return [result for (result,) in df.select(expression).collect()]


def hour(number: int, start: datetime = START) -> datetime:
    return start + timedelta(hours=int(number))


def format_timestamp(time: datetime, offset: str = "-08:00") -> str:
    return time.isoformat() + offset


def make_weather_body(
    times: Iterable[datetime | None], lat=37.51, lon=-122.01, **variables
) -> str:
    """Build a JSON weather payload. Unspecified variables default to 1.0 for every hour."""
    timestamps = [time and time.isoformat(timespec="minutes") for time in times]
    hourly = {
        "time": timestamps,
        **dict.fromkeys(WEATHER_VARIABLES, [1.0] * len(timestamps)),
        **variables,
    }
    return json.dumps(
        {"latitude": lat, "longitude": lon, "elevation": 5, "hourly": hourly}
    )


def make_history_body(items: Iterable[tuple[int, float | None]]) -> str:
    return json.dumps(
        {"list": [{"dt": dt, "components": {"pm2_5": pm25}} for dt, pm25 in items]}
    )


def make_features_df(
    spark: SparkSession, series: dict[str, dict[int, list]]
) -> DataFrame:
    """Build a feature DataFrame from channel values keyed by station and hour offset."""
    rows = [
        (location, hour(hour_offset), *channels)
        for location, channels_by_hour in series.items()
        for hour_offset, channels in channels_by_hour.items()
    ]
    columns = ", ".join(f"{name} double" for name in CHANNELS)
    return spark.createDataFrame(
        rows, f"location string, time timestamp_ntz, {columns}"
    )


def make_synthetic_features(
    spark: SparkSession, stations: int = 6, hours: int = 500
) -> DataFrame:
    """Generate random features with a target driven by a daily cycle and 24-hour lagged wind."""
    rng = np.random.default_rng(7)
    series = {}
    for station in range(stations):
        channels = rng.normal(size=(hours, len(CHANNELS)))
        daily_cycle = np.sin(2 * np.pi * np.arange(hours) / 24 + station)
        lagged_wind = np.roll(channels[:, CHANNELS.index("wind_speed_10m")], 24)
        channels[:, 0] = 20 + 10 * daily_cycle + 2 * lagged_wind + 0.5 * channels[:, 0]
        series[f"station {station}"] = dict(enumerate(channels.tolist()))
    return make_features_df(spark, series)
