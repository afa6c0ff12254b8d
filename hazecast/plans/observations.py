"""Preprocessing shared by most jobs: cleaned hourly readings, stations and weather."""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame

from hazecast.config import DEFAULT_RULES, Rules
from hazecast.models.scaler import Scaler
from hazecast.operators import cleaning
from hazecast.operators.features import build_channels
from hazecast.operators.nearest import NearestIndex
from hazecast.operators.sequences import get_sample_keys
from hazecast.operators.weather import (
    build_cell_index,
    filter_eligible_sites,
    build_joined_hours,
    build_joined_segments,
    build_station_spans,
    build_hourly_weather,
)
from hazecast.session import run_concurrently
from hazecast.sources.files import Folder
from hazecast.sources.storage import (
    COMPRESSION_OPTIONS,
    materialize,
    create_scratch_folder,
    store_table,
)
from hazecast.sources.tables import Tables

# These two columns increase in small steps within a series, which suits Parquet v2 delta encoding.
_HOURLY_WRITE_OPTIONS = COMPRESSION_OPTIONS | {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#time": "false",
    "parquet.enable.dictionary#ingest_seq": "false",
}


@dataclass(frozen=True)
class Observations:
    """Materialized readings (per station name and hour), stations and weather (per cell and hour)."""

    hours: DataFrame
    sites: DataFrame
    weather: DataFrame
    rules: Rules

    @staticmethod
    def from_tables(tables: Tables, rules: Rules = DEFAULT_RULES) -> "Observations":
        """Run `observe` on the full readings and weather tables."""
        return observe(tables["readings"], tables["weather_archive"], rules)

    def during(self, time_filter: Column) -> "Observations":
        """Filter readings and weather on ``time``. Station eligibility still uses the full history."""
        return replace(
            self,
            hours=self.hours.filter(time_filter),
            weather=self.weather.filter(time_filter),
        )

    def joined(self) -> DataFrame:
        """Return the hourly training rows joined to weather."""
        return build_joined_hours(self._spans, self._eligible, self.weather, self.rules)

    def features(self) -> DataFrame:
        """Return the model's channels for the hourly training rows, in original units."""
        return build_channels(self.joined())

    def stretches(self, scaler: Scaler | None = None) -> DataFrame:
        """Return the model's channels as segments, standardized if a scaler is given."""
        return build_joined_segments(
            self._spans, self._eligible, self.weather, self.rules, scaler
        )

    def sample_keys(self) -> DataFrame:
        """Return the segments' sample keys without shuffling or building any channels."""
        key_segments = build_joined_segments(
            self._spans, self._eligible, self.weather, self.rules, channels=()
        )
        return get_sample_keys(key_segments)

    @cached_property
    def _eligible(self) -> DataFrame:
        """Eligible sites, materialized so that Spark bases broadcast decisions on the filtered size."""
        return materialize(
            filter_eligible_sites(self.sites, self.rules), "eligible_sites"
        )

    @cached_property
    def _spans(self) -> DataFrame:
        """Station spans, materialized so that readings are packed once and reused across passes."""
        return materialize(
            build_station_spans(self.hours), "station_spans", **COMPRESSION_OPTIONS
        )


def materialize_centroids(
    named_readings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Materialize each station name's centroid for joining back to the readings."""
    return materialize(
        cleaning.compute_station_centroids(named_readings, rules), "centroids"
    )


def position_readings(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Join pollutant readings to their station name's centroid, keeping duplicates."""
    named_readings = cleaning.filter_named_readings(readings, rules)
    return cleaning.join_station_positions(
        named_readings, materialize_centroids(named_readings, rules), rules
    )


def build_clean_hours(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Clean raw readings and materialize one row per station name and hour."""
    named_readings = cleaning.filter_named_readings(readings, rules)
    centroids = cleaning.compute_station_centroids(named_readings, rules)
    sites = materialize(
        cleaning.build_site_lookup(centroids), "name_sites", **COMPRESSION_OPTIONS
    )
    return materialize(
        cleaning.select_hourly_readings_by_name(named_readings, sites, rules),
        "name_hours",
        **_HOURLY_WRITE_OPTIONS
    )


def materialize_stations(hours: DataFrame, *extra_columns: str) -> DataFrame:
    """Materialize station names, positions and ``extra_columns`` for joining to hourly readings."""
    stations = cleaning.build_station_directory(hours).select(
        "location", *cleaning.POSITION_COLUMNS, *extra_columns
    )
    return materialize(stations, "stations")


def observe(
    readings: DataFrame,
    weather_payloads: DataFrame,
    rules: Rules = DEFAULT_RULES,
    output: Folder | None = None,
) -> Observations:
    """Clean the readings and parse the weather concurrently, then match stations to cells.

    The ``weather_hours`` and ``stations`` tables are written to ``output`` if it is given.
    """
    spark = readings.sparkSession
    folder = output or create_scratch_folder(spark, "observations")
    hours, (weather, cell_index) = run_concurrently(
        spark,
        lambda: build_clean_hours(readings, rules),
        lambda: store_weather(weather_payloads, folder, rules),
    )
    return Observations(hours, store_sites(hours, cell_index, folder), weather, rules)


def observe_with_stored_weather(
    readings: DataFrame, previous_output: Folder, rules: Rules = DEFAULT_RULES
) -> Observations:
    """Build observations, reusing the weather table written by a previous `observe` call."""
    spark = readings.sparkSession
    weather = spark.read.parquet((previous_output / "weather_hours").path)
    hours, cell_index = run_concurrently(
        spark,
        lambda: build_clean_hours(readings, rules),
        lambda: build_cell_index(weather, rules),
    )
    sites = store_sites(hours, cell_index, create_scratch_folder(spark, "observations"))
    return Observations(hours, sites, weather, rules)


def store_weather(
    payloads: DataFrame, folder: Folder, rules: Rules = DEFAULT_RULES
) -> tuple[DataFrame, NearestIndex]:
    """Write the hourly weather table and return it with its cell index."""
    weather = store_table(build_hourly_weather(payloads), folder, "weather_hours")
    return weather, build_cell_index(weather, rules)


def store_sites(
    hours: DataFrame, cell_index: NearestIndex, folder: Folder
) -> DataFrame:
    """Write each station's name, position, time range, nearest weather cell and distance to it."""
    stations = cleaning.build_station_directory(hours).drop("names", "name_count")
    return store_table(
        cell_index.match(stations, cleaning.POSITION_COLUMNS), folder, "stations"
    )
