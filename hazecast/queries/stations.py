"""Queries over cleaned stations and their hourly time series."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.operators import series
from hazecast.operators.cleaning import (
    POSITION_COLUMNS,
    build_station_directory,
    select_station_hours,
)
from hazecast.operators.joins import join_lookup
from hazecast.operators.nearest import NearestIndex
from hazecast.plans.observations import build_clean_hours, materialize_stations
from hazecast.sources.storage import materialize
from hazecast.sources.tables import Tables


def station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's position, canonical name, aliases and time range."""
    return build_station_directory(
        build_clean_hours(Tables(spark, data_dir)["readings"])
    )


def address_nearest_station(
    spark: SparkSession, data_dir: str, miles: float = 3.0
) -> DataFrame:
    """Find the nearest station to each known address, or null if none is closer than ``miles``."""
    stations = station_names(spark, data_dir).select("location", *POSITION_COLUMNS)
    places = Tables(spark, data_dir)["gazetteer"].select("place_id", "lat", "lon")
    positions = places.select("lat", "lon").distinct()
    matched = NearestIndex(stations, POSITION_COLUMNS, miles).match(
        positions, ("lat", "lon")
    )
    nearest = materialize(
        matched.select("lat", "lon", "location", "distance_mi"), "nearest"
    )
    return join_lookup(places, nearest, ["lat", "lon"], "left").drop("lat", "lon")


def fill_station_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate gaps in each station's hourly series and flag the filled values."""
    return series.interpolate_series(_load_station_series(spark, data_dir))


def daily_station_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's daily mean and peak, with the AQI and health label of the mean."""
    return series.summarize_daily(_load_station_series(spark, data_dir))


def unhealthy_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find continuous periods when a station's air quality was worse than Moderate."""
    return series.find_episodes_above(_load_station_series(spark, data_dir))


def _load_station_series(spark: SparkSession, data_dir: str) -> DataFrame:
    hours = build_clean_hours(Tables(spark, data_dir)["readings"])
    return select_station_hours(hours, materialize_stations(hours))
