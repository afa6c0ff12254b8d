"""Data quality and cleaning queries for raw readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.functions.aqi import aqi_columns
from hazecast.functions.numbers import is_finite
from hazecast.operators import cleaning, quality
from hazecast.operators.components import find_identity_groups
from hazecast.operators.evaluation import approximate_percentiles
from hazecast.plans import funnel
from hazecast.plans.observations import position_readings, materialize_centroids
from hazecast.plans.prepare import clean_and_store
from hazecast.sources.storage import resolve_output_folder
from hazecast.sources.tables import Tables


def reading_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the quality issues that cleaning would fix or drop, per station ID and archive month."""
    return quality.count_reading_faults(_load_readings(spark, data_dir))


def reading_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AQI and health label for each raw PM2.5 reading."""
    readings = cleaning.filter_pollutant_readings(_load_readings(spark, data_dir))
    return readings.select("ingest_seq", *aqi_columns(F.col("value")))


def value_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of unclamped values per archive month to show the effect of clamping."""
    value = F.col("value")
    readings = cleaning.filter_pollutant_readings(
        _load_readings(spark, data_dir)
    ).filter(is_finite(value))
    return approximate_percentiles(
        readings,
        ["folder_year", "folder_month"],
        value,
        (1, 50, 90, 95, 99),
        accuracy=2000,
    )


def station_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each station name's sign-corrected coordinates, which can drift, into one centroid."""
    return cleaning.compute_station_centroids(_load_named_readings(spark, data_dir))


def station_position_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far readings lie from their station name's centroid to detect relocated sensors."""
    named_readings = _load_named_readings(spark, data_dir)
    return quality.compute_position_spread(
        named_readings, materialize_centroids(named_readings)
    )


def station_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of station IDs linked by shared names or positions."""
    named_readings = _load_named_readings(spark, data_dir)
    return find_identity_groups(named_readings, materialize_centroids(named_readings))


def station_hours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct hours per station name before cleaning, to screen for minimum history."""
    return quality.summarize_station_history(_load_named_readings(spark, data_dir))


def located_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clamped PM2.5 readings at their centroids, deduplicated by position and timestamp."""
    return cleaning.located_readings(position_readings(_load_readings(spark, data_dir)))


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find timestamps where keeping only the first reading discards a conflicting value."""
    return quality.conflicting_duplicates(
        position_readings(_load_readings(spark, data_dir))
    )


def hourly_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return one value per station name and local hour, with the canonical station name."""
    readings = Tables(spark, data_dir).checked("readings")
    return clean_and_store(readings, resolve_output_folder(spark, output))


def cleaning_funnel(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the readings dropped per cleaning rule, and write the rule that dropped each one."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    return funnel.build_cleaning_funnel(
        tables["readings"], tables["weather_archive"], folder
    )


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["readings"]


def _load_named_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_named_readings(_load_readings(spark, data_dir))
