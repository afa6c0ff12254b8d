"""Queries that build features and samples from cleaned hourly readings and weather."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hazecast.models.scaler import Scaler
from hazecast.operators import features, quality
from hazecast.operators.correlation import compute_lead_correlations
from hazecast.operators.sequences import build_segments, expand_samples, get_sample_keys
from hazecast.operators.series import summarize_runs_and_gaps
from hazecast.operators.splits import random_split, time_split, with_split
from hazecast.plans import prepare
from hazecast.plans.experiments import FeatureSet
from hazecast.plans.observations import Observations
from hazecast.queries import AS_OF
from hazecast.sources.storage import (
    COMPRESSION_OPTIONS,
    materialize,
    resolve_output_folder,
    store_table,
)
from hazecast.sources.tables import Tables


def station_weather_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's nearest weather cell and the distance to it."""
    return _load_observations(spark, data_dir).sites.select(
        "location", "w_lat", "w_lon", "distance_mi"
    )


def station_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each station is eligible for training and, if not, which rule excludes it."""
    observations = _load_observations(spark, data_dir)
    return quality.check_station_eligibility(
        observations.hours, observations.sites, observations.weather
    )


def joined_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join hourly readings to weather for stations with enough history and a nearby cell."""
    return _load_observations(spark, data_dir).joined()


def hourly_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each training station's runs of consecutive hours, gaps and sample counts."""
    return summarize_runs_and_gaps(joined_hours(spark, data_dir))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's 24 channels per station and hour, in original units."""
    return _load_observations(spark, data_dir).features()


def fit_scaler(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and store the scaler, returning each channel's mean and standard deviation."""
    scaler = features.fit_scaler(feature_table(spark, data_dir))
    return prepare.store_scaler(scaler, resolve_output_folder(spark, output))


def standardized_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and store a scaler, then use the stored copy to write standardized feature arrays ``z``."""
    folder = resolve_output_folder(spark, output)
    observations = _load_observations(spark, data_dir)
    stored_scaler = prepare.store_scaler(
        features.fit_scaler(observations.features()), folder
    )
    # Sort while the rows are still narrow; building the channels preserves their order.
    sorted_features = features.build_channels(
        observations.joined().orderBy("location", "time")
    )
    standardized = features.standardize(
        sorted_features, Scaler.from_rows(stored_scaler.collect())
    ).select("location", "time", features.channel_array().alias("z"))
    return store_table(
        standardized, folder, "standardized_features", **COMPRESSION_OPTIONS
    )


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build samples of 24 input hours and 24 target hours, in original units."""
    return expand_samples(_load_observations(spark, data_dir).stretches())


def split_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign samples to a reproducible random split: 64% train, 16% validation, 20% test."""
    return with_split(_load_sample_keys(spark, data_dir), random_split())


def split_samples_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split samples chronologically so that no hour appears in more than one split."""
    keys = materialize(_load_sample_keys(spark, data_dir), "sample_keys")
    return with_split(keys, time_split(keys))


def channel_lead_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's correlation with PM2.5 at lead times of 1 to 24 hours."""
    feature_set = FeatureSet.observed(_load_observations(spark, data_dir))
    return compute_lead_correlations(feature_set.standardized_stretches())


def prepare_training_set(
    spark: SparkSession, data_dir: str, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Run the full preparation job and return the stored, standardized samples."""
    inputs = prepare.checked_inputs(Tables(spark, data_dir))
    prepared = prepare.prepare_training_set(
        *inputs, resolve_output_folder(spark, output), as_of
    )
    return prepared.samples().drop("complete")


def _load_sample_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_sample_keys(build_segments(joined_hours(spark, data_dir), channels=()))


def _load_observations(spark: SparkSession, data_dir: str) -> Observations:
    return Observations.from_tables(Tables(spark, data_dir))
