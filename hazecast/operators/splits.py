"""Train, validation and test splits. None of them requires a shuffle of the samples."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.functions.clock import to_hour_no
from hazecast.layout import SAMPLE_HOURS
from hazecast.operators.ranking import index_distinct_values

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
UNUSED = "unused"

# Maps a sample's anchor time to its split name. May also read the ``location`` column.
SplitFn = Callable[[Column], Column]

_HASH_BUCKETS = 2**32


def random_split(
    test_fraction: float = 0.2, validation_fraction: float = 0.2, seed: int = 0
) -> SplitFn:
    """Hold out a fraction of samples for test, then a fraction of the rest for validation.

    Assignment hashes the sample key, so it is deterministic across reruns and task retries.
    Adjacent samples share most of their hours, and this leakage inflates test accuracy;
    see `time_split`.
    """

    def assign_split(time: Column) -> Column:
        hash_fraction = (
            F.pmod(F.xxhash64("location", time, F.lit(seed)), F.lit(_HASH_BUCKETS))
            / _HASH_BUCKETS
        )
        return (
            F.when(hash_fraction < test_fraction, TEST)
            .when(
                hash_fraction
                < test_fraction + (1 - test_fraction) * validation_fraction,
                VALIDATION,
            )
            .otherwise(TRAIN)
        )

    return assign_split


def time_split(
    sample_keys: DataFrame, train_percent: int = 64, test_percent: int = 20
) -> SplitFn:
    """Split at exact quantiles of the samples' anchor ``time``, so that no hour is in two splits.

    Samples that overlap the end of the previous split are ``unused``. The quantiles come from a
    histogram with one bin per calendar hour, regardless of the number of stations.
    """
    histogram = (
        sample_keys.groupBy(to_hour_no(F.col("time")).alias("hour_no"))
        .count()
        .toArrow()
    )
    if not histogram.num_rows:
        return lambda time: F.lit(UNUSED)
    hour_nos, counts = histogram.sort_by("hour_no").columns
    cumulative_counts = np.cumsum(counts)
    train_end, validation_end = (
        hour_nos[
            np.searchsorted(100 * cumulative_counts, percent * cumulative_counts[-1])
        ].as_py()
        for percent in (train_percent, 100 - test_percent)
    )

    def assign_split(time: Column) -> Column:
        hour_no = to_hour_no(time)
        return (
            F.when(hour_no <= train_end, TRAIN)
            .when(hour_no.between(train_end + SAMPLE_HOURS, validation_end), VALIDATION)
            .when(hour_no >= validation_end + SAMPLE_HOURS, TEST)
            .otherwise(UNUSED)
        )

    return assign_split


def restrict_split(split_fn: SplitFn, *split_names: str) -> SplitFn:
    """Wrap a split function so that it returns null for samples outside the given splits."""
    return lambda time: F.when(split_fn(time).isin(*split_names), split_fn(time))


def with_split(samples: DataFrame, split_fn: SplitFn) -> DataFrame:
    """Add a ``split`` column to rows that have ``location`` and ``time``."""
    return samples.withColumn("split", split_fn(F.col("time")))


def assign_station_folds(samples: DataFrame, num_folds: int) -> DataFrame:
    """Assign stations to folds round-robin in name order, returning ``location`` and ``fold``."""
    indexed_stations = index_distinct_values(samples, "location", "station_no")
    return indexed_stations.select(
        "location", (F.col("station_no") % num_folds).cast("int").alias("fold")
    )
