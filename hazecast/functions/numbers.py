"""Numeric helpers for missing values, clamping and coordinate rounding."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Check whether a value is finite, propagating nulls. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    return F.when(is_finite(value), value)


def nan_to_null(value: Column) -> Column:
    return F.when(~F.isnan(value), value)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``. Null and NaN become ``low``."""
    return F.least(F.greatest(nan_to_null(value), F.lit(low)), F.lit(high))


def round_degrees(degrees: Column) -> Column:
    """Round degrees to six decimal places, with ties to even."""
    return F.bround(degrees, 6)


def mean_degrees(degrees: Column) -> Column:
    """Aggregate finite values into their mean, rounded half to even at six decimal places.

    The result is used as a station key, so it must be deterministic regardless of summation order.
    Values are therefore summed exactly as integer nanodegrees. Only values that overflow, which
    are invalid coordinates anyway, trigger a fallback to a floating-point mean.
    """
    finite = finite_or_null(degrees)
    nanodegrees = F.rint(finite * 1e9).try_cast("long").try_cast("decimal(18,0)")
    exact_mean = F.bround(F.try_divide(F.sum(nanodegrees), F.count(nanodegrees) * 1000))
    return F.when(
        F.count(nanodegrees) == F.count(finite), exact_mean.cast("double") / 1e6
    ).otherwise(round_degrees(F.avg(finite)))
