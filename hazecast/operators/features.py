"""Feature engineering and scaling for the model's channels, shared by training and serving."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.layout import CHANNELS
from hazecast.models.scaler import Scaler

# SQL expression and period of each cyclical feature. Monday is day 0 of the week; months
# and days of the year start at 1, and day 366 of a leap year is encoded the same as day 1.
_CYCLICAL_FEATURES = {
    "month": ("month(time)", 12),
    "hour": ("hour(time)", 24),
    "dayofweek": ("weekday(time)", 7),
    "dayofyear": ("dayofyear(time)", 365),
    "wind_direction_10m": ("wind_direction_10m", 360),
}


def build_channels(
    hourly_readings: DataFrame,
    keys: Sequence[str] = ("location",),
    channels: Sequence[str] = CHANNELS,
) -> DataFrame:
    """Select the keys, ``time`` and the channels in order from hourly readings joined to weather.

    Calendar fields and wind direction are sine/cosine encoded, so 23:00 is adjacent to 00:00.
    """
    cyclical_exprs = {
        f"{name}_{trig_fn}": f"{trig_fn}({math.tau!r}D * {expr} / {period})"
        for name, (expr, period) in _CYCLICAL_FEATURES.items()
        for trig_fn in ("sin", "cos")
    }
    return hourly_readings.selectExpr(
        *keys,
        "time",
        *(f"{cyclical_exprs.get(name, name)} AS {name}" for name in channels),
    )


def channel_array() -> Column:
    """Combine a feature row's channels into one array column."""
    return F.expr(f"array({', '.join(CHANNELS)})")


def explode_channels(features: DataFrame) -> DataFrame:
    """Unpivot the channels into ``channel_no`` and ``entry``, dropping null values."""
    exploded = features.select(
        F.posexplode(channel_array()).alias("channel_no", "entry")
    )
    return exploded.filter(F.col("entry").isNotNull())


def fit_scaler(features: DataFrame) -> Scaler:
    """Fit a scaler to each channel's mean and population standard deviation, ignoring nulls.

    A constant channel gets scale 1 and its exact value as the mean, so it standardizes to 0.
    It is detected by min == max, since rounding error can make its standard deviation nonzero.
    """
    is_constant = F.min("entry") == F.max("entry")
    statistics = (
        explode_channels(features)
        .groupBy("channel_no")
        .agg(
            F.when(is_constant, F.min("entry")).otherwise(F.avg("entry")),
            F.when(is_constant, 1.0).otherwise(F.stddev_pop("entry")),
            F.count("*"),
        )
    )
    stats_by_channel = {
        channel_no: stats for channel_no, *stats in statistics.collect()
    }
    default_stats = (None, 1.0, 0)
    return Scaler(
        *zip(*(stats_by_channel.get(i, default_stats) for i in range(len(CHANNELS))))
    )


def standardize(features: DataFrame, scaler: Scaler) -> DataFrame:
    """Replace each channel present with ``(value - mean) / scale``, preserving nulls."""
    passthrough_cols = [name for name in features.columns if name not in CHANNELS]
    scaled_exprs = (
        f"({name} - {_double_literal(mean)}) / {_double_literal(scale)} AS {name}"
        for name, mean, scale in zip(CHANNELS, scaler.means, scaler.scales, strict=True)
        if name in features.columns
    )
    return features.selectExpr(*passthrough_cols, *scaled_exprs)


def _double_literal(value: float | None) -> str:
    return "double(NULL)" if value is None else f"double('{value}')"
