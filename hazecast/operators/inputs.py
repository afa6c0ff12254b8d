"""Build a model input from each place's latest readings and convert the output to forecasts.

A *history* is an array of structs with ``time`` and ``pm25``, newest first. The time of its
first item is the forecast's *origin*.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.config import DEFAULT_RULES, Rules
from hazecast.functions.aqi import aqi_columns
from hazecast.functions.arrays import (
    evaluate_once,
    count_nulls,
    fill_linear,
    has_missing,
    index_of,
    transpose,
)
from hazecast.functions.clock import add_hours, hours_between
from hazecast.layout import HORIZON, INPUT_HOURS
from hazecast.models.network import Forecaster
from hazecast.models.scaler import Scaler
from hazecast.models.scoring import score_inputs
from hazecast.operators.cleaning import POSITION_COLUMNS, select_station_hours
from hazecast.operators.features import build_channels, channel_array, standardize
from hazecast.operators.weather import attach_weather
from hazecast.sources.weather import CELL_KEY


def history_grid(history: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Align a history to an hourly wall-clock grid ending at the origin.

    The result is an ``array<struct<time, observed, value>>``. ``observed`` comes from the newest
    item at exactly that time; other items are ignored. ``value`` is ``observed`` with missing
    values interpolated.
    """
    hour_offsets = F.sequence(F.lit(1 - rules.history_hours), F.lit(0))
    times = F.transform(
        hour_offsets, lambda offset: add_hours(history[0]["time"], offset)
    )
    observed = evaluate_once(
        history["time"],
        lambda history_times: F.transform(
            times, lambda time: F.get(history, index_of(history_times, time))["pm25"]
        ),
    )
    grid = evaluate_once(
        observed, lambda values: F.arrays_zip(times, values, fill_linear(values))
    )
    return F.when(F.get(history, 0).isNotNull(), grid).cast(
        "array<struct<time timestamp_ntz, observed double, value double>>"
    )


def input_hours(history: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return the model's input window: the last ``INPUT_HOURS`` elements of `history_grid`."""
    return F.slice(history_grid(history, rules), -INPUT_HOURS, INPUT_HOURS)


def build_latest_station_features(
    hourly_readings: DataFrame,
    sites: DataFrame,
    weather: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the channels for the input window ending at each station's latest reading."""
    site_cols = ("location", *POSITION_COLUMNS, *CELL_KEY, "distance_mi")
    history_item = F.struct("time", F.col("value").alias("pm25"))
    latest_hours = (
        select_station_hours(hourly_readings, sites)
        .filter(hours_between(F.col("time"), F.col("last_time")) < rules.history_hours)
        .groupBy(*site_cols)
        .agg(F.sort_array(F.collect_list(history_item), asc=False).alias("history"))
        .select(*site_cols, F.inline(input_hours(F.col("history"), rules)))
    )
    return build_channels(attach_weather(latest_hours, weather, "left"))


def build_model_inputs(
    features: DataFrame, keys: Sequence[str], scaler: Scaler
) -> DataFrame:
    """Build a scaled, interpolated input per key: ``origin``, ``x``, ``filled``, ``complete``.

    Missing values are filled per channel after encoding, so wind direction is interpolated as
    sine and cosine and wraps correctly at 360 degrees. An all-null channel stays null.
    """
    timestep = F.struct("time", channel_array().alias("channels"))
    windows = (
        standardize(features, scaler)
        .groupBy(*keys)
        .agg(
            F.max("time").alias("origin"),
            F.sort_array(F.collect_list(timestep))["channels"].alias("scaled"),
        )
    )
    values = F.flatten("scaled")
    filled_values = F.flatten("x")
    interpolated = transpose(F.transform(transpose(F.col("scaled")), fill_linear))
    x = F.when(has_missing(values), interpolated).otherwise(F.col("scaled"))
    return windows.withColumn("x", x).select(
        *keys,
        "origin",
        "x",
        (count_nulls(values) - count_nulls(filled_values)).alias("filled"),
        (~has_missing(filled_values)).alias("complete"),
    )


def forecast(features: DataFrame, keys: Sequence[str], model: Forecaster) -> DataFrame:
    """Return a forecast per key and ``horizon``, with ``time``, ``pm25``, ``aqi`` and ``label``.

    The last three are null if the input still has missing values after interpolation. A key
    without input hours produces a single row with horizon 0.
    """
    inputs = build_model_inputs(features, keys, model.scaler).select(
        *keys, "origin", "x"
    )
    scored = score_inputs(inputs, model.predict_standardized)
    horizon, pm25 = F.col("horizon"), F.col("pm25")
    horizons = F.when(F.col("origin").isNull(), F.lit([0])).otherwise(
        F.sequence(F.lit(1), F.lit(HORIZON))
    )
    return (
        scored.withColumn("horizon", F.explode(horizons))
        .withColumn("pm25", F.get("predicted", horizon - 1))
        .select(
            *keys,
            horizon,
            add_hours(F.col("origin"), horizon).alias("time"),
            pm25,
            *aqi_columns(pm25),
        )
    )
