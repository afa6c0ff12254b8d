"""Tests for feature channels, scaling, sliding-window samples and dataset splits."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from hazecast.config import Rules
from hazecast.layout import CHANNELS, SampleShape
from hazecast.models.scoring import score_samples
from hazecast.operators import splits
from hazecast.operators.correlation import compute_lead_correlations
from hazecast.operators.features import build_channels, fit_scaler, standardize
from hazecast.operators.sequences import (
    count_samples,
    build_segments,
    expand_samples,
    get_sample_keys,
)
from hazecast.operators.weather import HOUR_COLUMNS
from hazecast.plans.observations import observe
from tests.building import (
    make_features_df,
    hour,
    format_timestamp,
    table,
    make_weather_body,
)
from tests.comparing import assert_same_rows, get_executed_plan, collect_sorted_rows


def pad_channels(*values):
    return [*values, *[1.0] * (len(CHANNELS) - len(values))]


def test_cyclical_features_start_on_monday_and_wrap_on_day_366(spark):
    times_df = spark.createDataFrame(
        [(hour(6),), (datetime(2024, 12, 31),)], "time timestamp_ntz"
    )
    hourly_df = times_df.withColumns({name: F.lit(90.0) for name in HOUR_COLUMNS[1:]})
    monday, day_366 = build_channels(hourly_df, keys=()).orderBy("time").collect()
    assert (monday.dayofweek_sin, monday.dayofweek_cos, monday.hour_sin) == (0, 1, 1)
    assert monday[-2:] == pytest.approx((0, 1))
    assert day_366.dayofyear_sin == pytest.approx(monday.dayofyear_sin)


def test_scaler_ignores_nulls_and_scales_constant_channels_to_zero(spark):
    values = [1.0, 3.0, None]
    series = {i: pad_channels(value, 0.1, None) for i, value in enumerate(values)}
    features_df = make_features_df(spark, {"a": series})
    scaler = fit_scaler(features_df)
    assert collect_sorted_rows(scaler.to_frame(spark))[:3] == [
        (0, "value", 2, 2, 1),
        (1, "aq_lat", 3, 0.1, 1),
        (2, "aq_lon", 0, None, 1),
    ]
    assert collect_sorted_rows(
        standardize(features_df, scaler), "time", *CHANNELS[:3]
    ) == [
        (hour(0), -1, 0, None),
        (hour(1), 1, 0, None),
        (hour(2), None, 0, None),
    ]


@pytest.fixture(scope="module")
def ragged_series():
    rng = random.Random(3)
    hours = {"47": range(47), "48": range(48), "50": range(150, 200)}
    hours["around 1970"] = range(-473_400, -473_300)
    hours["gaps"] = [i for i in range(900) if rng.random() > 0.01]
    return {
        location: {
            i: pad_channels(float(i), None if rng.random() < 0.02 else 2.0)
            for i in offsets
        }
        for location, offsets in hours.items()
    }


@pytest.mark.parametrize("block_hours", [5, 48, 168])
def test_each_contiguous_window_yields_one_sample(spark, ragged_series, block_hours):
    expected = []
    for location, series in sorted(ragged_series.items()):
        for anchor in series:
            if all(anchor + offset in series for offset in range(-23, 25)):
                x = [series[anchor + offset] for offset in range(-23, 1)]
                y = [series[anchor + offset][0] for offset in range(1, 25)]
                expected.append(
                    (location, hour(anchor), x, y, all(None not in row for row in x))
                )

    features_df = make_features_df(spark, ragged_series)
    segments_df = build_segments(features_df, block_hours=block_hours)
    assert collect_sorted_rows(expand_samples(segments_df)) == expected
    assert collect_sorted_rows(get_sample_keys(build_segments(features_df, ()))) == [
        row[:2] for row in expected
    ]
    assert count_samples(segments_df) == (
        len(expected),
        sum(not row[-1] for row in expected),
    )


def test_samples_support_custom_shape(spark):
    series = {i: pad_channels(float(i)) for i in (0, 1, 2, 3, 4, 5, 7, 8, 9, 10)}
    shape = SampleShape(input_hours=2, horizon=3)
    segments_df = build_segments(
        make_features_df(spark, {"a": series}), ["value", "rain"], shape, 2
    )
    assert collect_sorted_rows(
        expand_samples(segments_df, shape), "time", "x", "y"
    ) == [
        (hour(1), [[0, 1], [1, 1]], [2, 3, 4]),
        (hour(2), [[1, 1], [2, 1]], [3, 4, 5]),
    ]


def test_block_join_produces_same_segments_with_one_shuffle_per_side(spark):
    readings = [
        {
            "location": name,
            "lat": lat,
            "datetime": format_timestamp(hour(i)),
            "value": i / 7,
        }
        for name, lat, gap in [
            ("a", 37.5, 90),
            ("b", 37.52, 250),
            ("c", 37.8, 0),
            ("far", 39.0, 0),
        ]
        for i in range(400)
        if i != gap
    ]
    times = [hour(i) for i in range(380) if i != 170]
    times += [hour(i) + timedelta(minutes=30) for i in (20, 170)]
    wind_directions = [None if i == 30 else float(i) for i in range(len(times))]
    bodies = [
        make_weather_body(times, wind_direction_10m=wind_directions),
        make_weather_body(times[60:], lat=37.81),
    ]
    payloads_df = table(spark, "weather_archive", [{"body": body} for body in bodies])
    observations = observe(
        table(spark, "readings", readings), payloads_df, Rules(min_history_hours=10)
    )

    features_df = observations.features()
    scaler = fit_scaler(features_df)
    expected = collect_sorted_rows(build_segments(features_df))
    assert {location for location, *_ in expected} == {"a", "b", "c"}
    assert collect_sorted_rows(observations.stretches()) == expected
    assert collect_sorted_rows(observations.stretches(scaler)) == collect_sorted_rows(
        build_segments(standardize(features_df, scaler))
    )
    assert (
        get_executed_plan(observations.stretches()).count("Exchange hashpartitioning")
        == 2
    )


def test_scored_samples_match_expanded_samples(spark, ragged_series):
    segments_df = build_segments(make_features_df(spark, ragged_series))
    scored_df = score_samples(
        segments_df, ("y", "yesterday"), predicted=lambda x: x[:, :, 0]
    )
    past_values = F.transform("x", lambda channels: channels[0])
    expected_df = expand_samples(segments_df).withColumns(
        {"yesterday": past_values, "predicted": F.when(F.col("complete"), past_values)}
    )
    assert_same_rows(scored_df, expected_df.select(*scored_df.columns), tolerance=0)


def test_constant_channel_has_null_correlation(spark):
    series = {i: pad_channels(i / 9, -i / 3, 0.1, None) for i in range(60)}
    correlations_df = compute_lead_correlations(
        build_segments(make_features_df(spark, {"a": series}))
    )
    assert correlations_df.count() == 576
    assert collect_sorted_rows(correlations_df.filter("horizon = 24").drop("horizon"))[
        :4
    ] == [
        (0, 13, pytest.approx(1)),
        (1, 13, pytest.approx(-1)),
        (2, 13, None),
        (3, 0, None),
    ]


def make_sample_keys_df(spark, pairs):
    rows = [(str(location), hour(offset)) for location, offset in pairs]
    return spark.createDataFrame(rows, "location string, time timestamp_ntz")


def test_random_split_preserves_ratios_and_is_independent_of_partitioning(spark):
    keys_df = make_sample_keys_df(spark, np.ndindex(10, 2000))
    assignments = collect_sorted_rows(splits.with_split(keys_df, splits.random_split()))
    assert (
        collect_sorted_rows(
            splits.with_split(keys_df.repartition(3), splits.random_split())
        )
        == assignments
    )
    for month in (1, 2, 3):
        counts = Counter(split for _, time, split in assignments if time.month == month)
        for name, ratio in {"train": 0.64, "validation": 0.16, "test": 0.2}.items():
            assert abs(counts[name] / counts.total() - ratio) < 2.5 / math.sqrt(
                counts.total()
            )


def test_time_splits_have_no_overlapping_hours(spark):
    keys_df = make_sample_keys_df(spark, np.ndindex(2, 1000))
    by_split = splits.with_split(keys_df, splits.time_split(keys_df)).groupBy("split")
    assert collect_sorted_rows(
        by_split.agg(F.min("time").alias("first"), F.max("time").alias("last"))
    ) == [
        ("test", hour(847), hour(999)),
        ("train", hour(0), hour(639)),
        ("unused", hour(640), hour(846)),
        ("validation", hour(687), hour(799)),
    ]


def test_station_folds_are_assigned_round_robin_in_code_point_order(spark):
    names = ["a", "B", "é", "～", "\U0001f32b", *(f"site {i}" for i in range(300))]
    folds_df = splits.assign_station_folds(
        make_sample_keys_df(spark, [(name, 0) for name in names * 2]), 5
    )
    assert collect_sorted_rows(folds_df) == [
        (name, i % 5) for i, name in enumerate(sorted(names))
    ]
