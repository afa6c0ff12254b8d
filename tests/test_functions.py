"""Tests for column expressions, covering edge cases and parity with Python implementations."""

import csv
import io
import random
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hazecast.config import DEFAULT_RULES, BoundingBox, Months
from hazecast.functions import arrays, clock, numbers, text
from hazecast.functions.aqi import aqi_columns, aqi_index
from hazecast.functions.geodesy import POLE_TO_POLE_MILES, with_distance
from tests.brute_force import vincenty_miles
from tests.building import INF, NAN, evaluate_expression

few_examples = settings(max_examples=8, deadline=None, database=None)


@pytest.fixture(scope="module")
def v(spark):
    return F.col("v")


def test_training_window_excludes_current_month():
    months = Months.before(date(2024, 3, 15), 12)
    assert (months.date_from, months.date_to) == (date(2023, 3, 1), date(2024, 2, 29))


def test_month_filter_spans_year_boundary(spark, v):
    in_range = clock.in_months(v[0], v[1], Months.before(date(2024, 3, 15), 12))
    partitions = [[2023, 2], [2023, 3], [2023, 12], [2023, 13], [2024, 2], [2024, 3]]
    assert evaluate_expression(spark, in_range, "array<int>", partitions) == [
        False,
        True,
        True,
        False,
        True,
        False,
    ]


def test_bounding_box_rejects_inverted_bounds():
    with pytest.raises(ValueError, match="west to east"):
        BoundingBox(west=1, south=0, east=0, north=1)


def test_strip_trims_only_unicode_whitespace(spark, v):
    names = ["\t A  b 　", "​A", " ", None]
    assert evaluate_expression(spark, text.strip(v), "string", names) == [
        "A  b",
        "​A",
        "",
        None,
    ]
    assert evaluate_expression(spark, text.has_text(v), "string", names) == [
        True,
        True,
        False,
        False,
    ]


def test_normalize_address_normalizes_case_and_whitespace_but_not_unicode_form(
    spark, v
):
    addresses = [" 12\t\nÉLM  Road ", "12 Élm Road"]
    assert evaluate_expression(
        spark, text.normalize_address(v), "string", addresses
    ) == ["12 élm road", "12 élm road"]


def test_clamp_maps_null_and_nan_to_lower_bound(spark, v):
    values = [-3.0, 42.5, 250.0, None, NAN, INF, -INF]
    clamped = evaluate_expression(spark, numbers.clamp(v, 0.0, 100.0), "double", values)
    assert clamped == [0, 42.5, 100, 0, 0, 100, 0]


@pytest.mark.parametrize(
    ("degrees", "mean"),
    [
        ([37.000001, 37.000002], 37.000002),
        ([37.000002, 37.000003], 37.000002),
        ([37.1234565] * 7, 37.123456),
        ([37.0, NAN, INF, None, 37.2], 37.1),
        ([1e300, 3e300], 2e300),
        ([NAN, None], None),
    ],
)
def test_mean_degrees_is_exact_and_rounds_half_to_even(spark, v, degrees, mean):
    assert evaluate_expression(spark, numbers.mean_degrees(v), "double", degrees) == [
        mean
    ]


def test_parse_reading_time_drops_offset_without_timezone_conversion(spark, v):
    valid = ["2024-02-29T05:00:00-08:00", "2024-03-10T02:30:00-07:00"]
    invalid = [
        "2024-01-01T05:00:00+00:00",
        "2024-01-01T05:00:00Z",
        "2024-01-01T05:00:00",
        "2023-02-29T05:00:00-08:00",
        "2024-01-01T24:00:00-08:00",
        "2024-01-01T05:00:60-08:00",
        "2024-01-01 05:00:00-08:00",
        "2024-01-01T05:00:00-08:00\n",
        "0000-01-01T05:00:00-08:00",
        None,
    ]
    parsed = clock.parse_reading_time(v, DEFAULT_RULES.utc_offsets)
    assert evaluate_expression(spark, parsed, "string", valid + invalid) == [
        datetime(2024, 2, 29, 5),
        datetime(2024, 3, 10, 2, 30),
        *[None] * len(invalid),
    ]


def test_ambiguous_dst_hours_round_trip_with_offsets(spark, v):
    epoch_seconds = [1730620800, 1730624400]
    iso_strings = ["2024-11-03T01:00:00-07:00", "2024-11-03T01:00:00-08:00"]
    local_time = clock.utc_to_local(clock.from_seconds(v), DEFAULT_RULES.zone)
    assert (
        evaluate_expression(
            spark, clock.iso_with_offset(local_time, v), "long", epoch_seconds
        )
        == iso_strings
    )
    parsed = clock.parse_reading_epoch_seconds(v, DEFAULT_RULES.utc_offsets)
    assert evaluate_expression(spark, parsed, "string", iso_strings) == epoch_seconds


@few_examples
@given(st.lists(st.integers(-(10**6), 10**7).map(lambda n: n * 300), min_size=50))
def test_hour_rounding_matches_pandas(spark, v, seconds):
    seconds += [1800, 5400, 84600, 1710037800]
    rounded = evaluate_expression(
        spark, clock.from_hour_no(clock.nearest_hour_no(v)), "long", seconds
    )
    assert rounded == list(pd.to_datetime(seconds, unit="s").round("h"))


def test_aqi_uses_lower_category_at_breakpoint_and_rounds_half_to_even(spark, v):
    expected = {
        -1.0: (0, "Good"),
        2.25: (12, "Good"),
        6.75: (38, "Good"),
        9.0: (50, "Good"),
        9.01: (50, "Moderate"),
        35.4: (100, "Moderate"),
        35.5: (100, "Unhealthy for Sensitive Groups"),
        100.0: (182, "Unhealthy"),
        225.4: (300, "Very Unhealthy"),
        500.0: (573, "Hazardous"),
        10001.0: (None, None),
        NAN: (None, None),
        None: (None, None),
    }
    actual = evaluate_expression(
        spark, F.struct(*aqi_columns(v)), "double", list(expected)
    )
    assert actual == list(expected.values())


def test_aqi_is_non_decreasing(spark, v):
    aqi_values = evaluate_expression(
        spark, aqi_index(v), "double", np.arange(-2, 300, 0.05).tolist()
    )
    assert aqi_values == sorted(aqi_values)


@few_examples
@given(
    st.lists(
        st.lists(st.none() | st.floats(-100, 100), min_size=1, max_size=12), min_size=20
    )
)
def test_linear_interpolation_matches_pandas(spark, v, series):
    series += [[None, 2.0, None, None, 8.0, None], [None, None]]
    results = evaluate_expression(spark, arrays.fill_linear(v), "array<double>", series)
    for input_values, filled in zip(series, results, strict=True):
        expected = pd.Series(input_values, dtype=float).interpolate(
            limit_direction="both"
        )
        np.testing.assert_allclose(np.array(filled, dtype=float), expected, atol=1e-9)


def compute_distances(spark, pairs):
    df = spark.createDataFrame(pairs, "a double, b double, c double, d double")
    return [
        row.distance_mi for row in with_distance(df, ("a", "b"), ("c", "d")).collect()
    ]


@pytest.mark.parametrize("reach", [1e-5, 0.1, 2, 60])
def test_distance_matches_vincenty(spark, reach):
    uniform = random.Random(1).uniform
    origins = [
        (uniform(reach - 89, 89 - reach), uniform(-180, 180)) for _ in range(200)
    ]
    pairs = [
        (lat, lon, lat + uniform(-reach, reach), lon + 2 * uniform(-reach, reach))
        for lat, lon in origins
    ]
    expected = [vincenty_miles(*pair) for pair in pairs]
    np.testing.assert_allclose(
        compute_distances(spark, pairs), expected, rtol=1e-7, atol=1e-10
    )


def test_distance_handles_identical_antipodal_and_invalid_points(spark):
    identical = (37.5, -122.0, 37.5, -122.0)
    antipodal = (0.0, 0.0, 0.0, 180.0)
    pairs = [identical, antipodal, (1.0, 1.0, None, 1.0), (1.0, 1.0, INF, 1.0)]
    assert compute_distances(spark, pairs) == [0, POLE_TO_POLE_MILES, None, None]
