"""Tests for contiguous runs, gap filling and summaries of hourly time series."""

from datetime import date

from hazecast.operators import series
from tests.building import hour
from tests.comparing import collect_sorted_rows


def make_hourly_df(spark, **stations):
    rows = [
        (location, hour(offset), float(value))
        for location, values in stations.items()
        for offset, value in values.items()
    ]
    return spark.createDataFrame(
        rows, "location string, time timestamp_ntz, value double"
    )


def test_run_summary_includes_gaps_and_sample_counts(spark):
    hourly_df = make_hourly_df(
        spark, a=dict.fromkeys([*range(50), 51, *range(60, 107)], 1), b={50: 1}
    )
    assert collect_sorted_rows(series.summarize_runs_and_gaps(hourly_df)) == [
        ("a", hour(0), hour(49), 50, None, 3),
        ("a", hour(51), hour(51), 1, 2, 0),
        ("a", hour(60), hour(106), 47, 9, 0),
        ("b", hour(50), hour(50), 1, None, 0),
    ]


def test_merges_adjacent_overlapping_and_nested_runs(spark):
    intervals = [(0, 9), (2, 3), (2, 3), (6, 7), (10, 10), (12, 14), (13, 20)]
    runs_df = spark.createDataFrame(
        [("a", hour(start), hour(end)) for start, end in intervals],
        "location string, run_start timestamp_ntz, run_end timestamp_ntz",
    )
    assert collect_sorted_rows(series.merge_runs(runs_df)) == [
        ("a", hour(0), hour(10)),
        ("a", hour(12), hour(20)),
    ]


def test_gaps_of_any_length_are_linearly_interpolated(spark):
    interpolated_df = series.interpolate_series(
        make_hourly_df(spark, a={0: 0, 1: 1, 10_001: 10_001}, b={5: 7})
    )
    gap_rows = [("a", hour(i), i, 9_999) for i in range(2, 10_001)]
    assert collect_sorted_rows(interpolated_df) == [
        ("a", hour(0), 0, 0),
        ("a", hour(1), 1, 0),
        *gap_rows,
        ("a", hour(10_001), 10_001, 0),
        ("b", hour(5), 7, 0),
    ]


def test_daily_summary_uses_earliest_peak_and_aqi_of_mean(spark):
    daily_df = series.summarize_daily(
        make_hourly_df(spark, a={1: 8.8, 2: 9.1, 23: 9.1, 24: 40})
    )
    assert collect_sorted_rows(daily_df.drop("location")) == [
        (date(2024, 1, 1), 3, 9.0, 9.1, hour(2), 50, "Good"),
        (date(2024, 1, 2), 1, 40, 40, hour(24), 112, "Unhealthy for Sensitive Groups"),
    ]


def test_episode_ends_at_missing_or_moderate_hour(spark):
    episodes_df = series.find_episodes_above(
        make_hourly_df(spark, a={0: 40, 1: 60, 2: 35.4, 3: 36, 5: 36})
    )
    assert collect_sorted_rows(
        episodes_df, "start_time", "hours", "mean_value", "peak_label"
    ) == [
        (hour(0), 2, 50, "Unhealthy"),
        (hour(3), 1, 36, "Unhealthy for Sensitive Groups"),
        (hour(5), 1, 36, "Unhealthy for Sensitive Groups"),
    ]
