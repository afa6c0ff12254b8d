"""Tests for selecting stations and cleaning their readings."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from hazecast.operators import cleaning
from hazecast.plans.observations import build_clean_hours, position_readings
from hazecast.queries import readings as queries
from hazecast.sources.tables import MissingColumnsError
from tests.building import NAN, make_arrow_table, hour, format_timestamp, table
from tests.comparing import collect_sorted_rows


def test_station_centroid_is_mean_of_sign_corrected_coordinates(spark):
    readings = [
        {"location": "A", "lat": 37.0, "lon": 122.0},
        {"location": "\tA ", "lat": -37.2, "lon": -122.2, "datetime": None},
        {"location": "A", "lat": NAN, "lon": None},
        {"location": "A", "lat": 0.0, "parameter": "PM25"},
        {"location": "a", "lon": None},
        {"location": " "},
        {"location": None},
    ]
    named_readings = cleaning.filter_named_readings(table(spark, "readings", readings))
    assert collect_sorted_rows(cleaning.compute_station_centroids(named_readings)) == [
        ("A", 37.1, -122.1, 3),
        ("a", 37.5, None, 1),
    ]


def test_deduplication_keeps_lowest_id_then_earliest_ingested(spark):
    readings = [
        {"location": "A", "location_id": 2},
        {"location": "B", "location_id": 1, "value": 250.0},
        {"location": "B", "location_id": 1},
        {"location": "A", "datetime": None, "value": None},
        {"location": "B", "datetime": None},
    ]
    deduplicated = cleaning.located_readings(
        position_readings(table(spark, "readings", readings))
    )
    assert collect_sorted_rows(deduplicated, "ingest_seq", "value") == [
        (2, 100),
        (4, 0),
    ]


def test_selects_reading_nearest_the_hour_without_averaging(spark):
    values_by_timestamp = {
        "2024-01-01T09:40:00-08:00": 1.0,
        "2024-01-01T10:05:00-08:00": 2.0,
        "2024-01-01T09:55:00-08:00": 3.0,
        "2024-01-01T10:00:00+00:00": 4.0,
        "2024-01-01T23:30:00-08:00": 5.0,
        "2024-03-10T02:30:00-08:00": 6.0,
        "2024-11-03T01:00:00-08:00": 7.0,
        "2024-11-03T01:00:00-07:00": 8.0,
    }
    readings = [
        {"datetime": timestamp, "value": value}
        for timestamp, value in values_by_timestamp.items()
    ]
    assert collect_sorted_rows(
        build_clean_hours(table(spark, "readings", readings)), "time", "value"
    ) == [
        (datetime(2024, 1, 1, 10), 3),
        (datetime(2024, 1, 2, 0), 5),
        (datetime(2024, 3, 10, 2), 6),
        (datetime(2024, 11, 3, 1), 8),
    ]


def test_missing_required_column_raises_error(spark, tmp_path):
    readings = make_arrow_table(
        "readings", [{"datetime": format_timestamp(hour(0))}]
    ).drop_columns(["lat"])
    pq.write_table(readings, tmp_path / "readings.parquet")
    with pytest.raises(MissingColumnsError, match="lat"):
        queries.hourly_readings(spark, str(tmp_path))


def test_monthly_percentiles_are_within_rank_error_bound(spark, data_root):
    data_dir = data_root / "sf0.01"
    readings = pq.read_table(data_dir / "readings.parquet").to_pandas()
    pm25_readings = readings.query("parameter == 'pm25'").dropna(subset="value")
    values_by_month = dict(
        list(pm25_readings.groupby(["folder_year", "folder_month"]).value)
    )
    estimates = queries.value_quantiles_approx(spark, str(data_dir)).collect()
    assert len(estimates) == 5 * len(values_by_month)
    for year, month, percentile, n, estimate in estimates:
        values = values_by_month[year, month]
        assert n == len(values) and (values == estimate).any()
        assert (values < estimate).mean() <= percentile / 100 + 0.002
        assert (values <= estimate).mean() >= percentile / 100 - 0.002
