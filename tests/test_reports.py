"""Tests for report queries, using synthetic tables small enough to verify by hand."""

from datetime import UTC, date, datetime

import pytest
from pytest import approx
from hazecast.queries.registry import QUERIES
from tests.building import NAN, START, hour, format_timestamp, write_tables
from tests.comparing import collect_sorted_rows

# The length of a degree of latitude at 37.5 degrees north.
MILES_PER_DEGREE = 68.964
# The request is made at 16:00 local time, i.e. hour(-8).
REQUEST_TIMESTAMP = int(START.replace(tzinfo=UTC).timestamp())


def make_alternating_readings(location, hours, lat=37.5):
    """Return readings with a value of 10 on even hours and 20 on odd hours."""
    return [
        {
            "location": location,
            "lat": lat,
            "datetime": format_timestamp(hour(n)),
            "value": 10.0 + n % 2 * 10,
        }
        for n in hours
    ]


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, **tables: collect_sorted_rows(
        QUERIES[name](spark, write_tables(tmp_path, **tables))
    )


def test_quality_report_counts_each_failed_check(report):
    readings = [
        {"value": NAN, "lat": -37.5},
        {"value": None, "lon": NAN, "location": " \t"},
        {"value": -0.1, "lon": 122.0, "datetime": format_timestamp(hour(0), "Z")},
        {"value": 100.0, "datetime": None},
        {"value": 100.1, "datetime": None},
        {"value": -5.0, "parameter": "PM25"},
        {"folder_month": 2},
    ]
    assert report("reading_quality_report", readings=readings) == [
        (1, 2024, 1, 5, 2, 1, 1, 2, 1, 3, 1),
        (1, 2024, 2, 1, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_position_spread_weights_readings_equally(report):
    readings = [
        {"lat": 37.4},
        {"lat": -37.4},
        {"lat": 37.7, "location_id": 2},
        {"lat": None},
    ]
    max_miles, mean_miles = (
        approx(degrees * MILES_PER_DEGREE, rel=1e-4) for degrees in (0.2, 0.4 / 3)
    )
    assert report("station_position_spread", readings=readings) == [
        ("Pier", 2, 2, max_miles, mean_miles)
    ]


def test_duplicates_conflict_only_if_clamped_values_differ(report):
    next_hour = format_timestamp(hour(1))
    readings = [
        {"value": 7.0, "location_id": 2},
        {"value": 3.0},
        {"value": None},
        {"value": 100.0, "datetime": next_hour},
        {"value": 250.0, "datetime": next_hour},
    ]
    expected = [(2, "Pier", format_timestamp(hour(0)), 3, 3, 2, 0, 7)]
    assert report("conflicting_duplicates", readings=readings) == expected


def test_coverage_reports_missing_months_and_late_arriving_readings(report):
    readings = [
        {"landed_at": datetime(2025, 1, 14, 23, 59)},
        {"landed_at": datetime(2025, 1, 15)},
        {"parameter": "o3", "folder_month": 2},
        {"folder_year": 2025},
        {"location_id": 2},
    ]
    assert report(
        "archive_month_coverage", readings=readings, station_catalog=[{}]
    ) == [
        (1, date(2024, 1, 1), 2, 1),
        *((1, date(2024, month, 1), 0, 0) for month in range(2, 13)),
    ]


def test_duplicate_readings_do_not_increase_hour_count(report):
    readings = make_alternating_readings(
        "Pier", [0, 0, 1, 64, 9000]
    ) + make_alternating_readings("Yard", range(1001))
    readings += [{"datetime": "2024-01-01T00:45:00-08:00"}, {"datetime": "never"}]
    expected = [("Pier", 6, 4, False), ("Yard", 1001, 1001, True)]
    assert report("station_hours_approx", readings=readings) == expected
