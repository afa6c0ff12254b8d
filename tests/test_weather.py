"""Tests for weather payloads and their join to readings. Malformed bodies are synthetic."""

import random
from dataclasses import replace

import pytest

from hazecast.config import DEFAULT_RULES
from hazecast.operators.weather import build_hourly_weather
from hazecast.plans.observations import observe
from hazecast.queries.deliveries import weather_payload_audit
from tests.building import (
    hour,
    format_timestamp,
    table,
    make_weather_body,
    write_tables,
)
from tests.comparing import collect_sorted_rows

TWO_HOURS = [hour(0), hour(1)]


def test_payload_audit_assigns_first_matching_status(spark, tmp_path):
    valid_body = make_weather_body(TWO_HOURS)
    malformed_bodies = [
        None,
        "",
        "null",
        valid_body[:-1],
        valid_body[:-2],
        valid_body + "}",
        valid_body + " trailing",
        valid_body + ',"extra":1',
        valid_body + '],"x":[1',
        valid_body + ",{}]}",
        f'{valid_body}],"values":[{valid_body}',
        valid_body + valid_body,
        f"{valid_body},{valid_body}",
        f"[{valid_body}]",
        valid_body.replace('"', "'"),
        make_weather_body(TWO_HOURS, lat="37.5"),
        make_weather_body(TWO_HOURS, lon=None),
        make_weather_body(TWO_HOURS, time="noon"),
        make_weather_body(TWO_HOURS, rain=5),
        make_weather_body(TWO_HOURS, rain=["1", 2]),
        make_weather_body(TWO_HOURS, rain=["NaN"]),
        make_weather_body(TWO_HOURS, rain=[True, 2]),
    ]
    cases = [
        ({"body": valid_body, "http_status": None}, "refused", None, None),
        ({"body": "<html>", "http_status": 502}, "refused", None, None),
        *(({"body": body}, "malformed", None, None) for body in malformed_bodies),
        ({"body": make_weather_body(TWO_HOURS, rain=[1])}, "ragged", None, None),
        ({"body": make_weather_body(TWO_HOURS, rain=[])}, "ragged", None, None),
        ({"body": f" {valid_body}\n"}, "ok", 2, 0),
        ({"body": make_weather_body([])}, "ok", 0, 0),
        (
            {"body": valid_body.replace('"elevation": 5', '"elevation": "high"')},
            "ok",
            2,
            0,
        ),
        ({"body": make_weather_body(TWO_HOURS, time=[7, None], other="x")}, "ok", 2, 0),
        (
            {"body": make_weather_body(TWO_HOURS, rain=None, snowfall=[None, 2])},
            "ok",
            2,
            3,
        ),
    ]
    data_dir = write_tables(
        tmp_path, weather_archive=[payload for payload, *_ in cases]
    )
    audit_df = weather_payload_audit(spark, data_dir, str(tmp_path / "out"))
    expected = [
        (payload_id, *outcome)
        for payload_id, (_, *outcome) in enumerate(cases, start=1)
    ]
    assert (
        collect_sorted_rows(
            audit_df, "payload_id", "status", "entries", "missing_values"
        )
        == expected
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "out/quarantined_payloads"))
    rejected = [row[:2] for row in expected if row[1] != "ok"]
    assert collect_sorted_rows(quarantine_df, "payload_id", "status") == rejected


def test_deduplication_keeps_entire_row_from_latest_fetch(spark):
    payloads = [
        {"fetched_at": hour(9), "body": make_weather_body([hour(0)], rain=None)},
        {"body": make_weather_body([hour(0), hour(1), hour(2)], rain=[1, 2, 3])},
        {
            "body": make_weather_body([hour(1), None, hour(1)], rain=[4, 5, 6]).replace(
                ": 5,", ': "5",'
            )
        },
    ]
    weather_df = build_hourly_weather(table(spark, "weather_archive", payloads))
    assert collect_sorted_rows(weather_df, "time", "rain", "w_elevation") == [
        (hour(0), None, 5),
        (hour(1), 4, None),
        (hour(2), 3, 5),
    ]


def test_deduplicates_payloads_with_full_day_or_partial_overlap(spark):
    rng = random.Random(2)
    payloads, expected = [], {}
    for i in range(40):
        start_hour = rng.choice([0, 24, 48, rng.randrange(60)])
        times = [
            hour(start_hour + offset)
            for offset in range(rng.choice([0, 5, 24, 48, 55]))
        ]
        times *= rng.choice([1, 2])
        rain = [1000 * i + position for position in range(len(times))]
        payloads.append({"body": make_weather_body(times, rain=rain)})
        expected.update(reversed(list(zip(times, rain))))
    weather_df = build_hourly_weather(table(spark, "weather_archive", payloads))
    assert collect_sorted_rows(weather_df, "time", "rain") == sorted(expected.items())


def test_min_history_is_checked_before_dropping_hours_without_weather(spark):
    # Spherical distance would put the first station 3.0035 miles from the grid cell and drop it.
    stations = {
        "near": (37.54347, 4),
        "far": (37.5436, 4),
        "brief": (37.5, 3),
        "remote": (38.0, 4),
    }
    readings = [
        {"location": name, "lat": lat, "datetime": format_timestamp(hour(i))}
        for name, (lat, num_hours) in stations.items()
        for i in range(num_hours)
    ]
    payloads = [{"body": make_weather_body(TWO_HOURS, 37.5, -122.0, rain=[None, 2])}]
    observations = observe(
        table(spark, "readings", readings),
        table(spark, "weather_archive", payloads),
        replace(DEFAULT_RULES, min_history_hours=3),
    )
    assert collect_sorted_rows(
        observations.joined(), "location", "time", "rain", "distance_mi"
    ) == [
        ("near", hour(0), None, pytest.approx(2.997883)),
        ("near", hour(1), 2, pytest.approx(2.997883)),
    ]
    assert collect_sorted_rows(
        observations.sites.filter("w_lat IS NULL"), "location"
    ) == [("remote",)]
