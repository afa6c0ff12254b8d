"""Tests for shuffle and write volume in the readings-to-samples pipeline, using synthetic data."""

import random
from datetime import datetime, timedelta
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hazecast import session
from hazecast.config import Rules
from hazecast.operators import cleaning
from hazecast.operators.evaluation import approximate_percentiles
from hazecast.operators.features import build_channels
from hazecast.operators.sequences import build_segments
from hazecast.operators.spans import pack_spans, unpack_spans
from hazecast.operators.splits import time_split
from hazecast.operators.weather import (
    HOUR_COLUMNS,
    attach_weather,
    build_hourly_weather,
)
from hazecast.plans.observations import build_clean_hours, observe
from hazecast.sources.storage import materialize
from hazecast.sources.tables import Tables
from tests.building import (
    hour,
    format_timestamp,
    table,
    make_weather_body,
    write_tables,
)
from tests.comparing import (
    assert_same_rows,
    collect_sorted_rows,
    settings,
    get_shuffle_metrics,
)

STATIONS, HOURS = 20, 500


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write stations with one gap each, sharing a weather cell with one missing hour and one off-hour timestamp."""
    rng = random.Random(5)
    readings = [
        {
            "location": f"site {station_idx}",
            "location_id": 2 * station_idx + hour_idx // 300,
            "lat": 37.5 + max(station_idx, 1) / 1e4,
            "datetime": format_timestamp(
                hour(hour_idx).replace(second=rng.randrange(60))
            ),
            "value": rng.randrange(400) / 10,
        }
        for station_idx in range(STATIONS)
        for hour_idx in range(HOURS)
        if hour_idx != 60 + 11 * station_idx
    ]
    times = [
        hour(hour_idx).replace(minute=30 * (hour_idx == 400))
        for hour_idx in range(1, HOURS)
    ]
    rain = [None if hour_idx == 200 else hour_idx % 7 for hour_idx in range(1, HOURS)]
    payloads = [{"body": make_weather_body(times, rain=rain)}]
    tables_dir = tmp_path_factory.mktemp("tables")
    return write_tables(tables_dir, readings=readings, weather_archive=payloads)


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return Tables(spark, data_dir)


@pytest.fixture(scope="module")
def seen(tables):
    return observe(
        tables["readings"], tables["weather_archive"], Rules(min_history_hours=10)
    )


def join_weather_hourly(observations):
    hours = cleaning.select_station_hours(observations.hours, observations.sites)
    return attach_weather(hours, observations.weather).select("location", *HOUR_COLUMNS)


def test_weather_join_shuffles_packed_spans(seen):
    joined = seen.joined()
    [shuffle] = get_shuffle_metrics(joined, "value")
    assert shuffle.rows < STATIONS * HOURS / 20
    assert_same_rows(joined, join_weather_hourly(seen), tolerance=0)
    assert joined.select(F.count_distinct("time")).first()[0] == HOURS - 2


def test_segmentation_shuffles_packed_spans(seen):
    segments = seen.stretches()
    [shuffle] = get_shuffle_metrics(segments, "value")
    assert 0 < shuffle.rows < STATIONS * HOURS / 20
    expected = build_segments(build_channels(join_weather_hourly(seen)))
    assert_same_rows(segments, expected, tolerance=0)


@pytest.mark.parametrize("size", [0, 1, 120_000])
def test_span_packing_round_trips_null_keys_and_unsorted_rows(spark, size):
    df = spark.range(size, numPartitions=1).selectExpr(
        "nullif(string(id % 7), '3') AS name",
        "TIMESTAMP_NTZ '1969-12-20 00:00' + make_dt_interval(0, int(id * 11 % 9001)) AS time",
        "nullif(id, 5) AS value",
    )
    unpacked = unpack_spans(pack_spans(df, ["name"], ["value"]), ["value"])
    assert_same_rows(unpacked.select(*df.columns), df)


def test_readings_are_shuffled_with_timestamp_encoded_as_one_number(tables):
    readings = tables["readings"]
    sites = materialize(
        cleaning.build_site_lookup(cleaning.compute_station_centroids(readings)),
        "sites",
    )
    hours = cleaning.select_hourly_readings_by_name(readings, sites)
    assert sum(
        shuffle.rows for shuffle in get_shuffle_metrics(hours, "value")
    ) == STATIONS * (HOURS - 1)
    for column in ("time", "seconds_off", "_hour_no"):
        assert sum(shuffle.rows for shuffle in get_shuffle_metrics(hours, column)) == 0


def test_encoded_timestamp_ranks_by_distance_to_hour_then_lexicographically(spark):
    rng, readings, expected = random.Random(3), [], []
    variants = [
        (offset, zone)
        for offset in (-1799, -1, 0, 1, 1799)
        for zone in ("-08:00", "-07:00")
    ]
    for time in (hour(hour_idx, datetime(1970, 1, 1)) for hour_idx in range(-100, 100)):
        sort_keys = []
        for offset, zone in rng.sample(variants, 2):
            readings.append(
                {"datetime": format_timestamp(time + timedelta(seconds=offset), zone)}
            )
            sort_keys.append((abs(offset), readings[-1]["datetime"], len(readings)))
        expected.append((time, min(sort_keys)[-1]))
    hours = build_clean_hours(table(spark, "readings", readings))
    assert collect_sorted_rows(hours, "time", "ingest_seq") == expected


def test_weather_is_colocated_by_week_regardless_of_signed_zero(spark):
    payloads = [
        {"body": make_weather_body(map(hour, range(HOURS)), lon=lon)}
        for lon in (0.0, -0.0)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = build_hourly_weather(table(spark, "weather_archive", payloads)).collect()
    times = [row.time for row in rows]
    assert sorted(times) == list(map(hour, range(HOURS)))
    assert sum(np.diff(times) != timedelta(hours=1)) <= 3


@pytest.mark.parametrize("column", ["time", "ingest_seq"])
def test_increasing_columns_of_clean_hours_are_delta_encoded(seen, column):
    footers = [pq.read_metadata(urlparse(uri).path) for uri in seen.hours.inputFiles()]
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    chunks = [
        row_group.column(seen.hours.columns.index(column)) for row_group in row_groups
    ]
    assert all("DELTA_BINARY_PACKED" in chunk.encodings for chunk in chunks)
    assert (
        0 < sum(chunk.total_compressed_size for chunk in chunks) < STATIONS * HOURS / 4
    )


def test_highly_compressed_hours_are_not_coalesced_into_too_few_partitions(
    spark, seen, monkeypatch
):
    expected = seen.stretches().toArrow()
    monkeypatch.setattr(session, "_ROWS_PER_SORT", 1000)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 3)
    with settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        segments = seen.stretches()
        assert segments.rdd.getNumPartitions() == 13
        assert_same_rows(segments, expected, tolerance=0)


def test_sketches_are_shuffled_once_per_core_regardless_of_partition_count(
    spark, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 3)
    df = spark.range(100_000, numPartitions=40).selectExpr("id % 2 AS parity", "id")
    percentiles = approximate_percentiles(
        df, ["parity"], F.col("id"), (5, 50, 95), accuracy=1000
    )
    assert [shuffle.rows for shuffle in get_shuffle_metrics(percentiles, "parity")] == [
        2 * 3
    ]
    assert collect_sorted_rows(percentiles) == [
        (parity, percentile, 50_000, pytest.approx(1000 * percentile, abs=200))
        for parity in (0, 1)
        for percentile in (5, 50, 95)
    ]
