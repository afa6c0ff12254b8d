"""Scalability tests for physical query plans and data skew handling."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hazecast import session
from hazecast.config import Rules
from hazecast.operators import cleaning
from hazecast.operators.joins import join_counted_lookup, join_lookup
from hazecast.plans.observations import build_clean_hours, observe, materialize_stations
from hazecast.queries import features
from hazecast.queries.registry import QUERIES
from hazecast.sources.storage import materialize
from hazecast.sources.tables import Tables
from tests.building import hour, format_timestamp, table, make_weather_body
from tests.comparing import (
    assert_same_rows,
    get_executed_plan,
    collect_sorted_rows,
    settings,
    count_shuffled_rows,
)

NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def plan_of(spark, small_data):
    return lambda name: get_executed_plan(QUERIES[name](spark, str(small_data)))


@pytest.fixture(scope="module")
def uneven_readings(spark):
    """Return 40 locations with 100 readings each (none is a hot key) and 360 with one each."""
    readings = [
        {
            "location": f"site {i}",
            "lat": 37.5 + i / 1e5,
            "datetime": format_timestamp(hour(offset)),
        }
        for i in range(400)
        for offset in range(1 if i % 10 else 100)
    ]
    return materialize(table(spark, "readings", readings), "readings")


def half_size_broadcast_conf(lookup_df):
    size_bytes = sum(
        Path(urlparse(file).path).stat().st_size for file in lookup_df.inputFiles()
    )
    return {
        "spark.sql.autoBroadcastJoinThreshold": str(size_bytes // 2),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_avoids_skew_from_hot_and_null_keys(spark, how):
    join_key = F.expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 3000 END")
    df = spark.range(60_000, numPartitions=8).withColumn("key", join_key)
    lookup_df = materialize(
        spark.range(2000).selectExpr("id AS key", "-id AS found"), "lookup"
    )
    joined_df = join_lookup(df, lookup_df, ["key"], how)
    assert "BroadcastHashJoin" in get_executed_plan(joined_df)
    with settings(spark, NO_BROADCAST):
        joined_df = join_lookup(df, lookup_df, ["key"], how)
        shuffle_plan, broadcast_plan = get_executed_plan(joined_df).split(
            "BroadcastExchange"
        )
        assert "SortMergeJoin" in shuffle_plan
        assert re.search(r"Filter .*xxhash64.* IN \(-?\d+,-?\d+\)", broadcast_plan)
        assert_same_rows(joined_df, df.join(lookup_df, "key", how))
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < 1.3 * sum(partition_sizes) / 8


def test_deduplication_prunes_scan_and_drops_duplicates_before_shuffle(plan_of):
    plan = plan_of("located_readings")
    before_shuffle = plan.split("Exchange hashpartitioning")[1]
    assert "WindowGroupLimit" in before_shuffle
    assert "EqualTo(parameter,pm25)" in before_shuffle
    assert "landed_at" not in plan


def test_readings_are_downsampled_to_hourly_before_first_shuffle(spark, small_data):
    readings_df = cleaning.filter_named_readings(
        Tables(spark, str(small_data))["readings"]
    )
    sites_df = materialize(
        cleaning.build_site_lookup(cleaning.compute_station_centroids(readings_df)),
        "sites",
    )
    stages = get_executed_plan(
        cleaning.select_hourly_readings_by_name(readings_df, sites_df)
    ).split("Exchange hashpartitioning")
    assert len(stages) == 3
    assert re.search(r"WindowGroupLimit \[time.*_stamp.*Partial", stages[-1])


def test_only_skewed_station_requires_second_shuffle(spark):
    base_readings = [
        {"location": f"site {i}", "lat": 37 + i // 2 / 100} for i in range(40)
    ]

    def get_pre_dedup_stage(copies):
        readings_df = table(
            spark, "readings", base_readings + base_readings[:1] * copies
        )
        sites_df = materialize(
            cleaning.build_site_lookup(cleaning.compute_station_centroids(readings_df)),
            "sites",
        )
        hourly_df = cleaning.select_hourly_readings_by_name(readings_df, sites_df)
        assert collect_sorted_rows(hourly_df, "ingest_seq") == [
            (i,) for i in range(1, 40, 2)
        ]
        return get_executed_plan(hourly_df).split("Exchange hashpartitioning")[-1]

    assert "Scan" not in get_pre_dedup_stage(copies=0)
    assert re.search(
        r"WindowGroupLimit .*Partial.*Scan", get_pre_dedup_stage(copies=100), re.DOTALL
    )


def test_scoring_returns_only_required_columns(plan_of):
    [scoring_node] = re.findall(r"MapInArrow.*", plan_of("score_lstm_model"))
    assert (
        "predicted" in scoring_node
        and " y#" not in scoring_node
        and "yesterday" not in scoring_node
    )


def test_samples_are_not_shuffled_after_segmentation(plan_of):
    after_segmentation = plan_of("score_linear_model").split("collect_list")[0]
    assert "MapInArrow" in after_segmentation
    assert "Exchange" not in after_segmentation


@pytest.mark.parametrize("name", ["address_nearest_station"])
def test_plan_has_no_cartesian_or_nested_loop_join(plan_of, name):
    plan = plan_of(name)
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_standardized_features_are_sorted_before_adding_derived_columns(
    spark, small_data, monkeypatch
):
    monkeypatch.setattr(features, "store_table", lambda df, *_, **__: df)
    output_df = features.standardized_features(spark, str(small_data))
    _, before_sort = get_executed_plan(output_df).split("Exchange rangepartitioning")
    assert "SIN(" not in before_sort.upper()
    keys = [(row.location, row.time) for row in output_df.collect()]
    assert keys and keys == sorted(keys)


def test_site_join_avoids_shuffling_frequent_keys_above_broadcast_threshold(
    spark, uneven_readings
):
    sites_df = materialize(
        cleaning.build_site_lookup(cleaning.compute_station_centroids(uneven_readings)),
        "sites",
    )
    expected = collect_sorted_rows(
        cleaning.select_hourly_readings_by_name(uneven_readings, sites_df)
    )
    with settings(spark, half_size_broadcast_conf(sites_df)):
        hourly_df = cleaning.select_hourly_readings_by_name(uneven_readings, sites_df)
        assert 360 <= count_shuffled_rows(hourly_df, "location") <= 3 * 360
        assert collect_sorted_rows(hourly_df) == expected and len(expected) == 4360


def test_incorrect_or_null_counts_do_not_affect_lookup_join_result(spark):
    df = spark.range(3000).selectExpr("id", "nullif(id % 600, 7) AS key")
    lookup_df = spark.range(500).selectExpr(
        "nullif(id, 9) AS key", "nullif(id % 50, 3) AS partners"
    )
    lookup_df = materialize(lookup_df, "lookup")
    with settings(spark, half_size_broadcast_conf(lookup_df)):
        joined_df = join_counted_lookup(df, lookup_df, ["key"], "partners")
        assert_same_rows(joined_df, df.join(lookup_df, "key"))


def test_sort_partitions_scale_with_reading_count(uneven_readings, monkeypatch):
    sites_df = materialize(
        cleaning.build_site_lookup(cleaning.compute_station_centroids(uneven_readings)),
        "sites",
    )
    expected = collect_sorted_rows(
        cleaning.select_hourly_readings_by_name(uneven_readings, sites_df)
    )
    monkeypatch.setattr(session, "_ROWS_PER_SORT", 200)
    hourly_df = cleaning.select_hourly_readings_by_name(uneven_readings, sites_df)
    assert hourly_df.rdd.getNumPartitions() == 22
    assert collect_sorted_rows(hourly_df) == expected


def test_name_join_avoids_shuffling_long_series_above_broadcast_threshold(
    spark, uneven_readings
):
    hourly_df = build_clean_hours(uneven_readings)
    stations_df = materialize_stations(hourly_df, "hours")
    expected = collect_sorted_rows(cleaning.with_canonical_name(hourly_df, stations_df))
    with settings(spark, half_size_broadcast_conf(stations_df)):
        named_df = cleaning.with_canonical_name(hourly_df, stations_df)
        assert count_shuffled_rows(named_df, "aq_lat") == 2 * 360
        assert collect_sorted_rows(named_df) == expected and len(expected) == 4360


def test_segment_partitions_scale_with_row_count_without_extra_shuffle(
    spark, uneven_readings, monkeypatch
):
    payloads_df = table(
        spark, "weather_archive", [{"body": make_weather_body(map(hour, range(100)))}]
    )
    observations = observe(uneven_readings, payloads_df, Rules(min_history_hours=10))
    expected = collect_sorted_rows(observations.stretches())
    monkeypatch.setattr(session, "_ROWS_PER_SORT", 200)
    segments_df = observations.stretches()
    assert get_executed_plan(segments_df).count("Exchange hashpartitioning") == 2
    assert segments_df.rdd.getNumPartitions() == 27
    assert collect_sorted_rows(segments_df) == expected and len(expected) == 40
