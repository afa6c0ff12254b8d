"""End-to-end tests for preparation, training and retraining jobs, with reruns and restarts."""

import shutil
from datetime import date, datetime

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from hazecast.plans.promote import evaluate_challenger
from hazecast.queries import accuracy, training
from hazecast.sources.tables import Tables
from tests.brute_force import root_mean_square, tensor
from tests.building import hour, table
from tests.comparing import assert_same_rows, stated_result

AS_OF = date(2025, 1, 15)


def stop(*_):
    raise InterruptedError


def write_scoped_copy(data_dir, output_dir, first_month, landed_before=datetime.max):
    """Copy the dataset, filtering readings to a run's scope: 12 months of selected stations."""
    readings = pq.read_table(data_dir / "readings.parquet")
    year_month = pc.field("folder_year") * 100 + pc.field("folder_month")
    station_ids = stated_result("select_stations", data_dir)["location_id"]
    in_scope = (year_month >= first_month) & (year_month < first_month + 100)
    in_scope &= pc.field("location_id").isin(station_ids) & (
        pc.field("landed_at") < landed_before
    )
    pq.write_table(readings.filter(in_scope), output_dir / "readings.parquet")
    shutil.copy(data_dir / "weather_archive.parquet", output_dir)
    return output_dir


@pytest.fixture(scope="module")
def tables(spark, small_data):
    return Tables(spark, str(small_data))


@pytest.fixture(scope="module")
def scoped(small_data, tmp_path_factory):
    return write_scoped_copy(small_data, tmp_path_factory.mktemp("scoped"), 202401)


def test_challenger_is_evaluated_against_champion_lstm_on_next_month(
    spark, small_data, tmp_path
):
    comparison_df = training.retrain_champion_check(
        spark, str(small_data), str(tmp_path)
    )
    january_df = accuracy.score_lstm_model(spark, str(small_data)).filter(
        "year(time) = 2025"
    )
    assert_same_rows(
        comparison_df.selectExpr("location", "time", "champion AS predicted"),
        january_df,
    )
    results = comparison_df.toArrow()
    for name in ("champion", "challenger"):
        rmse = root_mean_square(
            tensor(results[name], 24) - tensor(results["actual"], 24)
        )
        assert results[f"{name}_rmse"].unique().to_pylist() == [pytest.approx(rmse)]
