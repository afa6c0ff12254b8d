"""Tests for neural networks, gradients, model storage, early stopping and trial selection."""

import math
import os
import subprocess
import sys
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from hazecast.layout import CHANNELS
from hazecast.models.scaler import IncompatibleModelError, Scaler
from hazecast.models.scoring import ExternalModel, score_inputs
from hazecast.operators.training_logs import (
    select_best_trials,
    find_early_stopping_points,
)
from hazecast.sources.models import read_forecaster, read_forecasters
from hazecast.sources.storage import store_table
from hazecast.sources.tables import Tables
from tests.building import INF, NAN, table
from tests.comparing import collect_sorted_rows

SCALER = Scaler(tuple(np.arange(24.0).tolist()), (2.0,) * 24)
WeightRow = Row("layer_no", "layer_kind", "tensor", "row_no", "weights")


def test_multithreaded_ridge_fit_completes_after_fork():
    script = (
        "import subprocess, numpy; from hazecast.models.linear import Moments, fit_ridge;"
        "subprocess.run('true', preexec_fn=int); fit_ridge(Moments(numpy.eye(601)))"
    )
    env = os.environ | {
        "OPENBLAS_NUM_THREADS": "8",
        "PYTHONPATH": os.pathsep.join(sys.path),
    }
    subprocess.run([sys.executable, "-c", script], env=env, check=True, timeout=60)


def test_size_limit_applies_per_model(spark, small_data, folder):
    def write_model_copies(name_expr):
        for table_name in ("model_weights", "model_scalers"):
            linear_df = Tables(spark, str(small_data))[table_name].filter(
                "model_name = 'linear'"
            )
            copies_df = linear_df.selectExpr("*", "explode(sequence(1, 40)) AS copy")
            store_table(
                copies_df.withColumn("model_name", F.expr(name_expr)),
                folder,
                f"{table_name}.parquet",
            )
        return Tables(spark, folder.path)

    assert len(read_forecasters(write_model_copies("string(copy)"))) == 40
    with pytest.raises(IncompatibleModelError, match="huge has more than"):
        read_forecasters(write_model_copies("'huge'"))


def test_rejects_mismatched_scaler_channels_and_unknown_model(spark, small_data):
    swapped = (*CHANNELS[:-2], CHANNELS[-1], CHANNELS[-2])
    with pytest.raises(IncompatibleModelError, match="channels"):
        Scaler.from_rows(
            Row(channel_no=i, channel=name) for i, name in enumerate(swapped)
        )
    with pytest.raises(IncompatibleModelError, match="no model"):
        read_forecaster(Tables(spark, str(small_data)), "unheard of")


def test_external_model_loads_on_executor_and_scores_only_complete_inputs(spark):
    def load_model():
        unpicklable = (n for n in [10])
        offset = next(unpicklable)
        return lambda x: np.nan_to_num(x[:, :, 0]) + offset

    complete = [[1.0] * 24] * 24
    all_nulls = [[None] * 24] * 24
    inputs = enumerate([all_nulls, None, complete[:3], complete])
    df = spark.createDataFrame(inputs, "id int, x array<array<double>>")
    assert collect_sorted_rows(
        score_inputs(df.coalesce(1), ExternalModel(load_model))
    ) == [
        *((i, None) for i in range(3)),
        (3, [11.0] * 24),
    ]


def test_early_stopping_uses_epoch_number_and_ignores_later_epochs(spark):
    runs = {
        1: {1: 0.5, 2: 0.4, 3: 0.4, 11: NAN, 12: -INF, 13: 0.1},
        2: {1: 0.5, 30: 0.4, 31: None},
        3: {9: None, 10: NAN, 11: 0.1},
    }
    logs = [
        {"run": run, "epoch": epoch, "val_loss": loss}
        for run, losses in runs.items()
        for epoch, loss in losses.items()
    ]
    stopping_points_df = find_early_stopping_points(
        table(spark, "training_logs", logs * 2)
    )
    assert collect_sorted_rows(stopping_points_df.drop("job_id", "phase", "trial")) == [
        (1, True, 12, 2, 0.4),
        (2, False, 31, 30, 0.4),
        (3, True, 10, None, None),
    ]


def test_best_trial_has_lowest_mean_loss_across_scored_runs(spark):
    params = {"units": [32], "dropout": [0.1], "learning_rate": 0.01}
    logs = [
        {"trial": 1, "run": 1, "val_loss": NAN, "params": params},
        {"trial": 1, "run": 2, "val_loss": 0.1},
        {"trial": 1, "run": 3, "val_loss": 0.2},
        {"trial": 2, "val_loss": 0.15},
        {"trial": 3, "val_loss": None},
        {"trial": 0, "phase": "final", "val_loss": 0.01},
        {"job_id": 2, "val_loss": INF},
    ]
    assert collect_sorted_rows(
        select_best_trials(table(spark, "training_logs", logs))
    ) == [(1, 1, 0.15, 2, [32], [0.1], 0.01)]
