"""End-to-end tests that run the CLI commands as a user would."""

import gzip
import shutil

import pyarrow.parquet as pq
import pytest

from hazecast.cli import main

pytestmark = pytest.mark.usefixtures("spark")


def run(command):
    main(command.split())


def test_retrain(small_data, tmp_path, capsys):
    (tmp_path / "readings").mkdir()
    shutil.copy(small_data / "readings.parquet", tmp_path / "readings")
    run(
        f"retrain --data {small_data} --landing {tmp_path} --output {tmp_path}/out"
        " --run-at 2025-01-31T20:00-08:00"
    )
    assert "forecaster-2025-02-01-04-00-00" in capsys.readouterr().out


def test_query(small_data, tmp_path, capsys):
    run(f"query weather_payload_audit --data {small_data} --save-to {tmp_path}")
    assert "missing_values" in capsys.readouterr().out
    assert (tmp_path / "quarantined_payloads").exists()
    assert len(pq.read_table(tmp_path / "results/weather_payload_audit"))
