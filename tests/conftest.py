import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from hazecast.session import build_session
from hazecast.sources.files import Folder


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # Use a time zone with DST to expose expressions that depend on the session time zone.
    session = build_session(
        "hazecast-tests",
        master="local[*]",
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.driver.memory": "6g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Folder:
    return Folder(spark, str(tmp_path))


@pytest.fixture(scope="session")
def small_data(data_root: Path) -> Path:
    return data_root / "sf0.001"
