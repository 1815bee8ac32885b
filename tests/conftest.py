"""Shared fixtures. TEST_DATA_DIR must point to the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from millrace.session import build_session
from millrace.sources.tables import Namespace
from tests.odd_data import generate_edge_case_tables, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "millrace-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={tmp_dir / 'derby.log'}",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            # Use a zone with daylight saving time to verify that results don't depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def datasets(data_dir: str, tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return the paths of the sample, edge-case and empty datasets."""
    return {
        "sample": data_dir,
        "odd": write_dataset(
            tmp_path_factory.mktemp("odd"), generate_edge_case_tables()
        ),
        "empty": write_dataset(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture
def work(spark: SparkSession, tmp_path: Path) -> Namespace:
    return Namespace(spark, str(tmp_path))
