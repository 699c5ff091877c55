"""Shared fixtures for the Spark session and the telemetry test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from fragmill.runtime import SESSION_SETTINGS
from tests.support.damage import write_corrupted_copy
from tests.support.rows import TableFactory, write_telemetry

# The tests run thousands of tiny jobs, so these settings reduce the per-job overhead.
SMALL_DATA_SETTINGS = {
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
    "spark.buffer.pageSize": "2m",
    "spark.shuffle.sort.bypassMergeThreshold": "1",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_SETTINGS)
        .config(map=SMALL_DATA_SETTINGS)
        .config("spark.sql.warehouse.dir", str(temp_dir / "catalog"))
        .config("spark.checkpoint.dir", str(temp_dir / "shared"))
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_dir) -> str:
    """Path to a dataset of about three matches."""
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_dir) -> str:
    """Path to a dataset of about twenty matches."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def medium_dir(data_dir) -> str:
    """Path to a dataset of about two hundred matches, enough to evaluate a model."""
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def damaged_dir(small_dir, tmp_path_factory) -> str:
    """Path to a copy of the small dataset with nulls, NaNs, unexpected labels and duplicates."""
    output_dir = tmp_path_factory.mktemp("damaged")
    write_corrupted_copy(small_dir, output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_telemetry(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def no_broadcasts(configure) -> None:
    """Disable automatic broadcast joins, so that Spark plans as it would for large tables."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def tables(spark) -> TableFactory:
    return TableFactory(spark)
