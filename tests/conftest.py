"""Shared Spark session and dataset fixtures. ``TEST_DATA_DIR`` points to the sample datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from jobtally.operators.skew import HOT_KEY_ROWS_SETTING
from jobtally.session import build_session, use_utc
from jobtally.sources.sizes import BROADCAST_SETTING
from tests.odd_data import generate_null_tables, generate_edge_case_tables
from tests.rows import write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    folder = tmp_path_factory.mktemp("spark")
    java_options = f"-XX:ReservedCodeCacheSize=512m -Dderby.system.home={folder}"
    settings = {
        "spark.checkpoint.dir": str(folder / "shared"),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-XX:TieredStopAtLevel=1 {java_options}",
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
    }
    # Allow one retry per task to mimic a cluster.
    session = build_session("jobtally-tests", "local[*, 2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def huge_spark(spark: SparkSession) -> SparkSession:
    """Force large-scale code paths on small inputs: a low hot-key threshold and no broadcasts."""
    session = use_utc(spark.newSession())
    session.conf.set(HOT_KEY_ROWS_SETTING, "12")
    session.conf.set(BROADCAST_SETTING, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    return session


@pytest.fixture(params=["spark", "huge_spark"])
def any_spark(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def null_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(tmp_path_factory.mktemp("nulls"), **generate_null_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))
