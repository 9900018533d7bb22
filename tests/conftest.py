"""Shared fixtures for Spark sessions and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from salesmart.session import build_session, clone_session
from tests.support.awkward import make_edge_case_tables
from tests.support.tables import make_minimal_tables, write_inputs

# The tests run thousands of tiny query plans, so limiting the JVM to the C1 JIT compiler is faster.
TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "ERROR",
}

# Disable auto-broadcast joins and partition coalescing so small tables are planned like large
# ones, and use a time zone far from UTC.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "America/Los_Angeles",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session("local[*]", TEST_SETTINGS)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cluster_like(spark: SparkSession) -> SparkSession:
    return clone_session(spark, CLUSTER_LIKE_SETTINGS)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("awkward"),
        **make_edge_case_tables(1, date(2024, 2, 29)),
    )


@pytest.fixture(scope="session")
def shop_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_inputs(tmp_path_factory.mktemp("shop"), **make_minimal_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))
