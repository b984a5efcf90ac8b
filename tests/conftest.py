"""Shared fixtures: a local Spark session and sample data directories."""

import os
from pathlib import Path

import pytest

from reeltally.session import open_session
from tests.samples import make_edge_case_tables, make_taste_tables
from tests.support import write_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = open_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "8",
            "spark.stage.maxConsecutiveAttempts": "50",
            # With tiny inputs, JIT compilation and zeroing memory pages dominate the runtime.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.buffer.pageSize": "1m",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
    # Release the Py4J callbacks of failed streams, whose tracebacks keep test objects alive.
    session.sparkContext._gateway.gateway_property.pool.clear()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def taste_dir(tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("tastes"), **make_taste_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("empty"))
