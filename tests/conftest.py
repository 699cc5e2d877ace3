"""Fixtures shared by all tests."""

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from guestlist.session import (
    PAIRS_PER_BLOCK,
    ROWS_PER_TASK,
    SNAPSHOT_EVERY,
    build_session,
    overridden,
)
from guestlist.storage.workspace import Workspace
from tests import awkward_data
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a SparkSession in a time zone with DST, since results must not depend on the session time zone."""
    settings = {
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("guestlist-tests", "local[*]", settings)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Create a data directory with hot keys, duplicates, nulls and boundary values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_data.generate_tables()
    )


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    """Create an empty workspace whose path requires escaping in SQL and URIs."""
    return Workspace.open(
        spark, str(tmp_path / "team's space"), f"test_{uuid.uuid4().hex}"
    )


@pytest.fixture
def small_limits(spark) -> Iterator[None]:
    """Lower thresholds so small inputs exercise the code paths for hot keys and long-running streams."""
    with overridden(
        spark, {ROWS_PER_TASK: "40", PAIRS_PER_BLOCK: "100", SNAPSHOT_EVERY: "2"}
    ):
        yield
