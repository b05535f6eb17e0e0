"""Shared fixtures for the Spark session and test data folders."""

from __future__ import annotations

import os

import pytest

from quayside.runtime import BLOCK_ROWS_SETTING
from quayside.session import build_session
from tests.messy_data import generate_messy_tables
from tests.support import settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample():
    """Return the path of the smallest provided dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    """Write small tables in which nearly every row is an edge case."""
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Write an empty version of every table."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "messy", "empty"])
def data_dir(request):
    """Parametrize a test over the shared data folders."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def tiny_blocks(spark):
    """Lower the per-task row limit so that small inputs exercise the large-cluster code paths."""
    with settings(spark, {BLOCK_ROWS_SETTING: "20"}):
        yield
