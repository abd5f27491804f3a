"""Shared fixtures: the SparkSession and the input data directories for the jobs under test."""

import os

import pytest

from casecast.session import session_builder
from tests import tables

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A SparkSession in a DST time zone, whose Python workers cannot import the package."""
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.executorEnv.PYTHONSAFEPATH", "1")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "4g")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """A data directory with enough rows to train the network."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return tables.write(
        tables.make_edge_case_tables(), tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    empty_tables = {
        name: table.slice(0, 0)
        for name, table in tables.make_edge_case_tables().items()
    }
    return tables.write(empty_tables, tmp_path_factory.mktemp("empty"))
