"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import chdir

import pytest

from staycourse.session import build_session
from tests.odd_tables import write_edge_case_tables

SETTINGS = {
    "spark.driver.memory": "4g",
    # Tests run many small queries, so favour fast JIT compilation over full optimisation.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
    "spark.sql.shuffle.partitions": "4",
    # Keep small tables in multiple partitions, as large ones would be.
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    # Results must not depend on the session time zone being UTC.
    "spark.sql.session.timeZone": "America/Los_Angeles",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoint_settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))
    }
    # Start from another directory so Python workers cannot import the package, as on a cluster.
    with chdir(tmp_path_factory.mktemp("workers")):
        session = build_session("local[8, 2]", SETTINGS | checkpoint_settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, small_dir):
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir, small_dir)
    return str(data_dir)
