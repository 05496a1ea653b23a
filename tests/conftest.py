"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from starledger.session import SHARED_FOLDER_SETTING, build_session
from starledger.streaming.job import Job
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        # Tests run many plans on few rows, so compilation dominates their runtime.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # A time zone with daylight saving time exposes any arithmetic that isn't done in UTC.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("starledger-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get(SHARED_FOLDER_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return a directory of small tables with nulls, ties, boundary values and one skewed key."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, samples, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else str(samples / "sf0.01")


@pytest.fixture
def job(tmp_path) -> Job:
    return Job("test-job", state_root=str(tmp_path / "jobs"))
