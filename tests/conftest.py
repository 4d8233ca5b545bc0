"""Shared pytest fixtures for the Spark session and sample tables."""

from __future__ import annotations

import os
from contextlib import contextmanager

import pytest

from tests.awkward import build_edge_case_tables
from tests.building import AS_OF, write_inputs
from tidegauge.defaults import RUN_DATE_VARIABLE
from tidegauge.session import build_session


def _get_sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session", autouse=True)
def sample_run_date():
    """Set the default run date to the as-of date of the sample tables."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(RUN_DATE_VARIABLE, AS_OF.isoformat())
        yield


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the directory of sample tables with about forty series."""
    return _get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def tiny_sample() -> str:
    """Return the directory of sample tables with only a few series."""
    return _get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Return a directory of small input tables containing edge cases."""
    return write_inputs(tmp_path_factory.mktemp("awkward"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Return a directory of empty input tables."""
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output(tmp_path) -> str:
    """Return a fresh directory path for a job's output tables."""
    return str(tmp_path / "output")


@pytest.fixture
def setting(spark):
    """Return a context manager that temporarily overrides a Spark config value."""

    @contextmanager
    def override_conf(key: str, value: object):
        original_value = spark.conf.get(key)
        spark.conf.set(key, str(value))
        try:
            yield
        finally:
            spark.conf.set(key, original_value)

    return override_conf
