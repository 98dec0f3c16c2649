"""Shared fixtures: a Spark session and three input datasets (sample, edge-case and empty)."""

import os
from pathlib import Path

import pytest

from keyward.session import build_session
from tests import awkward
from tests.helpers import LARGE_SCALE_CONFIG, session_settings, write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        # Retry a failed task once, since a cluster would also retry it.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "3g",
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with a DST transition during the log period to verify results are time zone independent.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        # Fail any test whose join would run as an implicit Cartesian product.
        "spark.sql.crossJoin.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("keyward-tests", settings)


@pytest.fixture
def as_at_scale(spark):
    with session_settings(spark, LARGE_SCALE_CONFIG):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of realistic tables that use the standard five-rule policy."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables():
    return awkward.make_tables(seed=7)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward_tables):
    """Directory of small edge-case tables (ties, duplicates, nulls, unusual keys) with every access rule type."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory in which every table is empty except the access rules and location templates."""
    folder = tmp_path_factory.mktemp("empty")
    return write_tables(
        folder, access_rules=awkward.RULES, location_templates=awkward.LOCATIONS
    )


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")
