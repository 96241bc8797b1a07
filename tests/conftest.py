"""Shared fixtures for the Spark session and the sample tables.

``TEST_DATA_DIR`` points to the directory containing the sample tables under ``sf0.001``, ``sf0.01`` and ``sf0.1``.
"""

import os

import pytest

from peakcast.session import build_session
from tests import fleet
from tests.support import write_tables


@pytest.fixture(scope="session", autouse=True)
def spark():
    """Create a local session in a time zone with daylight saving time, which must not affect any result."""
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("peakcast tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def fleet_tables(spark, tmp_path_factory) -> str:
    rows_by_table = {
        "stored_features": fleet.make_stored_rows(),
        "flux_archive": fleet.make_archive_records(),
    }
    return write_tables(
        tmp_path_factory.mktemp("fleet"), model_registry=fleet.VERSIONS, **rows_by_table
    )


@pytest.fixture(scope="session", params=["fleet_tables", "sample_tables"])
def tables(request) -> str:
    """Parametrize a test over the synthetic fleet tables and the sample tables."""
    return request.getfixturevalue(request.param)


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_tables() -> str:
    """Return the path to a copy of the sample tables with nulls, duplicate rows and duplicate keys."""
    if not os.path.isdir(sample_folder("odd")):
        pytest.skip("the sample tables have no folder named odd")
    return sample_folder("odd")
