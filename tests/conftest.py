from __future__ import annotations

import os
from pathlib import Path

import pytest

from changeloom.operators.ordered import MIN_SLICE_ROWS_SETTING
from changeloom.session import build_session
from tests.support import settings


def _get_test_data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a DST time zone, since results must not depend on the time zone."""
    session = build_session(
        "tests",
        cores=4,
        settings={
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(
    scope="session", params=os.environ.get("TEST_TABLE_SETS", "sf0.01,odd").split(",")
)
def data_dir(request) -> str:
    dataset_dir = _get_test_data_dir() / request.param
    if request.param == "odd" and not dataset_dir.is_dir():
        pytest.skip("this copy of the data has no tables with odd rows")
    return str(dataset_dir)


@pytest.fixture(scope="session")
def smallest_tables() -> str:
    return str(_get_test_data_dir() / "sf0.001")


@pytest.fixture
def tiny_slices(spark):
    """Lower the minimum slice size so that a key with a few dozen rows is treated as skewed."""
    with settings(spark, {MIN_SLICE_ROWS_SETTING: "8"}):
        yield
