"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from daytally.operators.sizing import ROWS_PER_SLICE
from daytally.session import build_session
from tests.support import odd_rows
from tests.support.frames import with_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session with a DST gap (02:00-03:00 on 2024-03-10) that must not affect results."""
    # Some tests write files with accents in their names.
    os.environ["LC_ALL"] = "C.UTF-8"
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.local.dir": str(tmp_path_factory.mktemp("local")),
        "spark.driver.memory": "3g",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the sample dataset: five weeks of exports for a few dozen stores."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_dir():
    """Return the path to the large dataset: the same five weeks for a few hundred stores."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Copy the smallest dataset, add edge-case rows to each table, and return its path."""
    output_dir = tmp_path_factory.mktemp("odd")
    return odd_rows.copy_with_edge_case_rows(
        f"{os.environ['TEST_DATA_DIR']}/sf0.001", output_dir
    )


@pytest.fixture
def tiny_slices(spark):
    """Lower the slice size so that a group of a few dozen rows is too large for one task."""
    with with_settings(spark, {ROWS_PER_SLICE: "24"}):
        yield
