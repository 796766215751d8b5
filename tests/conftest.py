"""Shared fixtures: one local Spark session, UTC everywhere, and the test data folder."""

from __future__ import annotations

import os
import shutil
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    from ridewright.session import build_session

    scratch = tempfile.mkdtemp(prefix="ridewright-tests-")
    session = build_session(
        "local[*]",
        app_name="ridewright-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": scratch,
            "spark.driver.memory": "8g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
    shutil.rmtree(scratch, ignore_errors=True)


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def small_folder(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_folder(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def scratch_dir():
    """A fresh folder for one test's files."""
    folder = tempfile.mkdtemp(prefix="ridewright-case-")
    yield folder
    shutil.rmtree(folder, ignore_errors=True)
