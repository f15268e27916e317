"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from ridelake.session import build_session
from tests.awkward import write_edge_case_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with DST to expose time-zone-dependent behaviour."""
    root = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(root / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(root / "checkpoints"))
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the root directory of the sample datasets, or skip the test if TEST_DATA_DIR is not set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    """Return the path to a realistic sample dataset."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write a small edge-case dataset and return its path."""
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)
