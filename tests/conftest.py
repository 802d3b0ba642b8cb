"""Shared fixtures: one local Spark session and the folder of sample tables.

The sample tables live below the folder named by the ``TEST_DATA_DIR`` environment
variable (holding ``sf0.001``, ``sf0.01`` and ``sf0.1``).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from tidewater.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session(master="local[4]", app_name="tidewater-tests", shuffle_partitions=8,
                      extra={"spark.driver.memory": "6g"})
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidewater-test-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf_medium(data_root) -> str:
    return os.path.join(data_root, "sf0.01")
