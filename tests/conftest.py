import os
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import SparkSession

from sightline.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    s = build_session("local[*]", shuffle_partitions=8, app_name="sightline-tests")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sightline-test-ckpt-"))
    yield s


@pytest.fixture
def scratch(tmp_path) -> str:
    return str(tmp_path)


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def ts(s: str) -> datetime:
    """A UTC instant from 'YYYY-MM-DD HH:MM[:SS]'."""
    fmt = "%Y-%m-%d %H:%M:%S" if s.count(":") == 2 else "%Y-%m-%d %H:%M"
    return datetime.strptime(s, fmt).replace(tzinfo=timezone.utc)
