"""Shared fixtures: one local Spark session and a folder for outputs."""

from __future__ import annotations

import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    from quarry.session import build_session
    checkpoints = tempfile.mkdtemp(prefix="quarry-ckpt-")
    session = build_session("local[4]", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": checkpoints,
                                   "spark.driver.memory": "6g"})
    yield session
    session.stop()


@pytest.fixture()
def tmp_out(tmp_path):
    return str(tmp_path)
