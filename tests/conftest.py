"""Shared fixtures: one local Spark session and the folder of test tables.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable; there is no default.
"""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))
sys.path.insert(0, str(Path(__file__).resolve().parent))


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from stallwatch.session import build_session

    work = tmp_path_factory.mktemp("spark")
    session = build_session("local[8]", extra={
        "spark.sql.warehouse.dir": str(work / "warehouse"),
        # Results must not depend on the session zone; use one far from UTC.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    })
    session.sparkContext.setCheckpointDir(str(work / "checkpoints"))
    yield session
    session.stop()
