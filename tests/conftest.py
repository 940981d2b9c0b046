"""Shared fixtures: one local Spark session and the folder of test tables.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from
the ``TEST_DATA_DIR`` environment variable; tests that need it are skipped
when it is not set.
"""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))
sys.path.insert(0, str(Path(__file__).resolve().parent.parent))


@pytest.fixture(scope="session")
def spark():
    from obralens.session import local_session, make_importable

    session = local_session(cores=4, shuffle_partitions=8, app="obralens-tests")
    make_importable(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    folder = os.environ.get("TEST_DATA_DIR")
    if not folder:
        pytest.skip("TEST_DATA_DIR is not set")
    return folder.rstrip("/")
