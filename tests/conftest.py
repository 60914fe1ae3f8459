"""Shared fixtures: one local Spark session and the test table folders.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` tables (and ``odd``, a small
copy with NULLs, repeated rows and repeated keys) is named by ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from custodia.session import build_session


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[*]", app_name="custodia-tests", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="custodia-test-ckpt-"))
    yield s
    s.stop()


@pytest.fixture()
def scratch():
    """A new folder for one test's files."""
    return tempfile.mkdtemp(prefix="custodia-test-")
