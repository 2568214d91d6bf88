"""Shared fixtures: one local Spark session and the test table folders.

``TEST_DATA_DIR`` names the folder that holds the scale folders (sf0.001,
sf0.01, sf0.1) and the small ``odd`` copy with nulls and repeated keys.
"""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from cohortlens.session import local_session

    session = local_session(
        cores=8, shuffle_partitions=8, checkpoint_dir=str(tmp_path_factory.mktemp("checkpoints"))
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
