"""Shared fixtures: one local Spark session and the folders of test tables.

``TEST_DATA_DIR`` names the folder that holds the ``sf0.001``, ``sf0.01``
and ``sf0.1`` table folders (and ``odd``, a small copy with NULLs, repeated
rows and repeated keys).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from siteledger.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.ui.showConsoleProgress": "false"}
    session = build_session(master="local[4]", shuffle_partitions=8, extra_conf=conf)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="siteledger-test-ck-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def scratch(tmp_path):
    """A fresh folder for tables a test writes."""
    return str(tmp_path)
