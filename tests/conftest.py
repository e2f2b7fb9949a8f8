"""Shared fixture: one local Spark session.

TEST_DATA_DIR names the folder holding the sf0.001, sf0.01 and sf0.1 table
folders (and the small 'odd' copy with nulls and repeated rows).
"""

from __future__ import annotations

import tempfile

import pytest


@pytest.fixture(scope="session")
def spark():
    from zonerate.session import build_session
    session = build_session("local[8]", app_name="zonerate-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="zonerate-test-ckpt-"))
    yield session
    session.stop()
