"""Shared fixtures: one local session and the source folders."""

from __future__ import annotations

import os
import tempfile
import time

import pytest

from railtrace.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    # Collected timestamps are rendered in the process's local zone; pin it.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = build_session("local[8]", "railtrace-tests", 8)
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="railtrace-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def tiny() -> str:
    return os.path.join(data_root(), "sf0.001")
