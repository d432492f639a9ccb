"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

import pytest
from loanloom.session import local_session
from loanloom.sizing import SMALL_TABLE_CONFIG_KEY
from tests.hostile import write_edge_case_copy
from tests.support import get_data_dir, settings


@pytest.fixture(scope="session")
def spark():
    session = local_session()
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def given() -> str:
    """Return the path to the sample dataset with 1,200 applications."""
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny() -> str:
    """Return the path to the sample dataset with 120 applications."""
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def hostile(tiny, tmp_path_factory) -> str:
    """Copy ``tiny``, adding nulls, infinities, edge-case strings, duplicates and a hot client key."""
    return write_edge_case_copy(tiny, tmp_path_factory.mktemp("hostile"))


@pytest.fixture
def nothing_is_small(spark):
    """Disable small-table optimizations and auto-broadcast joins to force large-table plans."""
    with settings(
        spark, {SMALL_TABLE_CONFIG_KEY: -1, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        yield
