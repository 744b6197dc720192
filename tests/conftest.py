"""Shared pytest fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from unittest import mock

import pytest

from starmill.operators import hot_keys
from starmill.session import build_session
from starmill.storage.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import settings, write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "starmill-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample():
    """Return a directory of realistic source tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Return a directory of small source tables in which most rows have data quality issues."""
    return write_source(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Return a directory of empty source tables."""
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def source(request):
    """Parametrize a test over the three source directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and AQE partition coalescing so Spark plans as it would for large tables."""
    options = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, options):
        yield


@pytest.fixture
def salted_joins(spark):
    """Force the large-table code path on small tables: joins shuffle, and every hot key is detected and salted."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with mock.patch.object(hot_keys, "SAMPLE_FRACTION", 1.0):
            yield
