"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest

from askmart.operators.joins import BROADCAST_BYTES_SETTING
from askmart.operators.skew import HOT_ROWS_SETTING
from askmart.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import settings, write_data_folder

# On tiny tables, memory allocation, codegen and plan rendering dominate the runtime.
SMALL_DATA_SETTINGS = {
    "spark.buffer.pageSize": "1m",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.ui.explainMode": "simple",
}

# Force small inputs through the large-data code paths, with a session time zone far from UTC.
CLUSTER_LIKE_SETTINGS = {
    HOT_ROWS_SETTING: "5",
    BROADCAST_BYTES_SETTING: "1000",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/Los_Angeles",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    root = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(root / "checkpoints"),
            "spark.sql.warehouse.dir": str(root / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            **SMALL_DATA_SETTINGS,
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def cluster_like(spark):
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        yield spark


def _get_test_data_dir(scale_factor):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir():
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["small", "awkward", "empty"])
def data_dir(request):
    """Parametrize over the data directories, using cluster-like settings for the edge-case data."""
    if request.param == "awkward":
        request.getfixturevalue("cluster_like")
    return request.getfixturevalue(f"{request.param}_dir")
