"""Shared fixtures: a session-scoped local SparkSession and the sample data directories."""

import os

import pytest

from tests.odd_tables import write_edge_case_tables
from tickerloom.plans.models import saved_model
from tickerloom.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # Skip the optimizing JIT compiler, whose overhead doesn't pay off for thousands of tiny jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.python.unix.domain.socket.enabled": "true",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with DST to verify that results don't depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables in {name}.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_data():
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_data():
    return sample_data_dir("sf0.01")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    path = str(tmp_path_factory.mktemp("odd"))
    write_edge_case_tables(path)
    return path


@pytest.fixture(params=["odd_data", "small_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small shuffles still exercise cross-partition logic."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins to get the query plans used for large tables."""
    config_key = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(config_key, "-1")
    yield
    spark.conf.unset(config_key)


@pytest.fixture(scope="session")
def model_path(spark, small_data, tmp_path_factory):
    return saved_model(spark, small_data, str(tmp_path_factory.mktemp("model")))
