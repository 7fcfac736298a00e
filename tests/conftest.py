"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from churnlab import settings
from tests import awkward, planted
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Cut overhead: thousands of tiny jobs each allocate a broadcast block and render a plan.
        .config("spark.broadcast.blockSize", "256k")
        .config("spark.sql.ui.explainMode", "simple")
        # A half-hour UTC offset exposes results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Force the large-input code paths on small data: slicing, salted joins, multiple batches."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(settings.BROADCAST_BYTES.key, -1)
    configure(settings.HOT_KEY_ROWS.key, 20)
    configure(settings.STREAM_BATCH_BYTES.key, 1)


@pytest.fixture(scope="session")
def small_dir():
    """Return the path to a dataset with about 500 users."""
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Return the path to a dataset with about 5,000 users."""
    return _get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.generate_tables())


@pytest.fixture(scope="session")
def planted_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("planted"), **planted.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


def _get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)
