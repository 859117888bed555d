"""Shared fixtures for the Spark session and temporary storage."""

import itertools
import os

import pytest

from hourcast.session import build_session
from hourcast.storage.workspace import Workspace
from tests.made_up import write_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a small local session in a time zone with DST, to catch code that assumes UTC."""
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -Xmn512m"
        " -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.session.timeZone": "America/Vancouver",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("hourcast-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a sample dataset with realistic size and data quality issues."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def table(spark):
    """Return the name of a table that doesn't exist yet."""
    return Workspace(spark).table("target")


@pytest.fixture
def stored(tmp_path):
    """Return a function that writes input rows to a new Parquet file and returns its path."""
    file_counter = itertools.count()

    def write_input(rows, kind="bulletins"):
        return write_rows(tmp_path / f"input-{next(file_counter)}.parquet", kind, rows)

    return write_input


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session settings until the test ends."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
