"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest

from airgrade.session import get_session, local_settings
from airgrade.sources.tables import SCHEMAS
from tests import odd_tables
from tests.support import write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = local_settings(cores=os.cpu_count(), memory="4g") | {
        # Retry failed tasks, as a cluster would.
        "spark.master": f"local[{os.cpu_count()},2]",
        "spark.sql.shuffle.partitions": "3",
        # Test queries are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Without Hadoop's native library, every local file creation or rename forks a process.
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing."
            "FileSystemBasedCheckpointFileManager"
        ),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a time zone with daylight saving time, which must not affect any result.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = get_session(settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        message = (
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
        pytest.fail(message, pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    for name in SCHEMAS:
        write_table(data_dir, name, getattr(odd_tables, name)())
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_table(data_dir, name, [])
    return str(data_dir)


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")
