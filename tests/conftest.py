"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import odd_tables
from tests.rows import write_tables
from tonewire.session import start_session
from tonewire.sources.storage import Folder
from tonewire.streaming.runner import StreamOptions

# The tests run many short jobs on local disk; these settings reduce their startup overhead.
_FAST_STARTUP_CONF = {
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}
_FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Start a local session in a time zone far from UTC to expose timezone-dependent results."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.master": "local[*]",
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={tmp_dir} {_FAST_JVM_OPTIONS}",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = start_session("tonewire tests", {**conf, **_FAST_STARTUP_CONF})
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def no_outside_settings() -> None:
    """Unset environment variables that could point the tests at a real database or topic."""
    for name in list(os.environ):
        if name.startswith(("TONEWIRE_", "DATABASE_")):
            del os.environ[name]


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the sample data directory, at a scale factor large enough for training."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), odd_tables.TABLES)


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory with models and stop words but no input data."""
    return write_tables(tmp_path_factory.mktemp("empty"), odd_tables.MODEL_TABLES)


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Folder:
    return Folder(spark, tmp_path)


@pytest.fixture
def catch_up(folder: Folder) -> StreamOptions:
    """Configure a stream to process available data and stop, so each later run is a restart."""
    return StreamOptions(folder / "checkpoints", interval_s=None, state_partitions=2)
