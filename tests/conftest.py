"""Shared pytest fixtures for the Spark session and sample data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from chaintill.operators.ordered import MIN_SLICE_ROWS
from chaintill.session import build_session, overridden

# On tiny tables the JVM's optimizing JIT compiler costs more time than it saves.
_JVM_STARTUP_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
_JVM_GC_OPTIONS = "-XX:+UseParallelGC -Xms3g -XX:MetaspaceSize=512m"
_NO_DERBY_LOG = "-Dderby.stream.error.method=java.io.OutputStream.nullOutputStream"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{_JVM_STARTUP_OPTIONS} {_JVM_GC_OPTIONS} {_NO_DERBY_LOG}",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            "spark.buffer.pageSize": "1m",
            # Use fewer tasks and skip checksum files, since each local file spawns a subprocess.
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            # Results must not depend on the session time zone, so test with an unusual UTC offset.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample tables for all scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_folder(data_root: Path) -> str:
    """Return the sample directory with the most bad records: `odd` if present, else `sf0.01`."""
    odd_dir = data_root / "odd"
    return str(odd_dir if odd_dir.is_dir() else data_root / "sf0.01")


@pytest.fixture
def tiny_slices(spark: SparkSession) -> Iterator[None]:
    """Lower the minimum slice size so that small inputs are partitioned like large tables."""
    with overridden(spark, {MIN_SLICE_ROWS: 3}):
        yield


@pytest.fixture
def folder(tmp_path: Path) -> str:
    """Return an empty temporary directory for the test's tables."""
    return str(tmp_path)
