"""Shared fixtures for the Spark session and data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from kerbclock.session import build_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # DST skips 01:00 to 02:00 here on the date of most test polls. Results must be unaffected.
        "spark.sql.session.timeZone": "Europe/London",
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
        "spark.driver.memory": "4g",
        # Test queries are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Handwritten inputs have only a few rows, so minimize task and file overhead.
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.ui.showConsoleProgress": "false",
    }
    with build_session("kerbclock-tests", "local[*]", spark_conf) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the recorded tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def output(tmp_path: Path) -> str:
    """Return an output directory path that doesn't exist yet."""
    return str(tmp_path / "output")
