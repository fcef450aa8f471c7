"""Shared fixtures for Spark sessions and sample tables."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lanewise.operators.skew import GROUP_LIMIT_SETTING
from lanewise.session import build_session

pytest.register_assert_rewrite("tests.support.compare")


def get_sample_data_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A local session with a time zone far from UTC, to catch time-zone-dependent results."""
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # Disable the optimizing JIT compiler: it costs more than it saves on many tiny queries.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.log.level": "OFF",
    }
    with build_session("lanewise-tests", spark_conf) as session:
        yield session


@pytest.fixture(scope="session")
def as_if_huge(spark: SparkSession) -> SparkSession:
    """A session simulating large data: auto-broadcast is off and groups over 40 rows are skewed."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(GROUP_LIMIT_SETTING, 40)
    return session


@pytest.fixture(scope="session")
def small_tables() -> str:
    """Path to the smallest sample dataset."""
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    """Path to a sample dataset large enough to evaluate a model or an estimate."""
    return get_sample_data_dir("sf0.01")


@pytest.fixture
def out(tmp_path: Path) -> str:
    """Path to an output directory that does not exist yet."""
    return str(tmp_path / "out")
