import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables
from tests.tables import Tables, save_tables
from tillwork.operators.sequences import RANGE_SIZE_SETTING
from tillwork.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a session in a time zone with daylight saving, which must not affect any result."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # On tables this small, the optimizing JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -Xmn768m -XX:ReservedCodeCacheSize=512m -XX:TieredStopAtLevel=1"
            ),
            "spark.buffer.pageSize": "2m",
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scattered(spark: SparkSession) -> SparkSession:
    """Create a session that splits small inputs into many partitions to simulate a large job on a cluster."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(RANGE_SIZE_SETTING, "40")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward() -> Tables:
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(awkward: Tables, tmp_path_factory: pytest.TempPathFactory) -> Path:
    return save_tables(tmp_path_factory.mktemp("awkward"), awkward)
