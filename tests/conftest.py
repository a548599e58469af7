"""Shared fixtures for Spark sessions and input graph datasets."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from meander.session import BROADCAST_BYTES, ROWS_PER_KEY, local_builder
from tests.support.odd_tables import build_edge_case_tables
from tests.support.tables import write_tables

# These thresholds force the large-input query plans on just a few hundred rows.
LARGE_INPUT_LIMITS = {
    BROADCAST_BYTES: "0",
    ROWS_PER_KEY: "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
MAX_CONCURRENT_JOBS = 5


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        # Retry failed tasks once to mimic a cluster.
        "spark.master": "local[8, 2]",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.default.parallelism": 4,
        "spark.sql.shuffle.partitions": 4,
        # As on a cluster, Python workers can't import the package from the working directory.
        "spark.executorEnv.PYTHONSAFEPATH": 1,
    }
    session = local_builder(8, "6g").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_spark(spark: SparkSession) -> SparkSession:
    """Return a session with broadcast joins disabled and a hot-key threshold of a few rows."""
    session = spark.newSession()
    for key, value in LARGE_INPUT_LIMITS.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(params=["spark", "large_spark"])
def any_spark(request: pytest.FixtureRequest) -> SparkSession:
    """Run a test with both the small-input and large-input query plans."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sf0.01 sample directory. Other scale factors are in sibling directories."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **build_edge_case_tables())
