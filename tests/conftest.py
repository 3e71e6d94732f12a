"""Shared fixtures for the Spark session and test data folders."""

import os
from collections.abc import Iterator
from contextlib import nullcontext

import pytest
from pyspark.sql import SparkSession

from loanloom.session import build_session
from tests.awkward_tables import make_edge_case_tables, make_empty_tables, write_tables
from tests.support import large_table_paths


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={tmp_path_factory.mktemp('db')}",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """Return the path to a realistic sample dataset of about 2,000 loans."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_folder(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), make_empty_tables())


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with large_table_paths(spark):
        yield


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def any_folder(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[str]:
    """Yield each data folder, forcing the large-table code paths for the skewed edge-case data."""
    with large_table_paths(spark) if request.param == "awkward" else nullcontext():
        yield request.getfixturevalue(f"{request.param}_folder")
