"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from hearthwatt import Lake, LakeConfig
from hearthwatt.session import build_session
from tests.awkward import EdgeCaseGenerator, write_folder

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """A session with a DST transition within the data, as no result may depend on the time zone."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/Paris",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to a dataset covering ten days for a few homes."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_sample() -> str:
    """Path to a dataset with enough homes and days to evaluate models and sketches."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_rows() -> dict[str, list[dict]]:
    return EdgeCaseGenerator(seed=1).tables()


@pytest.fixture(scope="session")
def awkward(tmp_path_factory, awkward_rows) -> str:
    """Path to a dataset of the generated edge-case rows."""
    return write_folder(tmp_path_factory.mktemp("awkward"), awkward_rows)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Path to a dataset in which every table has a schema but no rows."""
    return write_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    """An empty lake with temporary sensor and wearable root paths."""
    return Lake(
        spark, LakeConfig(str(tmp_path / "sensors"), str(tmp_path / "wearables"))
    )
