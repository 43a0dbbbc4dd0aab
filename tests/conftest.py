"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.market import write_edge_case_market_data
from tickloom.operators.segments import MAX_ROWS_SETTING
from tickloom.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with daylight saving time to expose time-zone-dependent behavior.
        "spark.sql.session.timeZone": "America/New_York",
    }
    with pytest.MonkeyPatch.context() as patch:
        # Start outside the repository so workers cannot import the package, as on a cluster.
        patch.chdir(tmp_path_factory.mktemp("workers"))
        session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_market_data(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def setting(
    spark: SparkSession, request: pytest.FixtureRequest
) -> Callable[[str, object], None]:
    """Return a function that sets a Spark config value for the duration of the test."""

    def set_conf(name: str, value: object) -> None:
        spark.conf.set(name, str(value))
        request.addfinalizer(lambda: spark.conf.unset(name))

    return set_conf


@pytest.fixture
def split_keys(spark: SparkSession) -> Iterator[None]:
    """Force keys with a few dozen rows to split into segments shorter than most windows."""
    spark.conf.set(MAX_ROWS_SETTING, "48")
    yield
    spark.conf.unset(MAX_ROWS_SETTING)


@pytest.fixture(params=["whole", "split"])
def whole_or_split(request: pytest.FixtureRequest) -> None:
    if request.param == "split":
        request.getfixturevalue("split_keys")


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Provide the sample dataset without key splitting and the edge-case dataset with it."""
    if request.param == "awkward":
        request.getfixturevalue("split_keys")
    return request.getfixturevalue(f"{request.param}_dir")
