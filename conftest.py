"""Shared test fixtures. Sample data is read from the directory set in TEST_DATA_DIR."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lakekit.operators import joins
from lakekit.session import build_session
from lakekit.sources.warehouse import Warehouse
from tests.odd_tables import write_edge_case_tables


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--sample",
        default="sf0.001",
        help="the subfolder of TEST_DATA_DIR that the queries run on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.master": "local[*]",
        "spark.driver.memory": "2g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("lakekit-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(samples: Path, pytestconfig: pytest.Config) -> str:
    return str(samples / pytestconfig.getoption("--sample"))


@pytest.fixture(scope="session")
def odd_dir(samples: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Small synthetic edge-case datasets with nulls, duplicates, ties and extreme values."""
    output_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(output_dir, like=samples / "sf0.001")
    return str(output_dir)


@pytest.fixture(params=["data_dir", "odd_dir"])
def any_dir(request: pytest.FixtureRequest) -> str:
    """Run the test against both the sample datasets and the edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(
    spark: SparkSession, request: pytest.FixtureRequest, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    """Run the test once with broadcast joins enabled and once with shuffle joins forced."""
    config_key = "spark.sql.autoBroadcastJoinThreshold"
    original_threshold = spark.conf.get(config_key)
    if request.param == "shuffle":
        monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
        spark.conf.set(config_key, "-1")
    yield
    spark.conf.set(config_key, original_threshold)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """An empty warehouse whose path contains characters that need URI escaping."""
    return Warehouse(spark, str(tmp_path / "ware house+é"))


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE coalescing so small shuffles span multiple partitions, as large ones would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def other_time_zone(spark: SparkSession) -> Iterator[None]:
    """A session zone with daylight saving time, in which 2025-03-09 02:30 does not exist."""
    original_time_zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", original_time_zone)
