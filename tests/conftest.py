from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from kithgraph.plans import scratch
from tests.builders import FORCE_SKEW_CONF, session_settings, start_session
from tests.odd_tables import write_edge_case_tables


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--scale",
        default="sf0.01",
        help="the subfolder of TEST_DATA_DIR to test against",
    )


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return start_session()


@pytest.fixture(scope="session")
def data_dir(request: pytest.FixtureRequest) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--scale"))


@pytest.fixture(scope="session")
def small_data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd-tables"), seed=1)


@pytest.fixture
def everything_is_hot(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, FORCE_SKEW_CONF):
        yield


@pytest.fixture
def scratch_paths(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Record the paths of scratch tables as the test creates them, one per loop iteration."""
    paths = []
    original_scratch_path = scratch.scratch_path

    def record_scratch_path(spark: SparkSession, label: str) -> str:
        paths.append(original_scratch_path(spark, label))
        return paths[-1]

    monkeypatch.setattr(scratch, "scratch_path", record_scratch_path)
    return paths
