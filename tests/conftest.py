"""Shared fixtures for the Spark session and the sample archives."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tallyhouse.operators.ordered import HOT_GROUP_ROWS
from tallyhouse.operators.similarity import TILE_SETS
from tallyhouse.sources import storage
from tests.odd_rows import odd_tables
from tests.support import sample_folder, settings, start_session, write_archive


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return start_session()


@pytest.fixture(scope="session")
def tiny_archive() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def archive() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_archive(tiny_archive: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_archive(tmp_path_factory.mktemp("odd"), odd_tables(tiny_archive))


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_archive(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def everything_is_hot(spark: SparkSession) -> Iterator[None]:
    """Lower the hot-group thresholds so that small inputs exercise the skew-handling code paths."""
    with settings(spark, {HOT_GROUP_ROWS: "5", TILE_SETS: "3"}):
        yield


@pytest.fixture(params=[True, False], ids=["through_arrow", "through_spark"])
def through_arrow(
    request: pytest.FixtureRequest, monkeypatch: pytest.MonkeyPatch
) -> bool:
    """Run a test twice: with Arrow-accessible storage, and simulating storage that only Spark can read."""
    if not request.param:
        monkeypatch.setattr(storage, "arrow_uri", lambda spark, folder: None)
    return request.param
