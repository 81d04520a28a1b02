"""One local Spark session for all tests, and the folders that they read and write."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.builders import Site
from tests.odd_tables import write_empty_tables, write_edge_case_tables
from trendmart.runtime import session_builder

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "3",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "4g",
    "spark.buffer.pageSize": "1m",
    # No result may depend on the time zone, so the tests run far away from UTC.
    "spark.sql.session.timeZone": "Pacific/Auckland",
}

SIZE_LIMITS = (
    "lookups.MAX_BROADCAST_BYTES",
    "lookups.MAX_HASHED_BYTES",
    "skew.HOT_KEY_ROWS",
    "skew.ROWS_PER_SLICE",
)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = (
        session_builder("trendmart tests")
        .master("local[*]")
        .config(map=TEST_SETTINGS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def site(spark: SparkSession, tmp_path: Path) -> Site:
    return Site(spark, tmp_path)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """A data folder of realistic tables."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A small data folder full of nulls, repeats, near misses and references that lead nowhere."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A data folder whose tables have no rows."""
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def tiny_splits(spark: SparkSession) -> Iterator[None]:
    """Have several tasks share even a small text file."""
    yield from _override_conf(spark, "spark.sql.files.maxPartitionBytes", "1000")


@pytest.fixture
def uncoalesced(spark: SparkSession) -> Iterator[None]:
    """Keep the partitions of a shuffle apart, however small they are."""
    yield from _override_conf(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )


@pytest.fixture
def as_if_large(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch, uncoalesced: None
) -> Iterator[None]:
    """Send small inputs down the paths of large ones: several partitions, no broadcasts and salted joins."""
    for limit in SIZE_LIMITS:
        monkeypatch.setattr(f"trendmart.operators.{limit}", 5)
    yield from _override_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1")


def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    spark.conf.set(name, value)
    yield
    spark.conf.unset(name)
