"""Shared fixtures for the Spark session and input data directories."""

from __future__ import annotations

import os
import sys
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from parcelhouse.session import build_session
from parcelhouse.sources.seeds import create_inline_table
from tests.odd_feeds import generate_edge_case_rows, write_feeds

# Tests are too short to benefit from the optimising JIT compiler, and Hadoop forks a process for each local file.
FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    *(["-Djdk.lang.Process.launchMechanism=VFORK"] if sys.platform == "linux" else []),
)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session with task retries and a DST time zone. Results must not depend on the session time zone."""
    conf = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": " ".join(FAST_JVM_OPTIONS),
    }
    session = build_session("local[*, 2]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_inline_table(spark, rows, schema)


@pytest.fixture
def folder(tmp_path: Path) -> str:
    """Return a temporary output path for the test."""
    return str(tmp_path / "out")


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override the session configuration for the duration of a test."""
    original_conf = {}

    def set_conf(conf: dict[str, str]) -> None:
        for key, value in conf.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    set_conf(original_conf)


@pytest.fixture
def no_broadcast(settings: Callable[[dict[str, str]], None]) -> None:
    """Disable automatic broadcast joins."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(scope="session")
def small_feeds() -> str:
    """Return the path to feeds with about 1,500 shipments."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_feeds() -> str:
    """Return the path to feeds with about 15,000 shipments, enough to train models."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_feeds(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write feeds consisting mostly of edge cases and return their path."""
    return write_feeds(tmp_path_factory.mktemp("odd"), generate_edge_case_rows(seed=7))


@pytest.fixture(scope="session")
def empty_feeds(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write empty feeds and return their path."""
    return write_feeds(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", params=["small", "odd", "empty"])
def feeds(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the small, edge-case and empty feeds."""
    return request.getfixturevalue(f"{request.param}_feeds")
