"""Shared fixtures for the Spark session and source table directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import generate_edge_case_tables
from tests.support import write_sources
from wardhouse.catalog import QUERIES
from wardhouse.session import CHECKPOINT_SETTING, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Spark session in a daylight-saving time zone. Results must not depend on the time zone."""
    settings = {
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """Directory of the smallest set of sample tables."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def larger_folder() -> str:
    """Directory of sample tables large enough to measure estimation and model error."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory) -> str:
    """Directory of source tables with edge-case rows."""
    return write_sources(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=3)
    )


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory) -> str:
    """Directory of empty source tables."""
    return write_sources(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module")
def results(request, spark):
    """Result futures for a module's test cases, keyed by query ``name`` and ``tables`` directory.

    The queries run concurrently because small jobs leave most cores idle.
    """

    def run_query(name, folder):
        return QUERIES[name](spark, folder).toArrow()

    cases = [
        (
            item.callspec.params["name"],
            request.getfixturevalue(item.callspec.params["tables"]),
        )
        for item in request.session.items
        if item.module is request.module and "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides a Spark config value until the test ends."""
    previous_settings = []

    def set_conf(name: str, value: str) -> None:
        previous_settings.append((name, spark.conf.get(name, None)))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in reversed(previous_settings):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def start_new_run(monkeypatch) -> Callable[[], None]:
    """Return a function that simulates a new process by resetting the set of written folders."""
    return lambda: monkeypatch.setattr("wardhouse.sources.folders._OWN_FOLDERS", set())


@pytest.fixture
def as_if_large(configure) -> None:
    """Simulate large tables by disabling automatic broadcast joins and partition coalescing."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
