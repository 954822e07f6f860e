"""Shared fixtures for the Spark session and test data directories."""

import json
import logging
import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tabrisk.session import build_session, temporary_settings
from tests.awkward_tables import EDGE_CASE_ROWS, write_tables
from tests.support import get_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.master": f"local[{os.environ.get('TEST_CORES', '*')}]",
        "spark.driver.memory": "4g",
        # The tests run many tiny jobs, where the JVM's optimizing JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("tabrisk-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable partition coalescing and automatic broadcast joins so that small inputs run like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def small() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large() -> str:
    return get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def events(caplog: pytest.LogCaptureFixture) -> Callable[[str], list[dict]]:
    """Return a function that lists the structured log records captured so far for a given event."""
    caplog.set_level(logging.INFO, "tabrisk")

    def get_events(event_name: str) -> list[dict]:
        records = [
            json.loads(record.getMessage())
            for record in caplog.records
            if record.name == "tabrisk"
        ]
        return [record for record in records if record["event"] == event_name]

    return get_events
