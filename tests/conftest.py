"""Shared fixtures for the Spark session and test data directories."""

import json
import logging
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from plumeline.operators import buckets, joins
from plumeline.session import session_builder
from tests.odd_tables import generate_edge_case_rows
from tests.support import write_tables

# Tests read only per-stage totals from the event log; these events would make it very large.
_UNLOGGED_EVENTS = [
    *[
        f"SparkListener{name}"
        for name in ("TaskStart", "TaskEnd", "JobStart", "StageSubmitted")
    ],
    *[
        f"org.apache.spark.sql.execution.ui.SparkListenerSQL{name}"
        for name in ("ExecutionStart", "AdaptiveExecutionUpdate")
    ],
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (
        session_builder("plumeline-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.eventLog.enabled", "true")
        .config("spark.eventLog.dir", str(tmp_path_factory.mktemp("events")))
        .config("spark.eventLog.compress", "false")
        .config("spark.eventLog.rolling.enabled", "false")
        .config("spark.eventLog.excludedPatterns", ",".join(_UNLOGGED_EVENTS))
        # Results must not depend on the time zone, so use a non-UTC zone with daylight saving.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        # They must not depend on the default charset either, which is ASCII on nodes with no locale.
        .config("spark.driver.extraJavaOptions", "-Dfile.encoding=US-ASCII")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(params=["sf0.001", "sf0.01"])
def realistic_dir(request) -> str:
    """Return a directory of tables with patterns that a model can learn."""
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["odd_dir", "sample_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def events(caplog) -> Callable[[str], list[dict]]:
    """Provide a function that returns the logged events with a given name."""
    caplog.set_level(logging.INFO, logger="plumeline")

    def get_events(event_name: str) -> list[dict]:
        records = [
            json.loads(r.getMessage()) for r in caplog.records if r.name == "plumeline"
        ]
        return [record for record in records if record["event"] == event_name]

    return get_events


@pytest.fixture
def stage_totals(spark) -> Callable[[str], list[int]]:
    """Provide a function that returns a task metric's total for each stage since the test began."""
    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("[!.]*")

    def get_log_size() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return log_path.stat().st_size

    def get_totals(metric: str, offset: int = get_log_size()) -> list[int]:
        with log_path.open("rb") as file:
            file.seek(offset)
            records = map(json.loads, file.read(get_log_size() - offset).splitlines())
        stages = [
            r["Stage Info"] for r in records if r["Event"].endswith("StageCompleted")
        ]
        accumulables = [acc for stage in stages for acc in stage["Accumulables"]]
        return [
            acc["Value"]
            for acc in accumulables
            if acc["Name"] == f"internal.metrics.{metric}"
        ]

    return get_totals


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Provide a function that overrides a Spark config value for the duration of the test."""
    original_values = {}

    def set_conf(name: str, value: object) -> None:
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def no_broadcast(configure, monkeypatch) -> None:
    """Force the large-table join paths: disable lookup broadcasts and lower the salting threshold."""
    configure(joins.BROADCAST_LIMIT_SETTING, 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)


@pytest.fixture
def in_buckets(configure, monkeypatch) -> None:
    """Force bucketed staging for small tables and disable automatic broadcast joins."""
    monkeypatch.setattr(buckets, "MIN_ROWS", 1)
    monkeypatch.setattr(buckets, "_MIN_TASKS", 1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def many_partitions(configure) -> None:
    """Prevent Spark from coalescing shuffle partitions or broadcasting small tables."""
    configure("spark.sql.shuffle.partitions", 16)
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
