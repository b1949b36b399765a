"""Recommended Spark session settings. Every job also runs correctly without them."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Without this, a streaming query would leave behind the checkpoints of every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run generates more classes than the default 100, and a stream reuses them in every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Keep streaming state on disk, so that the number of stations is not limited by memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Stack of the values overridden by active `setting` blocks, per session and config key.
_saved_settings: WeakKeyDictionary[SparkSession, dict[str, list[str | None]]] = (
    WeakKeyDictionary()
)
_settings_lock = threading.Lock()


def session_builder(name: str = "plumeline") -> SparkSession.Builder:
    """Return a builder with `SETTINGS`, leaving the master and resource sizing to the cluster."""
    return SparkSession.builder.appName(name).config(map=SETTINGS)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config value within a `with` block.

    The override is visible to other threads, so results must not depend on it. Blocks may overlap
    in any order; the last one to exit restores the session's original value.
    """
    with _settings_lock:
        saved_values = _saved_settings.setdefault(spark, {}).setdefault(name, [])
        saved_values.append(spark.conf.get(name, None))
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            if (previous_value := saved_values.pop()) is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, previous_value)
