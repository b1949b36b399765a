"""Tests for stored tables: partition rewrites and failure recovery."""

import shutil
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plumeline.operators.dedup import keep_last
from plumeline.sinks.dated_table import DatedTable
from plumeline.sinks.store import TableStore
from plumeline.sinks.upsert_table import UnfinishedWriteError
from tests.support import data_files, day, make_df, collect_sorted

SCHEMA = "key string, date date, version int"
KEYS = ["key", "date"]
STORED_ROWS = [("a", None, 1), ("a", day(3), 1), ("a", day(4), 1), ("b", day(20), 1)]


def newest(rows):
    return keep_last(rows, KEYS, ["version"])


@pytest.fixture
def table(spark, tmp_path) -> DatedTable:
    table = DatedTable(spark, str(tmp_path / "table"), StructType.fromDDL(SCHEMA), KEYS)
    assert table.read().isEmpty()
    table.merge(make_df(spark, SCHEMA, STORED_ROWS), newest)
    return table


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, tmp_path.name, str(tmp_path / "analyst's store"))


def rewritten_partitions(files_before: set[Path], table: DatedTable) -> list[str]:
    return sorted({file.parent.name for file in files_before ^ data_files(table.path)})


def test_merge_rewrites_only_changed_partitions(spark, table):
    files_before = data_files(table.path)
    updates = [("a", None, 2), ("a", day(3), 0), ("a", day(4), 2), ("c", day(11), 1)]
    table.merge(make_df(spark, SCHEMA, updates), newest)

    expected = [updates[0], STORED_ROWS[1], updates[2], STORED_ROWS[3], updates[3]]
    assert collect_sorted(table.read()) == expected
    assert collect_sorted(spark.read.parquet(table.path).drop("day")) == expected
    assert rewritten_partitions(files_before, table) == [
        "day=2025-03-04",
        "day=2025-03-11",
        "day=undated",
    ]


def test_replay_does_not_rewrite_files(spark, table):
    files_before = data_files(table.path)
    table.merge(make_df(spark, SCHEMA, STORED_ROWS), newest)
    table.replace_days(make_df(spark, SCHEMA, STORED_ROWS), [None, day(3), day(9)])
    assert rewritten_partitions(files_before, table) == []


def test_replace_days_overwrites_or_clears_only_requested_partitions(spark, table):
    replacement_df = make_df(spark, SCHEMA, [("z", day(3), 9), ("z", day(4), 9)])
    table.replace_days(replacement_df, [day(3), day(20)])
    assert collect_sorted(table.read()) == [
        ("a", None, 1),
        ("a", day(4), 1),
        ("z", day(3), 9),
    ]
    assert collect_sorted(table.read_days([None])) == [("a", None, 1)]


@pytest.fixture
def interrupted_change(spark, table, monkeypatch, tmp_path):
    """Simulate an interrupted merge that leaves one partition stale and another missing."""
    updates_df = make_df(spark, SCHEMA, [("b", day(3), 2), ("a", day(4), 2)])
    table_dir = Path(table.path)
    staging_dir = Path(table.path, ".spark-staging-killed")
    shutil.copytree(table_dir / "day=2025-03-04", tmp_path / "old")
    with monkeypatch.context() as patch:
        patch.setattr(table, "_mark_whole", lambda: None)
        table.merge(updates_df, newest)
    staging_dir.mkdir()
    for partition in ("day=2025-03-03", "day=2025-03-04"):
        (table_dir / partition).rename(staging_dir / partition)
    (tmp_path / "old").rename(table_dir / "day=2025-03-04")
    return updates_df


def test_interrupted_write_blocks_access_and_retry_loses_no_data(
    spark, table, interrupted_change
):
    with pytest.raises(UnfinishedWriteError, match="repeat"):
        table.read()
    with pytest.raises(UnfinishedWriteError, match="2025-03-04"):
        table.merge(make_df(spark, SCHEMA, [("a", day(3), 5)]), newest)

    table.merge(interrupted_change, newest)
    assert collect_sorted(table.read()) == [
        *STORED_ROWS[:2],
        ("a", day(4), 2),
        ("b", day(3), 2),
        STORED_ROWS[3],
    ]


def test_merge_raises_on_unrecoverable_partition(table, interrupted_change):
    shutil.rmtree(Path(table.path, ".spark-staging-killed"))
    with pytest.raises(UnfinishedWriteError, match="day=2025-03-03 was lost"):
        table.merge(interrupted_change, newest)


def test_replace_overwrites_data_and_schema(spark, store):
    store.replace("numbers", spark.range(5).withColumn("old", F.lit(1)))
    store.replace("numbers", spark.range(2))
    assert collect_sorted(spark.sql(f"SELECT * FROM {store.database}.numbers")) == [
        (0,),
        (1,),
    ]


def test_load_or_init_reuses_data_after_catalog_entry_is_dropped(spark, store, events):
    store.load_or_init("numbers", spark.range(2))
    spark.sql(f"DROP TABLE {store.database}.numbers")
    assert collect_sorted(store.load_or_init("numbers", spark.range(9))) == [(0,), (1,)]
    assert len(events("table_created")) == len(events("table_loaded")) == 1


def test_failed_initialization_leaves_no_table(spark, store):
    with pytest.raises((PySparkException, Py4JJavaError), match="made-up failure"):
        failing_column = F.raise_error("made-up failure").cast("long").alias("id")
        store.load_or_init("numbers", spark.range(1).select(failing_column))
    assert collect_sorted(store.load_or_init("numbers", spark.range(1))) == [(0,)]


def test_unreadable_table_raises_and_is_not_overwritten(spark, store, tmp_path):
    store.load_or_init("numbers", spark.range(3, numPartitions=1))
    (file,) = tmp_path.glob("*/numbers/*.parquet")
    # Deliberately corrupt the data file.
    file.write_text("not parquet")
    with pytest.raises((PySparkException, Py4JJavaError)):
        store.load_or_init("numbers", spark.range(9))
    assert [path.read_text() for path in tmp_path.glob("*/numbers/*.parquet")] == [
        "not parquet"
    ]
