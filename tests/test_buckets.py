"""Tests that bucketing large tables preserves results and avoids shuffling station-days."""

from collections import Counter
from datetime import datetime, time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plumeline.cli import discover_queries
from plumeline.definitions import build_query_sql
from plumeline.jobs.upserts import split_by_arrival_month
from plumeline.operators import buckets, joins
from plumeline.operators.dedup import keep_last
from plumeline.session import setting
from plumeline.sinks import dated_table
from plumeline.sinks.dated_table import DatedTable
from plumeline.workspace import Workspace
from tests.support import (
    assert_matches_sql,
    data_files,
    day,
    make_df,
    collect_sorted,
    write_tables,
)

STATIONS = 2000
DAYS = [day(start + n) for start in (-391, -359) for n in range(4)]

# Without a broadcast, the stations table is joined once per station for each of the two date ranges.
STATION_SPANS = 2 * STATIONS

VERSIONS = "key string, date date, version int"
KEYS = ["key", "date"]
FULL_DAYS = [
    (key, d, 1) for d in (None, day(3), day(4)) for key in [None, *map(str, range(99))]
]


@pytest.fixture(scope="module")
def network_dir(tmp_path_factory) -> str:
    """Write synthetic data for twenty cities; every tenth station has a late duplicate per day."""
    reports = [
        (
            f"S{station}",
            f"City {station % 20}",
            date,
            DAYS[min(n + delay, len(DAYS) - 1)],
        )
        for n, date in enumerate(DAYS)
        for station in range(STATIONS)
        for delay in range(1 + (station % 10 == 0))
    ]
    readings, weather = [], []
    for n, (station, city, date, arrival_date) in enumerate(reports):
        common_fields = {
            "station_id": station,
            "loaded_at": datetime.combine(arrival_date, time(12)),
        }
        measures = {"aqi": str(n % 170), "co2_ppm": str(400 + n % 31)}
        readings.append(
            {**common_fields, "reading_id": n, "date": str(date), **measures}
        )
        weather.append(
            {
                **common_fields,
                "weather_id": n,
                "date": date,
                "city": city,
                "temp_c": n % 7.0,
            }
        )
    updates = [
        row | {"update_id": row["reading_id"], "aqi": "9"} for row in readings[::13]
    ]
    weather = [row for row in weather if row["station_id"] != "S0"]
    tables = {
        "air_quality": readings,
        "air_quality_updates": updates,
        "weather": weather,
    }
    stations = [
        {"station_id": f"S{n}", "name": f"Site {n}"} for n in range(1, STATIONS)
    ]
    return write_tables(tmp_path_factory.mktemp("network"), **tables, stations=stations)


@pytest.fixture
def most_rows_shuffled(spark, network_dir, in_buckets, configure, stage_totals):
    """Return a function that checks a query's result and returns its largest shuffle row count."""
    configure(joins.BROADCAST_LIMIT_SETTING, 0)

    def measure_max_shuffle(name: str) -> int:
        assert_matches_sql(
            discover_queries()[name](spark, network_dir),
            build_query_sql(name),
            network_dir,
        )
        return max(stage_totals("shuffle.write.recordsWritten"))

    return measure_max_shuffle


@pytest.fixture
def full_table(spark, tmp_path, in_buckets) -> DatedTable:
    table = DatedTable(spark, str(tmp_path), StructType.fromDDL(VERSIONS), KEYS)
    merge_versions(spark, table, FULL_DAYS)
    return table


def merge_versions(spark, table: DatedTable, rows: list[tuple]) -> None:
    batch_df = make_df(spark, VERSIONS, rows)
    table.merge_load(
        batch_df, lambda combined_df: keep_last(combined_df, KEYS, ["version"])
    )


def expected_latest_versions(rows: list[tuple]) -> Counter:
    latest_by_key = {row[:2]: row for row in sorted(rows, key=lambda row: row[2])}
    return Counter(latest_by_key.values())


def test_large_merge_rewrites_only_changed_partitions(spark, tmp_path, in_buckets):
    schema_ddl = "key string, date date, version int, note string"
    keys = ["key", "date"]
    table = DatedTable(spark, str(tmp_path), StructType.fromDDL(schema_ddl), keys)

    def merge_and_list_rewritten(rows: list[tuple]) -> list[str]:
        files_before = data_files(tmp_path)
        batch_df = make_df(spark, schema_ddl, rows)
        table.merge_load(
            batch_df, lambda combined_df: keep_last(combined_df, keys, ["version"])
        )
        return sorted(file.parent.name for file in data_files(tmp_path) - files_before)

    initial_rows = [
        (None, day(3), 1, None),
        ("a", None, 1, None),
        ("a", day(4), 1, "x"),
    ]
    assert merge_and_list_rewritten(initial_rows) == [
        "day=2025-03-03",
        "day=2025-03-04",
        "day=undated",
    ]
    assert merge_and_list_rewritten(initial_rows) == []
    updates = [(None, day(3), 0, "x"), ("a", None, 2, None), ("a", day(4), 2, None)]
    assert merge_and_list_rewritten(updates) == ["day=2025-03-04", "day=undated"]
    assert collect_sorted(table.read()) == [initial_rows[0], *updates[1:]]


def test_late_rows_are_staged_with_only_matching_stored_rows(
    spark, full_table, stage_totals
):
    def merge_and_count_written(rows: list[tuple]) -> int:
        written_before = sum(stage_totals("output.recordsWritten"))
        merge_versions(spark, full_table, rows)
        return sum(stage_totals("output.recordsWritten")) - written_before

    updates = [(None, day(3), 2), (None, day(3), 2), ("7", None, 2)]
    late_rows = [*updates, ("new", day(3), 1), ("7", day(4), 0)]
    matched_row_count = 3
    rewritten_row_count = 101 + 100
    assert (
        merge_and_count_written(late_rows)
        == len(late_rows) + matched_row_count + rewritten_row_count
    )
    assert merge_and_count_written(late_rows) == len(late_rows) + matched_row_count + 1
    assert Counter(collect_sorted(full_table.read())) == expected_latest_versions(
        FULL_DAYS + late_rows
    )


def test_merges_full_partition_when_keys_exceed_broadcast_limit(
    spark, full_table, configure
):
    configure(joins.BROADCAST_LIMIT_SETTING, 100)
    late_rows = [("1", day(3), 2), *[(key, day(4), 2) for key in "123"]]
    merge_versions(spark, full_table, late_rows)
    file_counts = Counter(file.parent.name for file in data_files(full_table.path))
    assert file_counts == {"day=2025-03-03": 2, "day=2025-03-04": 1, "day=undated": 1}
    assert Counter(collect_sorted(full_table.read())) == expected_latest_versions(
        FULL_DAYS + late_rows
    )


def test_hash_collisions_do_not_overwrite_other_keys(spark, full_table, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *keys: F.pmod(F.hash(*keys), F.lit(3)))
    late_rows = [("1", day(3), 2), ("new", day(4), 1)]
    merge_versions(spark, full_table, late_rows)
    assert Counter(collect_sorted(full_table.read())) == expected_latest_versions(
        FULL_DAYS + late_rows
    )


def test_late_rows_trigger_compaction_at_file_limit(spark, full_table, monkeypatch):
    monkeypatch.setattr(dated_table, "MAX_FILES_PER_DAY", 2)
    late_rows = [("1", day(3), 2), ("2", day(3), 2)]
    file_counts = []
    for row in late_rows:
        merge_versions(spark, full_table, [row])
        file_counts.append(len(data_files(f"{full_table.path}/day=2025-03-03")))
    assert file_counts == [2, 1]
    assert Counter(collect_sorted(full_table.read())) == expected_latest_versions(
        FULL_DAYS + late_rows
    )


def test_large_groups_get_separate_buckets(spark):
    hashes = [
        key_hash for (key_hash,) in spark.range(30).select(F.hash("id")).collect()
    ]
    bucket_count = buckets.choose_bucket_count_for_groups(
        (key_hash, 1_000_000) for key_hash in hashes
    )
    assert len({key_hash % bucket_count for key_hash in hashes}) == len(hashes)


def test_monthly_split_parallelism_scales_with_input_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(buckets, "ROWS_PER_FOLDER_WRITER", 10)
    task_count = 3 * spark.sparkContext.defaultParallelism
    path = str(tmp_path / "archive")
    loaded_at = F.lit("2025-03-03 12:00:00").cast("timestamp_ntz").alias("loaded_at")
    spark.range(10 * task_count, numPartitions=task_count).select(
        loaded_at
    ).write.parquet(path)
    with Workspace(spark) as workspace:
        ((month, batch_df),) = split_by_arrival_month(
            spark.read.parquet(path), workspace
        )
        assert (month, batch_df.count(), len(batch_df.inputFiles())) == (
            "2025-03",
            10 * task_count,
            task_count,
        )


def test_skips_bucketing_for_skewed_keys(spark, in_buckets, events):
    assert (
        buckets.choose_bucket_count_for_groups(
            [(1, 10), (2, 2 * buckets.ROWS_PER_BUCKET + 1)]
        )
        is None
    )
    skewed_df = spark.range(1000).withColumn("key", F.greatest("id", F.lit(900)))
    with Workspace(spark) as workspace:
        assert collect_sorted(
            buckets.bucket_if_large(skewed_df, ["key"], ["id"], workspace)
        ) == collect_sorted(skewed_df)
        assert not [
            table for table in spark.catalog.listTables() if "buckets" in table.name
        ]
    assert len(events("buckets_uneven")) == 1


def test_setting_persists_until_last_overlapping_context_exits(spark):
    config_key = "spark.sql.files.minPartitionNum"
    first_context = setting(spark, config_key, "3")
    first_context.__enter__()
    with setting(spark, config_key, "3"):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(config_key) == "3"
    assert spark.conf.get(config_key, None) is None


def test_store_replacement_does_not_shuffle_station_days(most_rows_shuffled):
    assert most_rows_shuffled("replace_store_tables") <= STATION_SPANS


def test_weather_upsert_does_not_shuffle_station_days(most_rows_shuffled):
    assert most_rows_shuffled("upsert_weather_by_station") < STATIONS / 2


def test_resumed_run_does_not_shuffle_station_days(most_rows_shuffled):
    assert most_rows_shuffled("resume_interrupted_publish") < STATIONS / 2


def test_stream_join_does_not_shuffle_station_days(most_rows_shuffled):
    assert most_rows_shuffled("stream_join_weather") < STATIONS / 2
