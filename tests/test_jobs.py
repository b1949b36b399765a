"""Tests for the persisted output and side effects of jobs that write data."""

import sqlite3
from contextlib import closing
from datetime import date

import pytest

from plumeline import DateWindow, Publication, RunOptions, Sources, run
from plumeline.cli import main
from plumeline.definitions import build_query_sql
from plumeline.jobs.publish import RunStopped
from plumeline.jobs.queries import (
    refresh_daily_city_after_updates,
    replace_store_tables,
)
from plumeline.jobs.refresh import CityDayStore
from plumeline.jobs.upserts import ReadingStore
from plumeline.plans.kpis import REPORT_SCHEMAS, daily_city
from plumeline.plans.queries import join_weather
from plumeline.quality.queries import validate_air_quality
from plumeline.schemas import AIR_QUALITY, AIR_QUALITY_UPDATES, WEATHER, SchemaError
from plumeline.sinks.dated_table import DatedTable
from plumeline.sources.tables import load_readings, read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    data_files,
    day,
    make_df,
    collect_sorted,
)

CITY_READINGS_SCHEMA = "city string, date date, aqi double, co2_ppm double"


@pytest.mark.parametrize(
    ("start", "end", "expected"),
    [
        (None, None, (day(7), day(20))),
        (day(1), None, (day(7), day(20))),
        (None, day(3), (day(7), day(20))),
        (day(1), day(3), (day(1), day(3))),
    ],
)
def test_overriding_default_window_requires_both_bounds(start, end, expected):
    assert DateWindow.resolve(day(20), start, end) == DateWindow(*expected)


def test_stopped_run_is_marked_failed_and_recovers_on_restart(spark, odd_dir, tmp_path):
    sources = Sources.in_folder(odd_dir)
    publication = Publication(spark, str(tmp_path))
    run(
        spark,
        sources,
        publication.path,
        RunOptions(window=DateWindow.resolve(date(2024, 3, 1))),
    )
    assert publication.status()["window"] == {
        "start": "2024-02-17",
        "end": "2024-03-01",
    }

    with pytest.raises(RunStopped):
        run(spark, sources, publication.path, should_stop=lambda: True)
    assert publication.status()["state"] == "failed"
    assert list(publication.status()["rows_written"]) == ["final_enriched"]

    status = run(spark, sources, publication.path).status()
    assert status["state"] == "succeeded"
    assert status["rows_read"] == {
        "air_quality": 1400,
        "weather": 1300,
        "renewable_shares": 30,
    }
    assert status["rows_written"]["final_enriched"] == publication.dataset().count()
    assert_matches_sql(
        publication.dataset(), build_query_sql("publish_final_enriched"), odd_dir
    )
    for name in REPORT_SCHEMAS:
        assert_matches_sql(publication.report(name), build_query_sql(name), odd_dir)
        assert status["rows_written"][name] == publication.report(name).count()


def test_schema_mismatch_fails_run_before_writing(spark, odd_dir, tmp_path):
    stations_path = f"{odd_dir}/stations.parquet"
    with pytest.raises(SchemaError, match="air_quality at .* lacks"):
        run(spark, Sources(stations_path, stations_path, stations_path), str(tmp_path))
    assert "SchemaError" in Publication(spark, str(tmp_path)).status()["error"]
    assert not (tmp_path / "final_enriched").exists()


def test_cli_publishes_from_sqlite_and_csv(spark, tmp_path, capsys):
    with closing(sqlite3.connect(tmp_path / "readings.db")) as connection, connection:
        connection.execute("CREATE TABLE air_quality (station_id, date, aqi, co2_ppm)")
        rows = [
            (s, str(day(n)), aqi, 400)
            for aqi in (40, 99)
            for s in "ABC"
            for n in (1, 20)
        ]
        connection.executemany("INSERT INTO air_quality VALUES (?, ?, ?, ?)", rows)
    (tmp_path / "weather.csv").write_text(
        "station_id,date,city,temp_c\nA,2025-03-20,North,0.25\n"
    )
    (tmp_path / "shares.csv").write_text("city,renewable_share\nNorth,0.6\n")

    command = (
        f"publish --air-quality {tmp_path}/readings.db --weather {tmp_path}/weather.csv "
        f"--shares {tmp_path}/shares.csv --output {tmp_path}/out "
        "--today 2025-03-21 --stations A,B --include-fahrenheit"
    )
    main(command.split())

    dataset = Publication(spark, f"{tmp_path}/out").dataset()
    assert collect_sorted(dataset, "station_id", "date", "aqi", "city", "temp_f") == [
        ("A", "2025-03-20", 40.0, "North", 32.5),
        ("B", "2025-03-20", 40.0, "Unknown", 32.5),
    ]
    assert "North" in capsys.readouterr().out


def test_cli_runs_query_by_name(spark, odd_dir, tmp_path):
    main(["query", "join_coverage", "--data", odd_dir, "--output", str(tmp_path)])
    assert_matches_sql(
        spark.read.parquet(str(tmp_path)), build_query_sql("join_coverage"), odd_dir
    )


def test_readings_without_pollutant_columns_can_be_stored(spark, tmp_path):
    schema_ddl = (
        "reading_id long, station_id string, date string, aqi string, co2_ppm string"
    )
    readings = make_df(spark, schema_ddl, [(1, "A", "2025-03-01", "50", "400")])
    store = ReadingStore(spark, str(tmp_path))
    store.load_readings(readings)
    assert collect_sorted(store.read()) == [
        ("A", day(1), 50.0, 400.0, None, None, None, "reading", 1)
    ]
    with pytest.raises(SchemaError, match="station_id"):
        store.load_readings(readings.drop("station_id"))


@pytest.fixture
def days_read(monkeypatch) -> set:
    """Record the days requested through `DatedTable.read_days`."""
    requested_days = set()
    original_read_days = DatedTable.read_days

    def read_days_spy(table, days, **options):
        requested_days.update(days)
        return original_read_days(table, days, **options)

    monkeypatch.setattr(DatedTable, "read_days", read_days_spy)
    return requested_days


@pytest.mark.parametrize(("step", "most_days_read"), [(1, 29), (7, 40)])
def test_refresh_rewrites_seven_following_rows_and_limits_partitions_read(
    spark, tmp_path, days_read, step, most_days_read
):
    history = {n: ("North", day(step * n), 50.0, 400.0 + n * n) for n in range(40)}
    store = CityDayStore(spark, str(tmp_path))
    store.load(make_df(spark, CITY_READINGS_SCHEMA, list(history.values())))
    files_before = data_files(tmp_path)

    history[20] = ("North", day(step * 20), 60.0, 9000.0)
    store.refresh(make_df(spark, CITY_READINGS_SCHEMA, [history[20]]), [day(step * 20)])

    expected_df = daily_city(
        make_df(spark, CITY_READINGS_SCHEMA, list(history.values()))
    )
    assert_same_rows(store.read().collect(), expected_df.collect())
    assert len(files_before - data_files(tmp_path)) == 8
    assert len(days_read) == most_days_read


def test_reassigning_reading_to_another_city_updates_both_trends(spark, tmp_path):
    history = [("North", day(n), 50.0, 400.0 + n * n) for n in range(10)]
    history.append(("South", day(8), 50.0, 400.0))
    store = CityDayStore(spark, str(tmp_path))
    store.load(make_df(spark, CITY_READINGS_SCHEMA, history))
    history[1] = ("South", *history[1][1:])
    store.refresh(make_df(spark, CITY_READINGS_SCHEMA, [history[1]]), [day(1)])
    expected_df = daily_city(make_df(spark, CITY_READINGS_SCHEMA, history))
    assert_same_rows(store.read().collect(), expected_df.collect())


def test_refresh_is_idempotent(spark, odd_dir, tmp_path):
    first_result = refresh_daily_city_after_updates(
        spark, odd_dir, str(tmp_path)
    ).collect()
    store = CityDayStore(spark, f"{tmp_path}/daily_city")
    tables = AIR_QUALITY, AIR_QUALITY_UPDATES, WEATHER
    store.apply_updates(*[read_table(spark, odd_dir, table) for table in tables])
    assert_same_rows(store.read().collect(), first_result)


def test_store_keeps_first_row_per_station_day(spark, odd_dir, tmp_path):
    replace_store_tables(spark, odd_dir, str(tmp_path), runs=1)
    expected = {
        "stations": ("station_id, name", "stations"),
        "weather_by_station": (
            "weather_id, temp_c",
            f"({build_query_sql('kept_weather')})",
        ),
        "air_quality": (
            "reading_id, aqi, category",
            f"(SELECT *, aqi_bucket AS category FROM ({build_query_sql('dedup_station_day')}))",
        ),
    }
    for name, (columns, source) in expected.items():
        stored_df = spark.read.parquet(f"{tmp_path}/store/{name}").select(
            *columns.split(", ")
        )
        assert_matches_sql(stored_df, f"SELECT {columns} FROM {source}", odd_dir)


def test_validation_splits_all_readings_into_accepted_and_quarantined(
    spark, odd_dir, tmp_path
):
    validate_air_quality(spark, odd_dir, str(tmp_path), ranges={"aqi": (0, 100)})
    accepted_df = spark.read.parquet(f"{tmp_path}/accepted")
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine")
    ids = collect_sorted(accepted_df, "reading_id") + collect_sorted(
        quarantined_df, "reading_id"
    )
    assert sorted(ids) == collect_sorted(load_readings(spark, odd_dir), "reading_id")
    assert accepted_df.agg({"aqi": "max"}).first()[0] == 100.0
    assert ("12d",) in collect_sorted(quarantined_df, "aqi")
