"""Test runs with SQLite inputs, custom date formats, fallback sources and incremental merges."""

import sqlite3
from contextlib import closing, suppress
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from plumeline import Publication, Sources, run
from plumeline.cli import main
from plumeline.definitions import build_query_sql
from plumeline.jobs.queries import publish_from_databases
from plumeline.schemas import UnreadableSourceError
from plumeline.sources.fallback import NoUsableSourceError
from tests.support import (
    assert_matches_sql,
    data_files,
    make_sqlite_database,
    day,
    collect_sorted,
    write_tables,
)

HEADERS = {
    "readings": "reading_id,station_id,date,aqi,co2_ppm",
    "updates": "update_id,station_id,date,aqi,co2_ppm",
    "weather": "station_id,date,city,temp_c",
    "loads": "station_id,date,city,temp_c,loaded_at",
    "shares": "city,renewable_share",
    "stations": "station_id,name,city,lat,lon",
}


@pytest.fixture
def csv(tmp_path):
    """Return a function that writes a CSV file with one of the `HEADERS` and returns its path."""

    def write_csv(kind: str, *lines: str) -> str:
        path = tmp_path / f"{kind}{len(list(tmp_path.glob('*.csv')))}.csv"
        path.write_text("\n".join([HEADERS[kind], *lines, ""]))
        return str(path)

    return write_csv


def reference_readings(content: bytes | None) -> list[dict]:
    """Return a SQLite file's valid rows, with ISO dates and other values as raw strings."""
    with suppress(sqlite3.DatabaseError), closing(
        sqlite3.connect(":memory:")
    ) as connection:
        connection.deserialize(content or b"no database")
        connection.row_factory = sqlite3.Row
        rows = connection.execute(
            "SELECT *, station_id, date, aqi, co2_ppm FROM air_quality"
        ).fetchall()
        string_rows = [
            {
                k: str(v)
                for k, v in dict(row).items()
                if isinstance(v, str | int | float)
            }
            for row in rows
        ]
        return [row for string_row in string_rows for row in with_iso_date(string_row)]
    return []


def with_iso_date(row: dict) -> list[dict]:
    row = {name: row.get(name) for name in ("station_id", "date", "aqi", "co2_ppm")}
    for date_format in ("%Y-%m-%d", "%Y/%m/%d", "%m/%d/%Y"):
        with suppress(ValueError):
            parsed = datetime.strptime((row["date"] or "")[:10], date_format)
            if parsed.strftime(date_format) == row["date"][:10]:
                return [row | {"date": str(parsed.date())}]
    return [] if row["date"] else [row]


def test_publish_from_databases_matches_row_by_row_reference(
    spark, sample_dir, tmp_path
):
    def read_sample_rows(name: str) -> list[dict]:
        return pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()

    files = sorted(read_sample_rows("database_files"), key=lambda file: file["file_id"])
    rows = [row for file in files for row in reference_readings(file["content"])]
    reference_dir = write_tables(
        tmp_path,
        air_quality=[
            row | {"reading_id": reading_id} for reading_id, row in enumerate(rows)
        ],
        **{name: read_sample_rows(name) for name in ("weather", "renewable_shares")},
    )
    expected_sql = f"SELECT * EXCLUDE (pm25, pm10, o3) FROM ({build_query_sql('publish_final_enriched')})"
    published = publish_from_databases(spark, sample_dir)
    assert_matches_sql(
        published.drop("pm25", "pm10", "o3"), expected_sql, reference_dir
    )


def test_invalid_dates_are_quarantined_and_strict_failure_leaves_output_unchanged(
    spark, tmp_path
):
    later_rows = [("A", "2025/03/01", 2, 0), ("A", "2025-02-30", 3, 0), ("A", "", 4, 0)]
    files = [
        {
            "file_id": 2**62,
            "file_name": "later.db",
            "content": make_sqlite_database(later_rows),
        },
        {
            "file_id": -7,
            "file_name": "first.db",
            "content": make_sqlite_database([("A", "03/01/2025T23:30-06", 1, 0)]),
        },
    ]
    bad_file = {"file_id": 5, "file_name": "lost.db"}
    output = Publication(spark, f"{tmp_path}/out")
    dir_with_bad_file = write_tables(
        tmp_path / "all", database_files=[*files, bad_file]
    )

    published = publish_from_databases(spark, dir_with_bad_file, output.path)

    assert collect_sorted(published, "date", "aqi") == [
        (None, 4.0),
        ("2025-03-01", 1.0),
    ]
    quarantined = collect_sorted(
        output.set_aside("unreadable_dates"), "file_name", "position", "date"
    )
    assert quarantined == [("later.db", 2, "2025-02-30")]
    assert collect_sorted(output.set_aside("skipped_files")) == [
        (5, "lost.db", "it has no content")
    ]
    status = output.status()
    written_files = data_files(output.path)
    assert status["rows_read"]["air_quality"] == 4
    assert status["rows_set_aside"] == {"skipped_files": 1, "unreadable_dates": 1}

    with pytest.raises(UnreadableSourceError, match="lost.db"):
        publish_from_databases(spark, dir_with_bad_file, output.path, strict=True)
    with pytest.raises(ValueError, match="2025-02-30.*later.db"):
        publish_from_databases(
            spark,
            write_tables(tmp_path / "sound", database_files=files),
            output.path,
            strict=True,
        )
    assert (output.status(), data_files(output.path)) == (status, written_files)


def test_cli_accepts_date_formats_and_fallback_sources(spark, tmp_path, csv, events):
    readings = csv(
        "readings", "1,A,01.03.2025,40,400", "2,A,02.03.2025,50,400", "3,B,,60,400"
    )
    primary = csv("weather", "A,01.03.2025,North,1")
    fallback = csv(
        "weather", "A,2025-03-01,South,2", "A,2025-03-02,South,3", "B,,South,4"
    )
    command = (
        f"publish --air-quality {readings} --output {tmp_path}/out --all-dates --strict "
        f"--weather {tmp_path}/absent.csv --weather {primary} --weather {fallback} "
        f"--shares {csv('shares')} --shares {csv('shares', 'North,0.6')}"
    ).split()
    with pytest.raises(ValueError, match="unreadable date '01.03.2025'"):
        main(command)

    main([*command, "--date-format", "dd.MM.yyyy", "--date-format", "yyyy-MM-dd"])

    dataset = Publication(spark, f"{tmp_path}/out").dataset()
    assert collect_sorted(
        dataset, "date", "city", "temp_c", "renewable_share", "weather_source"
    ) == [
        (None, "Unknown", 2.0, 0.6, None),
        ("2025-03-01", "North", 1.0, 0.6, primary),
        ("2025-03-02", "South", 3.0, 0.6, fallback),
    ]
    assert sorted(event["reason"] for event in events("source_skipped")) == [
        "absent",
        "empty",
    ]


def test_run_without_usable_weather_source_writes_no_output(spark, tmp_path, csv):
    sources = Sources(
        csv("readings", "1,A,,1,1"),
        [csv("weather"), f"{tmp_path}/absent"],
        csv("shares"),
    )
    with pytest.raises(NoUsableSourceError):
        run(spark, sources, f"{tmp_path}/out")
    assert not data_files(tmp_path / "out")


def test_successive_cli_merges_update_same_store(spark, tmp_path, csv):
    command = (
        f"merge --store {tmp_path}/store --database merged --shares {csv('shares', 'North,0.6')} "
        f"--stations {csv('stations', 'A,Depot,North,0,0')}"
    )
    updates = csv("updates", "1,A,2025-03-01,10,410", "2,A,n/a,1,1")
    main(f"{command} --updates {updates} --load one".split())
    readings = csv("readings", "1,A,2025-03-01,99,999", "2,A,2025-03-02,20,420")
    weather = csv(
        "loads", "A,2025-03-01,North,10,2025-03-03", "A,2025-03-02,North,,2025-03-03"
    )
    main(f"{command} --air-quality {readings} --weather {weather} --load two".split())

    daily = spark.table("merged.enriched_daily")
    assert collect_sorted(
        daily, "date", "name", "aqi", "temp_c", "temp_f", "co2_7d_ma"
    ) == [
        (day(1), "Depot", 10.0, 10.0, 50.0, 410.0),
        (day(2), "Depot", 20.0, 10.0, None, 415.0),
    ]
    assert collect_sorted(spark.table("merged.air_quality"), "date", "origin") == [
        (day(1), "update"),
        (day(2), "reading"),
    ]
    assert spark.table("merged.weather_by_station").count() == 2
    rejected = spark.read.parquet(f"{tmp_path}/store/air_quality/rejected/load=one")
    assert collect_sorted(rejected, "update_id", "date") == [(2, "n/a")]
    alignment = Publication(spark, f"{tmp_path}/store").report("alignment")
    assert collect_sorted(alignment) == [("North", 20.0, 0.6, "Aligned")]
