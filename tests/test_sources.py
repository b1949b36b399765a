"""Tests for the Parquet, CSV and SQLite readers and for source fallback."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from plumeline.operators.numbering import with_file_order_row_numbers
from plumeline.schemas import (
    AIR_QUALITY,
    RENEWABLE_SHARES,
    SchemaError,
    UnreadableSourceError,
)
from plumeline.sinks.files import write_csv
from plumeline.sources import sqlite
from plumeline.sources.cleaning import clean
from plumeline.sources.csv_files import read_csv, read_csv_table
from plumeline.sources.fallback import NoUsableSourceError, first_source_per_day
from plumeline.sources.queries import load_air_quality_table, scan_sql_table
from plumeline.sources.sqlite import read_sqlite
from plumeline.sources.tables import read_parquet
from plumeline.workspace import Workspace
from tests.support import (
    data_files,
    make_sqlite_database,
    day,
    make_df,
    collect_sorted,
    write_tables,
)

EDGE_CASE_TEXTS = [
    *[
        None,
        "",
        " ",
        " padded ",
        "\t",
        "NULL",
        "city",
        "#1",
        "Ærø 😀",
        "\ufeffmark",
        "\x00",
    ],
    *[
        "a,b",
        '"',
        '""',
        'say "hi"',
        "back\\",
        '\\"',
        "two\nlines",
        "dos\r\nend",
        "\r",
        "\n",
    ],
]


def write_database(
    path, rows: list[tuple], columns: str = "station_id, date, aqi, co2_ppm"
):
    path.write_bytes(make_sqlite_database(rows, f"air_quality ({columns})"))


def test_schema_error_lists_missing_columns(spark, tmp_path):
    path = str(tmp_path / "shares")
    make_df(spark, "line_no long, town string", [(1, "North")]).write.parquet(path)
    with pytest.raises(SchemaError, match=r"\['city', 'renewable_share'\]"):
        read_parquet(spark, path, RENEWABLE_SHARES)


def test_accepts_typed_readings_with_extra_columns(spark, tmp_path):
    path = str(tmp_path / "readings")
    schema = "reading_id int, station_id string, date date, aqi int, co2_ppm float, no2 double"
    make_df(spark, schema, [(1, "A", day(1), 50, 400.5, float("nan"))]).write.parquet(
        path
    )
    cleaned_df = clean(read_parquet(spark, path, AIR_QUALITY))
    assert collect_sorted(cleaned_df) == [(1, "A", day(1), 50.0, 400.5, None)]


def test_strict_load_raises_only_on_non_empty_invalid_date(spark, tmp_path, events):
    rows = [
        {"reading_id": n, "date": text}
        for n, text in enumerate([None, "", "2025-03-01T00"])
    ]
    load_air_quality_table(
        spark, write_tables(tmp_path / "good", air_quality=rows), strict=True
    )
    assert [event["rows"] for event in events("rows_read")] == [3]

    invalid_dir = write_tables(
        tmp_path / "bad", air_quality=[{"reading_id": 9, "date": "2025-02-30"}]
    )
    with pytest.raises(ValueError, match="2025-02-30"):
        load_air_quality_table(spark, invalid_dir, strict=True)


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    rows = [(text, index / 7, text) for index, text in enumerate(EDGE_CASE_TEXTS)]
    df = make_df(spark, "city string, share double, note string", rows)
    assert write_csv(df, str(tmp_path)) == len(rows)
    assert collect_sorted(read_csv(spark, str(tmp_path), df.schema)) == collect_sorted(
        df
    )


def test_csv_preserves_sort_order_across_files(spark, tmp_path, many_partitions):
    sorted_df = spark.range(1, 1001).repartition(5).orderBy("id")
    write_csv(sorted_df, str(tmp_path))
    numbered_df = with_file_order_row_numbers(
        read_csv(spark, str(tmp_path), sorted_df.schema), "line"
    )
    assert len(list(tmp_path.glob("*.csv"))) > 1
    assert collect_sorted(numbered_df) == [(n, n) for n in range(1, 1001)]


def test_csv_reader_generates_missing_line_numbers(spark, tmp_path):
    path = tmp_path / "shares.csv"
    path.write_bytes(
        b'renewable_share,city\r\n0.6,"Port, Upper"\r\nn/a,\r\n0.2,North\r\n'
    )
    shares_df = clean(read_csv_table(spark, str(path), RENEWABLE_SHARES))
    expected = [(1, "Port, Upper", 0.6), (2, None, None), (3, "North", 0.2)]
    assert collect_sorted(shares_df, "line_no", "city", "renewable_share") == expected


@pytest.mark.parametrize("broken", [{1}, {1, 700}, {1001}])
def test_csv_reader_raises_on_unclosed_quote(spark, tmp_path, broken):
    # Deliberately corrupt the selected lines with an unclosed quote.
    lines = ['"' * (index in broken) + f"Town {index},0.5" for index in range(1002)]
    (tmp_path / "shares.csv").write_text("\n".join(["city,renewable_share", *lines]))
    with pytest.raises(UnreadableSourceError, match="unclosed quote in .*shares.csv"):
        read_csv_table(spark, f"{tmp_path}/shares.csv", RENEWABLE_SHARES)


def test_csv_without_multiline_fields_is_split_into_partitions(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 4000)
    lines = [f'"Town, {n}",0.5' if n % 2 else f'Pier {n}",0.5' for n in range(1, 1001)]
    (tmp_path / "shares.csv").write_text("\n".join(["city,renewable_share", *lines]))
    shares_df = read_csv_table(spark, f"{tmp_path}/shares.csv", RENEWABLE_SHARES)
    expected = [(n, f"Town, {n}" if n % 2 else f'Pier {n}"') for n in range(1, 1001)]
    assert collect_sorted(shares_df, "line_no", "city") == expected
    assert shares_df.select(F.spark_partition_id()).distinct().count() > 2


def test_sqlite_preserves_row_order_across_files_and_splits(spark, tmp_path):
    rows = [("A", "2025-03-01", n if n % 9 else "n/a", 400 + n / 7) for n in range(900)]
    write_database(tmp_path / "1.db", rows[:600])
    write_database(tmp_path / "2.db", [])
    write_database(tmp_path / "3.db", rows[600:])
    readings_df = read_sqlite(
        spark, f"{tmp_path}/*.db", AIR_QUALITY, bytes_per_task=10_000
    )
    actual = [
        row[1:]
        for row in collect_sorted(clean(readings_df), "reading_id", "aqi", "co2_ppm")
    ]
    assert actual == [(None if aqi == "n/a" else aqi, co2) for _, _, aqi, co2 in rows]
    assert readings_df.select(F.spark_partition_id()).distinct().count() > 2


def test_sqlite_uncastable_values_become_null(spark, tmp_path):
    values = [1.5, 2, "3.5", "junk", None]
    columns = "reading_id, station_id, date, aqi, co2_ppm, pm25"
    write_database(
        tmp_path / "a.db", [(n, 7, "", 1, 1, v) for n, v in enumerate(values)], columns
    )
    readings_df = read_sqlite(spark, str(tmp_path / "a.db"), AIR_QUALITY)
    expected = [(n, "7", value) for n, value in enumerate([1.5, 2.0, 3.5, None, None])]
    assert collect_sorted(readings_df, "reading_id", "station_id", "pm25") == expected


def test_sqlite_raises_on_missing_file_or_column(spark, tmp_path):
    path = tmp_path / "a.db"
    with pytest.raises(FileNotFoundError):
        read_sqlite(spark, str(path), AIR_QUALITY)
    write_database(path, [], "station_id, date, aqi")
    with pytest.raises(SchemaError, match="co2_ppm"):
        read_sqlite(spark, str(path), AIR_QUALITY)


def test_sqlite_validates_each_file_and_allows_missing_optional_columns(
    spark, tmp_path
):
    write_database(
        tmp_path / "1.db", [("A", "", 1, 1, 7.5)], "station_id, date, aqi, co2_ppm, o3"
    )
    write_database(
        tmp_path / "2.db", [(2, 2, "", "B")], "CO2_PPM, aqi, date, station_id"
    )
    readings_df = read_sqlite(spark, f"{tmp_path}/*.db", AIR_QUALITY)
    assert collect_sorted(readings_df, "station_id", "co2_ppm", "o3") == [
        ("A", "1", 7.5),
        ("B", "2", None),
    ]

    write_database(tmp_path / "3.db", [("C", "", 3, 3)], "site, date, aqi, co2")
    with pytest.raises(SchemaError, match=r"3\.db .*\['station_id', 'co2_ppm'\]"):
        read_sqlite(spark, f"{tmp_path}/*.db", AIR_QUALITY)


@pytest.mark.parametrize(
    ("table", "after", "order"),
    [
        ("log (id INTEGER PRIMARY KEY, station_id, date, aqi, co2_ppm)", "", 1),
        ("log (id PRIMARY KEY, station_id, date, aqi, co2_ppm) WITHOUT ROWID", "", 1),
        (
            "raw (id, station_id, date, aqi, co2_ppm)",
            "CREATE VIEW log AS SELECT * FROM raw ORDER BY id DESC",
            -1,
        ),
    ],
)
def test_sqlite_tables_and_views_split_evenly_with_sparse_ids(
    spark, tmp_path, table, after, order
):
    ids = [-5, *range(1998), 2**62]
    content = make_sqlite_database(
        [(n, "A", "2025-03-01", 1, 1) for n in ids], table, after=after
    )
    (tmp_path / "a.db").write_bytes(content)
    readings_df = read_sqlite(
        spark, f"{tmp_path}/a.db", AIR_QUALITY, "log", len(content) // 4 + 1
    )
    assert [
        int(row[1]) for row in collect_sorted(readings_df, "reading_id", "id")
    ] == ids[::order]

    file = {"file_id": 0, "file_name": None, "content": content}
    ((*_, (splits,)),) = sqlite._inspect_database(
        "log", [], len(content) // 4 + 1, file
    )
    assert [split[:2] for split in splits] == [
        (0, 500),
        (500, 500),
        (1000, 500),
        (1500, 500),
    ]


def test_invalid_database_files_are_skipped_entirely(spark, tmp_path, events):
    mixed_type_rows = [
        (4711, 1709251200, b"57", 0.1),
        ("Ærø", "03/01/2025", " 5e1 ", float("inf")),
    ]
    large_db = make_sqlite_database([("A", "2025-03-01", 1, 1)] * 2000)
    # All of these synthetic files except the first are deliberately invalid.
    contents = [
        make_sqlite_database(mixed_type_rows, before="PRAGMA encoding = 'UTF-16'"),
        None,
        b"",
        b"no database",
    ]
    contents += [
        large_db[:8192],
        large_db[:-9],
        make_sqlite_database([], "other (a)"),
        make_sqlite_database([], "air_quality (a)"),
    ]
    files = [
        {"file_id": n, "file_name": f"{n}.db", "content": c}
        for n, c in enumerate(contents)
    ]
    input_dir = write_tables(tmp_path, database_files=files)

    assert collect_sorted(scan_sql_table(spark, input_dir).drop("pm10", "o3")) == [
        (0, 1, "4711", "1709251200", None, 0.1, None),
        (0, 2, "Ærø", "03/01/2025", 50.0, None, None),
    ]
    assert events("database_files_skipped")[0]["files"] == 7
    with pytest.raises(UnreadableSourceError, match=r"1\.db"):
        scan_sql_table(spark, input_dir, strict=True)


def test_fallback_uses_first_available_source_per_day(spark, tmp_path, events):
    def make_source(*days):
        return lambda: make_df(spark, "date date", [(n and day(n),) for n in days])

    # Write a deliberately corrupt Parquet file.
    (tmp_path / "corrupt.parquet").write_text("not parquet")
    sources = {
        "gone": lambda: read_parquet(spark, str(tmp_path / "gone"), AIR_QUALITY),
        "corrupt": lambda: spark.read.schema("date date").parquet(
            f"{tmp_path}/corrupt.parquet"
        ),
        "blank": make_source(),
        "best": make_source(1, 1, None),
        "covered": make_source(1),
        "last": make_source(1, 3),
    }
    scratch_dir = Workspace(spark).path
    result_df = first_source_per_day(sources, scratch_dir)
    assert not data_files(scratch_dir.removeprefix("file:"))
    assert collect_sorted(result_df) == [
        ("best", day(1)),
        ("best", day(1)),
        ("last", day(3)),
    ]
    skip_reasons = {
        event["source"]: event["reason"] for event in events("source_skipped")
    }
    assert skip_reasons == {"gone": "absent", "corrupt": "unreadable", "blank": "empty"}


def test_fallback_raises_when_all_sources_are_empty(spark):
    with pytest.raises(NoUsableSourceError, match="blank"):
        first_source_per_day(
            {"blank": lambda: make_df(spark, "date date", [])}, "scratch"
        )


def test_staging_write_failure_raises_instead_of_falling_back(spark, tmp_path):
    (tmp_path / "file").touch()
    workspace = Workspace(spark)
    workspace.path = f"{tmp_path}/file/no-folder"
    valid_df = make_df(spark, "date date", [(day(1),)])
    sources = {
        "staged": lambda: workspace.stage(valid_df, "rows"),
        "other": lambda: valid_df,
    }
    with pytest.raises((PySparkException, Py4JJavaError), match="not a directory"):
        first_source_per_day(sources, "elsewhere")


def test_aborted_stage_raises_instead_of_falling_back(spark):
    failing_df = spark.range(1).select(
        F.raise_error("made-up failure").cast("date").alias("date")
    )
    sources = {
        "first": lambda: failing_df,
        "other": lambda: make_df(spark, "date date", [(day(1),)]),
    }
    with pytest.raises((PySparkException, Py4JJavaError), match="made-up failure"):
        first_source_per_day(sources, "scratch")
