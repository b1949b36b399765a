"""Helpers for building small tables and comparing results."""

import math
import sqlite3
from collections.abc import Iterable
from contextlib import closing
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plumeline import schemas
from plumeline.definitions import build_query_sql

INPUT_TABLES = [
    table for table in vars(schemas).values() if isinstance(table, schemas.Table)
]


def day(day_of_month: int) -> date:
    """Return the given day of March 2025; out-of-range days roll over into other months."""
    return date(2025, 3, 1) + timedelta(days=day_of_month - 1)


def make_df(spark: SparkSession, schema_ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a small DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    """Write the input tables as Parquet. Omitted tables are empty and omitted columns are null."""
    data_dir.mkdir(exist_ok=True)
    for table in INPUT_TABLES:
        arrow_table = pa.Table.from_pylist(
            rows.get(table.name, []), to_arrow_schema(table.schema)
        )
        pq.write_table(arrow_table, data_dir / f"{table.name}.parquet")
    return str(data_dir)


def make_sqlite_database(
    rows: list[tuple],
    table: str = "air_quality (station_id, date, aqi, co2_ppm)",
    before: str = "",
    after: str = "",
) -> bytes:
    """Return a serialized SQLite database, running extra SQL `before` and `after` loading `table`."""
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.executescript(f"{before}; CREATE TABLE {table}")
        for row in rows:
            connection.execute(
                f"INSERT INTO {table.split()[0]} VALUES ({','.join('?' * len(row))})",
                row,
            )
        connection.executescript(after)
        return connection.serialize()


def data_files(directory: Path | str) -> set[Path]:
    """Return the data files under a directory. Spark gives every file it writes a unique name."""
    return set(Path(directory).rglob("part-*"))


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(data_dir, f"{table.name}.parquet")
            connection.sql(
                f"CREATE VIEW {table.name} AS SELECT * FROM read_parquet('{path}')"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def reference_table(name: str, data_dir: str) -> pd.DataFrame:
    """Run one of the library's SQL definitions and return the result as a pandas DataFrame."""
    columns, rows = run_sql(build_query_sql(name), data_dir)
    return pd.DataFrame(rows, columns=columns)


def reference_components(nodes: Iterable, edges: Iterable[tuple]) -> list[list]:
    """Return the connected components of a small graph as sorted lists."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in component_by_node[src]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node |= dict.fromkeys(merged, merged)
    return sorted(map(sorted, set(component_by_node.values())))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    columns, expected = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that rows match in any order, tolerating float error caused by summation order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for ours, theirs in zip(actual, expected):
        assert len(ours) == len(theirs) and all(
            map(_values_match, ours, theirs)
        ), f"{ours} != {theirs}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs


def _sort_key(row: tuple) -> list:
    values = [
        float(f"{value:.7g}") if isinstance(value, float) else value for value in row
    ]
    return [(value is not None, value) for value in values]
