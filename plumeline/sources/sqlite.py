"""Read a table or view from SQLite files, such as those maintained by local offices.

Spark has no built-in SQLite connector. The first pass inspects each file in its own task and
divides its rows into equal splits; the second reads the splits in parallel. Files can come from a
DataFrame's `content` column or from a file system mounted on every executor.

SQLite columns are dynamically typed. Text is read as is, numbers as their shortest exact decimal
representation, and blobs as null. Values that cannot be cast to the declared type also become null.
"""

import glob
import logging
import math
import sqlite3
import sys
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plumeline.events import log_event
from plumeline.functions.parsing import parse_number
from plumeline.operators.joins import Lookup
from plumeline.operators.partitioning import repartition_by_keys
from plumeline.schemas import (
    DOUBLE,
    LONG,
    TEXT,
    SchemaError,
    Table,
    UnreadableSourceError,
    struct_of,
)

SQLITE_SUFFIXES = (".db", ".sqlite", ".sqlite3")

# Identify each row's source. `position` is the 1-based row number within the table or view.
LINEAGE_COLUMNS = ["file_id", "file_name", "position"]

BYTES_PER_TASK = 64 * 1024 * 1024

_ROWS_PER_BATCH = 10_000
_POSITION_BITS = 40
_MISSING_COLUMNS_MESSAGE = "it lacks the required columns"

# A split starts at `first_rowid` if the table has rowids, and otherwise at row offset `before`.
_INSPECTION_SCHEMA = """
    file_id long, problem string, columns array<string>,
    pieces array<struct<before: long, rows: long, first_rowid: long>>
"""

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class DatabaseScan:
    """Scan result: `rows` with their `LINEAGE_COLUMNS`, and `skipped` files with their `problem`."""

    rows: DataFrame
    skipped: DataFrame


def database_paths(spark: SparkSession, pattern: str) -> DataFrame:
    """List the files matching the glob `pattern`, sorted by name, as input for `scan_databases`."""
    paths = sorted(str(Path(path).resolve()) for path in glob.glob(pattern))
    if not paths:
        raise FileNotFoundError(f"no SQLite file matches {pattern}")
    file_listing = pa.table({"file_id": range(len(paths)), "file_name": paths})
    return repartition_by_keys(spark.createDataFrame(file_listing), "file_id")


def read_sqlite(
    spark: SparkSession,
    pattern: str,
    table: Table,
    stored_as: str | None = None,
    bytes_per_task: int = BYTES_PER_TASK,
) -> DataFrame:
    """Read a table from all files matching the glob `pattern`, raising if any file is invalid."""
    scan = scan_databases(
        database_paths(spark, pattern), table, stored_as, True, bytes_per_task
    )
    return with_id_column(scan.rows, table).drop(*LINEAGE_COLUMNS)


def with_id_column(df: DataFrame, table: Table) -> DataFrame:
    """Add or fill the table's id column, deriving missing ids from the file id and row position."""
    generated_id = F.col("file_id").cast("decimal(20)") * (1 << _POSITION_BITS) + F.col(
        "position"
    )
    if table.id_column in df.columns:
        return df.withColumn(table.id_column, F.coalesce(table.id_column, generated_id))
    return df.select(generated_id.alias(table.id_column), "*")


def scan_databases(
    files: DataFrame,
    table: Table,
    stored_as: str | None = None,
    strict: bool = False,
    bytes_per_task: int = BYTES_PER_TASK,
    columns: list[str] | None = None,
) -> DatabaseScan:
    """Read the table or view `stored_as` (default: `table.name`) from all `files`.

    Each file has a `file_id` and a `file_name`, which is used as its path unless there is a
    `content` column. A file that is corrupt, or lacks the table or a required column, is skipped
    entirely; with `strict`, an error naming the file is raised instead. `columns` defaults to the
    union of all files' columns. Columns missing from a file are filled with nulls.
    """
    files = files.select(
        "file_id", "file_name", *{"content"}.intersection(files.columns)
    )
    stored_as = stored_as or table.name
    required = [name for name in table.required if name != table.id_column]
    inspect = partial(_inspect_database, stored_as, required, bytes_per_task)
    inspections = Lookup(
        _map_files(files, inspect, StructType.fromDDL(_INSPECTION_SCHEMA)), ["file_id"]
    )

    inspected_files = inspections.attach(files, spread_by=["file_id"])
    skipped = inspected_files.where(F.col("problem").isNotNull()).select(
        "file_id", "file_name", "problem"
    )
    if skipped_count := inspections.rows.where(F.col("problem").isNotNull()).count():
        first = skipped.orderBy("file_id").first()
        message = f"{stored_as} in {first.file_name} cannot be read: {first.problem}"
        if strict:
            raise (
                SchemaError
                if _MISSING_COLUMNS_MESSAGE in first.problem
                else UnreadableSourceError
            )(message)
        log_event(
            "database_files_skipped",
            level=logging.WARNING,
            files=skipped_count,
            first=message,
        )

    if columns is None:
        found = {
            row[0]
            for row in inspections.rows.select(F.explode("columns"))
            .distinct()
            .collect()
        }
        declared = [
            name for name in table.schema.names if name in found or name in required
        ]
        columns = [*declared, *sorted(found.difference(declared, LINEAGE_COLUMNS))]
    splits = repartition_by_keys(
        inspected_files.select(*files.columns, F.inline("pieces")), "file_id", "before"
    )
    schema = struct_of(
        file_id=LONG, file_name=TEXT, position=LONG, **dict.fromkeys(columns, TEXT)
    )
    raw_df = _map_files(splits, partial(_read_split, stored_as, columns), schema)
    typed_columns = {
        field.name: (
            parse_number(F.col(field.name))
            if field.dataType == DOUBLE
            else F.col(field.name).try_cast(field.dataType)
        )
        for field in table.schema
        if field.name in columns and field.name not in table.loose
    }
    return DatabaseScan(raw_df.withColumns(typed_columns), skipped)


def _map_files(files: DataFrame, func, schema: StructType) -> DataFrame:
    """Apply `func` to each row as a dict. It must yield lists of columns that match `schema`."""
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(batch.num_rows):
                for columns in func(batch.slice(row_index, 1).to_pylist()[0]):
                    yield pa.record_batch(columns, schema=arrow_schema)

    return files.mapInArrow(map_batches, schema)


def _inspect_database(
    table: str, required: list[str], bytes_per_task: int, file: dict
) -> Iterator[list]:
    problem = columns = splits = None
    try:
        with _open_database(file) as (conn, size):
            found = _column_names(conn, table)
            if missing := [name for name in required if name not in found]:
                problem = f"{_MISSING_COLUMNS_MESSAGE} {missing}; it has {found}"
            elif size % _fetch_scalar(conn, "PRAGMA page_size"):
                problem = "it is cut off"
            elif (check_result := _fetch_scalar(conn, "PRAGMA quick_check(1)")) != "ok":
                problem = f"it is damaged: {check_result}"
            else:
                columns, splits = found, list(
                    _compute_splits(conn, table, size // bytes_per_task + 1)
                )
    except sqlite3.DatabaseError as error:
        problem = str(error)
    yield [[file["file_id"]], [problem], [columns], [splits]]


def _compute_splits(
    conn: sqlite3.Connection, table: str, max_splits: int
) -> Iterator[tuple]:
    """Yield up to `max_splits` splits of equal row count, regardless of gaps in the rowids."""
    source = f"{_quote_identifier(table)} AS stored NOT INDEXED"
    total_rows = _fetch_scalar(conn, f"SELECT count(*) FROM {source}")
    rows_per_split = max(1, math.ceil(total_rows / max_splits))
    rowid = None
    if _has_rowid(conn, table):
        rowid = _fetch_scalar(conn, f"SELECT min(rowid) FROM {source}")
    for offset in range(0, total_rows, rows_per_split):
        if offset and rowid is not None:
            query = f"SELECT rowid FROM {source} WHERE rowid >= ? ORDER BY rowid LIMIT 1 OFFSET ?"
            rowid = _fetch_scalar(conn, query, rowid, rows_per_split)
        yield offset, rows_per_split, rowid


def _read_split(table: str, columns: list[str], piece: dict) -> Iterator[list]:
    with _open_database(piece) as (conn, _):
        available = _column_names(conn, table)
        # Qualify column names, or SQLite would treat an unknown one as a string literal.
        projection = ", ".join(
            f"stored.{_quote_identifier(n)}" if n in available else "NULL"
            for n in columns
        )
        query = f"SELECT {projection} FROM {_quote_identifier(table)} AS stored NOT INDEXED "
        if piece["first_rowid"] is None:
            query += "LIMIT :rows OFFSET :before"
        else:
            query += "WHERE rowid >= :first_rowid ORDER BY rowid LIMIT :rows"
        cursor, position = conn.execute(query, piece), piece["before"] + 1
        while rows := cursor.fetchmany(_ROWS_PER_BATCH):
            lineage = [[piece[name]] * len(rows) for name in ("file_id", "file_name")]
            text_columns = [[*map(_as_text, column)] for column in zip(*rows)]
            yield [*lineage, range(position, position + len(rows)), *text_columns]
            position += len(rows)


def _as_text(value: object) -> str | None:
    return None if value is None or isinstance(value, bytes) else str(value)


def _has_rowid(conn: sqlite3.Connection, table: str) -> bool:
    query = "SELECT type = 'table' AND NOT wr FROM pragma_table_list(?)"
    return bool(_fetch_scalar(conn, query, table)) and "rowid" not in _column_names(
        conn, table
    )


def _column_names(conn: sqlite3.Connection, table: str) -> list[str]:
    """Return the column names in lowercase, since SQLite identifiers are case-insensitive."""
    description = conn.execute(
        f"SELECT * FROM {_quote_identifier(table)} LIMIT 0"
    ).description
    return [column[0].lower() for column in description]


def _fetch_scalar(conn: sqlite3.Connection, query: str, *parameters: object):
    return conn.execute(query, parameters).fetchone()[0]


@contextmanager
def _open_database(file: dict) -> Iterator[tuple[sqlite3.Connection, int]]:
    """Open the database and yield the connection and the file size in bytes."""
    is_inline = "content" in file
    path = Path(file["file_name"] or "")
    if is_inline and not file["content"]:
        raise sqlite3.DatabaseError("it has no content")
    uri = ":memory:" if is_inline else f"{path.as_uri()}?mode=ro"
    size = len(file["content"]) if is_inline else path.stat().st_size
    with closing(sqlite3.connect(uri, uri=True)) as conn:
        if is_inline:
            conn.deserialize(_disable_wal(file["content"]))
        conn.text_factory = partial(bytes.decode, errors="replace")
        yield conn, size


def _disable_wal(content: bytes) -> bytes:
    """Reset the two header bytes that enable WAL mode, which in-memory databases do not support."""
    return (
        content[:18] + b"\1\1" + content[20:] if content[18:20] == b"\2\2" else content
    )


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'
