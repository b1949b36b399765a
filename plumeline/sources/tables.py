"""Readers for the input tables, each stored as `<name>.parquet` in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plumeline.filesystem import Location
from plumeline.schemas import (
    AIR_QUALITY,
    RENEWABLE_SHARES,
    STATIONS,
    WEATHER,
    Table,
    require_columns,
)
from plumeline.sources.cleaning import clean
from plumeline.sources.csv_files import read_csv_table
from plumeline.sources.sqlite import SQLITE_SUFFIXES, read_sqlite


def read_parquet(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read `path` with the table's declared types; undeclared columns pass through.

    The file schema is validated first, because Spark would read a missing column as all null.
    """
    if not Location(spark, path).matches_any():
        raise FileNotFoundError(f"there is no {table.name} table at {path}")
    file_schema = spark.read.parquet(path).schema
    require_columns(file_schema.names, table.required, f"{table.name} at {path}")
    declared_fields = {
        field.name: field for field in table.schema if field.name not in table.loose
    }
    schema = StructType(
        [declared_fields.get(field.name, field) for field in file_schema]
    )
    return spark.read.schema(schema).parquet(path)


def read_source(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a table from SQLite, CSV or Parquet, based on the file extension of `path`."""
    if path.endswith(SQLITE_SUFFIXES):
        return read_sqlite(spark, path, table)
    if path.endswith(".csv"):
        return read_csv_table(spark, path, table)
    return read_parquet(spark, path, table)


def table_path(data_dir: str, table: Table) -> str:
    """Return the table's path in the data directory."""
    return f"{data_dir}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a raw table from the data directory, without cleaning it."""
    return read_parquet(spark, table_path(data_dir, table), table)


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all air-quality readings with typed columns."""
    return clean(read_table(spark, data_dir, AIR_QUALITY))


def load_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all stored weather rows with typed columns."""
    return clean(read_table(spark, data_dir, WEATHER))


def load_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all renewable-share rows with typed columns."""
    return clean(read_table(spark, data_dir, RENEWABLE_SHARES))


def load_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the station registry with typed columns."""
    return clean(read_table(spark, data_dir, STATIONS))
