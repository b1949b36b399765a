"""Queries that load source data as typed DataFrames."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.events import log_event
from plumeline.schemas import (
    AIR_QUALITY,
    API_RESPONSES,
    DATABASE_FILES,
    READING_COLUMNS,
    RENEWABLE_SHARES,
    STATION_DAY,
    WEATHER_MEASURES,
)
from plumeline.sinks.files import write_csv
from plumeline.sources.cleaning import clean, cleaned_columns, require_parseable_dates
from plumeline.sources.csv_files import read_csv_table
from plumeline.sources.fallback import first_source_per_day
from plumeline.sources.responses import EXPECTED_MAX_RECORDS, ingest_responses
from plumeline.sources.sqlite import scan_databases
from plumeline.sources.tables import load_weather, read_table
from plumeline.workspace import Workspace, output_folder


def load_air_quality_table(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Load all readings with parsed dates and numbers; `reading_id` records the source order.

    Unparseable dates become null, or raise a `ValueError` if `strict` is set.
    """
    raw_df = read_table(spark, data_dir, AIR_QUALITY)
    if strict:
        require_parseable_dates(raw_df)
    log_event("rows_read", table=AIR_QUALITY.name, rows=raw_df.count())
    return clean(raw_df).drop("loaded_at")


def scan_sql_table(
    spark: SparkSession,
    data_dir: str,
    table: str = AIR_QUALITY.name,
    strict: bool = False,
) -> DataFrame:
    """Load readings from the offices' SQLite files, each with its source `file_id` and `position`.

    Numeric columns are cast, but dates remain strings because their format varies by file. Invalid
    files are logged and skipped, or raise if `strict` is set.
    """
    files_df = read_table(spark, data_dir, DATABASE_FILES)
    readings_df = scan_databases(
        files_df, AIR_QUALITY, table, strict, columns=READING_COLUMNS
    ).rows
    return readings_df.withColumns(cleaned_columns(readings_df.drop("date"))).drop(
        "file_name"
    )


def load_renewable_share_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the renewable shares by city to CSV, then read them back as numeric values."""
    path = f"{output_folder(spark, output_dir)}/renewable_shares.csv"
    write_csv(read_table(spark, data_dir, RENEWABLE_SHARES), path)
    shares_df = read_csv_table(spark, path, RENEWABLE_SHARES)
    log_event(
        "rows_read", table=RENEWABLE_SHARES.name, path=path, rows=shares_df.count()
    )
    return clean(shares_df)


def ingest_api_weather(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse successful API responses into weather rows and log failed responses.

    Records beyond the first 5,000 elements of a response are counted and quarantined in `output_dir`.
    """
    return _ingest_with_record_limit(spark, data_dir, output_dir, Workspace(spark))


def source_fallback(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load each day's weather from the cache, falling back to the stored table, then API responses.

    The cache is an optional second data directory that defaults to `<data_dir>/cache`. API
    responses are processed as in `ingest_api_weather`.
    """
    workspace = Workspace(spark)
    weather_columns = [*STATION_DAY, "city", "lat", "lon", *WEATHER_MEASURES]

    def read_stored_weather(source_dir: str) -> DataFrame:
        id_columns = F.col("weather_id").alias("source_id"), F.lit(1).alias("position")
        return load_weather(spark, source_dir).select(*id_columns, *weather_columns)

    def read_api_weather() -> DataFrame:
        records_df = _ingest_with_record_limit(spark, data_dir, output_dir, workspace)
        return records_df.select(
            F.col("response_id").alias("source_id"), "position", *weather_columns
        )

    sources = {
        "cache": lambda: read_stored_weather(cache_dir or f"{data_dir}/cache"),
        "stored": lambda: read_stored_weather(data_dir),
        "api": read_api_weather,
    }
    return first_source_per_day(sources, workspace.path)


def _ingest_with_record_limit(
    spark: SparkSession, data_dir: str, output_dir: str | None, workspace: Workspace
) -> DataFrame:
    responses_df = read_table(spark, data_dir, API_RESPONSES)
    result = ingest_responses(responses_df, workspace, EXPECTED_MAX_RECORDS)
    return result.set_overflow_aside(
        f"{output_folder(spark, output_dir)}/records_over_limit"
    )
