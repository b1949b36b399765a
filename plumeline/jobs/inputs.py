"""Source configuration, run options and loading of a run's three typed input tables."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.events import log_event
from plumeline.functions.dates import date_literal
from plumeline.functions.parsing import ISO_FORMAT
from plumeline.plans.enrichment import weather_order_columns
from plumeline.plans.selection import DateWindow, StationSelection
from plumeline.schemas import (
    AIR_QUALITY,
    API_RESPONSES,
    DATABASE_FILES,
    READING_COLUMNS,
    RENEWABLE_SHARES,
    WEATHER,
)
from plumeline.sources import sqlite
from plumeline.sources.cleaning import (
    clean,
    has_unparseable_date,
    require_parseable_dates,
    with_parsed_dates,
)
from plumeline.sources.fallback import (
    NoUsableSourceError,
    first_source_per_day,
    first_non_empty_source,
)
from plumeline.sources.responses import ingest_responses
from plumeline.sources.tables import read_source, table_path
from plumeline.workspace import Workspace


@dataclass(frozen=True)
class Source:
    """An input path and its content type, `holds`.

    'rows' is the table itself: Parquet, or CSV or SQLite depending on the file extension.
    'responses' is an archive of weather API responses, and 'databases' is a table of SQLite files
    containing readings. `name` identifies the source in logs and in `weather_source`, and defaults
    to the path.
    """

    path: str
    holds: Literal["rows", "responses", "databases"] = "rows"
    name: str | None = None


@dataclass(frozen=True)
class Sources:
    """Input locations for a run. A plain path is treated as a 'rows' source.

    Weather and shares accept fallback lists in priority order; missing, empty or unreadable sources
    are skipped. Each date's weather comes from the first source with data for that date, recorded
    in `weather_source`. All shares come from the first non-empty source.
    """

    air_quality: str | Source
    weather: str | Source | list[str | Source]
    renewable_shares: str | list[str]

    @classmethod
    def in_folder(cls, data_dir: str, from_responses: bool = False) -> "Sources":
        """Return the sources for the tables in `data_dir`."""
        archive = Source(table_path(data_dir, API_RESPONSES), "responses")
        weather = archive if from_responses else table_path(data_dir, WEATHER)
        readings, shares = (
            table_path(data_dir, t) for t in (AIR_QUALITY, RENEWABLE_SHARES)
        )
        return cls(readings, weather, shares)


@dataclass(frozen=True)
class RunOptions:
    """Filters (none by default) and read options for a run. Medians use only the selected rows.

    `stations` is a comma-separated list, or a DataFrame of such lists in a `station_list` column.
    `loaded_before` excludes readings loaded on or after that date, to reproduce an earlier run.

    Date strings are parsed with the first matching format in `date_formats`. A non-empty date that
    cannot be parsed becomes null, or with `quarantine` the reading is quarantined. With `strict`,
    an unparseable date or an invalid database file fails the run before it writes. `readings_table`
    is the table to read from SQLite files. Records beyond `max_records` in a response are
    quarantined.
    """

    window: DateWindow | None = None
    stations: str | DataFrame | None = None
    loaded_before: date | None = None
    include_fahrenheit: bool = False
    date_formats: Sequence[str] = (ISO_FORMAT,)
    quarantine: bool = False
    strict: bool = False
    readings_table: str = AIR_QUALITY.name
    max_records: int | None = None


class Inputs:
    """A run's typed `readings`, `weather` and `shares`, plus quarantine tables in `set_aside`."""

    def __init__(
        self,
        spark: SparkSession,
        sources: Sources,
        options: RunOptions,
        workspace: Workspace,
    ):
        self._spark = spark
        self._options = options
        self._workspace = workspace
        self.set_aside: dict[str, DataFrame] = {}
        self.readings = self._readings(_as_source(sources.air_quality))
        self.shares = clean(self._shares(sources.renewable_shares))
        if isinstance(sources.weather, list):
            self.weather = self._weather_by_day([*map(_as_source, sources.weather)])
        else:
            self.weather = self._weather(_as_source(sources.weather))

    def _readings(self, source: Source) -> DataFrame:
        options, lineage_columns = self._options, []
        if source.holds == "databases" or source.path.endswith(sqlite.SQLITE_SUFFIXES):
            df = self._database_rows(source)
            lineage_columns = sqlite.LINEAGE_COLUMNS
        else:
            df = read_source(self._spark, source.path, AIR_QUALITY)
        if options.loaded_before:
            df = df.where(F.col("loaded_at") < date_literal(options.loaded_before))
        if options.strict:
            require_parseable_dates(df, options.date_formats)
        if options.quarantine:
            is_unparseable = has_unparseable_date(options.date_formats)
            self.set_aside["unreadable_dates"] = df.where(is_unparseable)
            df = df.where(~is_unparseable)
        return clean(self._chosen(df.drop(*lineage_columns), ["reading_id"]))

    def _database_rows(self, source: Source) -> DataFrame:
        """Load SQLite readings. Invalid files are skipped only for non-strict 'databases' reads."""
        options = self._options
        scan = partial(
            sqlite.scan_databases, table=AIR_QUALITY, stored_as=options.readings_table
        )
        if source.holds == "databases":
            files = read_source(self._spark, source.path, DATABASE_FILES)
            scan_result = scan(files, strict=options.strict, columns=READING_COLUMNS)
            self.set_aside["skipped_files"] = scan_result.skipped
        else:
            scan_result = scan(
                sqlite.database_paths(self._spark, source.path), strict=True
            )
        df = sqlite.with_id_column(scan_result.rows, AIR_QUALITY)
        needs_staging = options.strict or options.quarantine
        return self._workspace.stage(df, "readings") if needs_staging else df

    def _weather(self, source: Source) -> DataFrame:
        options = self._options
        if source.holds != "responses":
            df = read_source(self._spark, source.path, WEATHER)
            if options.strict:
                require_parseable_dates(df, options.date_formats)
            return clean(self._chosen(df, ["weather_id"]))
        archive = read_source(self._spark, source.path, API_RESPONSES)
        ingested = ingest_responses(
            archive, self._workspace, options.max_records, self._in_window
        )
        if ingested.overflow is not None:
            prior_overflow = self.set_aside.get(
                "records_over_limit", ingested.overflow.limit(0)
            )
            self.set_aside["records_over_limit"] = prior_overflow.union(
                ingested.overflow
            )
        return self._chosen(ingested.weather, ["response_id", "position"])

    def _weather_by_day(self, sources: list[Source]) -> DataFrame:
        def read_with_sort_key(source: Source) -> DataFrame:
            """Read weather with an ID that orders rows per source, as each date has one source."""
            df = self._weather(source)
            id_column, *tiebreakers = order_columns = weather_order_columns(df)
            sort_key = F.struct(
                F.col(id_column).alias("id"),
                F.coalesce(*tiebreakers, F.lit(1)).alias("position"),
            )
            df = df.withColumn("_rank", sort_key).drop(*order_columns)
            return df.withColumnRenamed("_rank", "weather_id")

        readers = {
            source.name or source.path: partial(read_with_sort_key, source)
            for source in sources
        }
        selected_df = first_source_per_day(readers, self._workspace.path)
        expected_columns = [
            name for name in WEATHER.schema.names if name != "loaded_at"
        ]
        if self._options.include_fahrenheit and "temp_f" not in selected_df.columns:
            expected_columns.remove("temp_f")
        # The output schema must not depend on which sources were usable.
        null_double = F.lit(None).cast("double")
        columns = [
            name if name in selected_df.columns else null_double.alias(name)
            for name in expected_columns
        ]
        return selected_df.select(*columns, F.col("source").alias("weather_source"))

    def _shares(self, paths: str | list[str]) -> DataFrame:
        read = partial(read_source, self._spark, table=RENEWABLE_SHARES)
        if isinstance(paths, str):
            return read(paths)
        try:
            readers = {path: partial(read, path) for path in paths}
            return first_non_empty_source(readers, self._workspace.path)
        except NoUsableSourceError as error:
            log_event("run_without_shares", level=logging.WARNING, why=str(error))
            return self._spark.read.schema(RENEWABLE_SHARES.schema).parquet()

    def _in_window(self, df: DataFrame) -> DataFrame:
        return self._options.window.select(df) if self._options.window else df

    def _chosen(self, df: DataFrame, id_columns: list[str]) -> DataFrame:
        """Parse dates and filter to the run's date window and stations."""
        df = self._in_window(with_parsed_dates(df, self._options.date_formats))
        return (
            df
            if self._options.stations is None
            else self._stations.select(df, id_columns)
        )

    @cached_property
    def _stations(self) -> StationSelection:
        return StationSelection(self._spark, self._options.stations)


def _as_source(source: str | Source) -> Source:
    return Source(source) if isinstance(source, str) else source
