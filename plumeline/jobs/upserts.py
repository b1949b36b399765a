"""Idempotent upserts into tables with one row per station and date."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from plumeline.concurrency import run_concurrently
from plumeline.events import log_event
from plumeline.functions.dates import iso_month
from plumeline.functions.parsing import city_or_unknown
from plumeline.operators.buckets import configure_partitioned_write
from plumeline.operators.dedup import keep_last
from plumeline.operators.stacking import union_by_name
from plumeline.plans.enrichment import with_fahrenheit
from plumeline.schemas import (
    DATE,
    DOUBLE,
    LONG,
    POLLUTANTS,
    READING_MEASURES,
    STATION_DAY,
    TEXT,
    TIMESTAMP,
    require_columns,
    struct_of,
)
from plumeline.sinks.dated_table import DatedTable
from plumeline.sinks.files import write_parquet
from plumeline.sources.cleaning import clean, has_key, without_key
from plumeline.workspace import Workspace

READING_VALUES = dict.fromkeys([*READING_MEASURES, *POLLUTANTS], DOUBLE)


class StationDayStore:
    """A table keyed by station and date that keeps the entire last row per key, sorted by `order`.

    Precedence depends only on row values, not arrival order, so loads can be replayed or reordered.
    Data is stored in `<path>/rows`; rows with a missing key are quarantined in `<path>/rejected`.
    """

    def __init__(
        self, spark: SparkSession, path: str, order: Sequence[str], **columns: DataType
    ):
        self.path = path
        self._order = order
        schema = struct_of(station_id=TEXT, date=DATE, **columns)
        self.table = DatedTable(spark, f"{path}/rows", schema, STATION_DAY)

    def read(self) -> DataFrame:
        return self.table.read()

    def upsert(self, *dfs: DataFrame, load: str) -> None:
        """Upsert one or more raw or typed DataFrames. Missing measures are set to null.

        Replaying a `load` overwrites its previously rejected rows.
        """
        for df in dfs:
            require_columns(df.columns, [*STATION_DAY, *self._order], f"load {load}")
        valid_rows = union_by_name(*map(clean, dfs)).where(has_key())
        rejected_rows = union_by_name(*map(without_key, dfs))
        results = run_concurrently(
            valid_rows.sparkSession,
            merged=lambda: self.table.merge_load(valid_rows, self._winners),
            rejected=lambda: write_parquet(
                rejected_rows, f"{self.path}/rejected/load={load}"
            ),
        )
        if results["rejected"]:
            log_event(
                "rows_set_aside",
                level=logging.WARNING,
                load=load,
                rows=results["rejected"],
            )

    def _winners(self, df: DataFrame) -> DataFrame:
        return keep_last(df, STATION_DAY, self._order)


class ReadingStore(StationDayStore):
    """Readings and corrections. Corrections take precedence, with ties broken by highest ID."""

    def __init__(self, spark: SparkSession, path: str):
        # 'update' sorts after 'reading', so corrections take precedence.
        order = ["origin", "source_id"]
        super().__init__(
            spark, path, order, **READING_VALUES, origin=TEXT, source_id=LONG
        )

    def load(
        self, load: str, readings: DataFrame | None, updates: DataFrame | None
    ) -> None:
        """Upsert readings, corrections or both in a single write."""
        tagged_dfs = [
            df.withColumns(
                {"origin": F.lit(origin), "source_id": F.col(f"{origin}_id")}
            )
            for origin, df in {"reading": readings, "update": updates}.items()
            if df is not None
        ]
        if tagged_dfs:
            self.upsert(*tagged_dfs, load=load)

    def load_readings(self, readings: DataFrame, load: str = "readings") -> None:
        self.load(load, readings, None)

    def load_updates(self, updates: DataFrame, load: str = "updates") -> None:
        self.load(load, None, updates)


class WeatherStore(StationDayStore):
    """Weather in Celsius and Fahrenheit, keeping the row with the latest `loaded_at` per key."""

    def __init__(self, spark: SparkSession, path: str):
        value_columns = dict.fromkeys(
            ["lat", "lon", "temp_c", "temp_f", "humidity", "precip_mm"], DOUBLE
        )
        columns = {
            "weather_id": LONG,
            "city": TEXT,
            **value_columns,
            "loaded_at": TIMESTAMP,
        }
        super().__init__(spark, path, ["loaded_at", "weather_id"], **columns)

    def load_weather(self, weather: DataFrame, load: str) -> None:
        """Upsert one load. Celsius is authoritative, so the provider's Fahrenheit is recomputed."""
        with_city = weather.withColumn("city", city_or_unknown("city"))
        self.upsert(with_fahrenheit(with_city.drop("temp_f")), load=load)


def split_by_arrival_month(
    df: DataFrame, workspace: Workspace
) -> list[tuple[str, DataFrame]]:
    """Split an archive by `loaded_at` month, oldest first, scanning its columns only once."""
    with_month = df.withColumn("month", iso_month(F.to_date("loaded_at")))
    with configure_partitioned_write(df.sparkSession, df.count()):
        staged = workspace.stage(
            with_month, "loads", partition_by="month", codec="zstd"
        )
    months = sorted(row.month for row in staged.select("month").distinct().collect())
    return [
        (month, staged.where(F.col("month") == month).drop("month")) for month in months
    ]
