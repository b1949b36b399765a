"""Streaming jobs that incrementally update city KPIs.

A late reading can replace the one already counted for its station-day, so running totals would
be incorrect. These jobs store the first reading of each station-day instead, and recompute the
aggregates only for the dates that a batch affects.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.functions.dates import Days, is_date_in
from plumeline.jobs.refresh import CityDayStore
from plumeline.operators.days import collect_distinct_dates
from plumeline.operators.dedup import keep_first
from plumeline.plans.enrichment import join_station_days
from plumeline.plans.kpis import aqi_categories
from plumeline.schemas import (
    AIR_QUALITY,
    DATE,
    DOUBLE,
    LONG,
    STATION_DAY,
    TEXT,
    struct_of,
)
from plumeline.sinks.dated_table import DatedTable
from plumeline.sources.cleaning import clean
from plumeline.streaming.job import StreamJob

_STATION_DAY_SCHEMA = struct_of(
    station_id=TEXT, date=DATE, reading_id=LONG, aqi=DOUBLE, co2_ppm=DOUBLE, city=TEXT
)
_DAILY_COUNTS_SCHEMA = struct_of(
    city=TEXT, date=DATE, aqi_bucket=TEXT, days_in_bucket=LONG
)


class CityKpiJob(StreamJob):
    """Enriches streaming readings with their city from a typed, static `weather` table."""

    tables = (AIR_QUALITY,)

    def __init__(
        self, spark: SparkSession, landing_dir: str, path: str, weather: DataFrame
    ):
        super().__init__(spark, landing_dir, path)
        self._weather = weather
        self._station_days = DatedTable(
            spark, f"{path}/station_days", _STATION_DAY_SCHEMA, STATION_DAY
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        readings = clean(batch_df)
        dates = collect_distinct_dates(readings)
        enriched = join_station_days(readings, self._weather.where(is_date_in(dates)))
        self._station_days.merge(enriched, _keep_first_reading)
        self.summarise(self._station_days.read_days(dates), dates)

    @abstractmethod
    def summarise(self, station_days: DataFrame, dates: Days) -> None:
        """Recompute and overwrite the KPIs for `dates`, given all of their station-days."""


class DailyCityKpis(CityKpiJob):
    """Maintains the daily city averages and the CO2 trend."""

    def summarise(self, station_days: DataFrame, dates: Days) -> None:
        self._store().refresh(station_days, dates)

    def result(self) -> DataFrame:
        return self._store().read()

    def _store(self) -> CityDayStore:
        return CityDayStore(self.spark, f"{self.path}/daily_city")


class CategoryCounts(CityKpiJob):
    """Maintains station-day counts per city and AQI category, stored at daily grain."""

    def summarise(self, station_days: DataFrame, dates: Days) -> None:
        self._store().replace_days(
            aqi_categories(station_days, by=("city", "date")), dates
        )

    def result(self) -> DataFrame:
        grouped = self._store().read().groupBy("city", "aqi_bucket")
        return grouped.agg(F.sum("days_in_bucket").alias("days_in_bucket"))

    def _store(self) -> DatedTable:
        keys = ["city", "date", "aqi_bucket"]
        return DatedTable(
            self.spark, f"{self.path}/aqi_categories", _DAILY_COUNTS_SCHEMA, keys
        )


def _keep_first_reading(rows: DataFrame) -> DataFrame:
    return keep_first(rows, STATION_DAY, ["reading_id"])
