"""Queries that return the enriched rows or an intermediate step of the enrichment."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.functions.dates import iso_date
from plumeline.functions.ratings import aqi_bucket
from plumeline.operators.dedup import keep_first
from plumeline.operators.joins import Lookup
from plumeline.operators.numbering import with_sorted_row_numbers
from plumeline.plans import grid, kpis
from plumeline.plans.enrichment import (
    enrich,
    join_station_days,
    with_fahrenheit,
    with_station_meta,
)
from plumeline.plans.selection import (
    DateWindow,
    StationSelection,
    explode_station_lists,
    with_date_windows,
)
from plumeline.schemas import AIR_QUALITY, READING_MEASURES, RUN_REQUESTS, STATION_DAY
from plumeline.sources.cleaning import clean
from plumeline.sources.tables import (
    load_readings,
    load_shares,
    load_stations,
    load_weather,
    read_table,
)

# Default value for `today`, fixed so that query results are reproducible.
LAST_DAY = date(2024, 3, 31)


def filter_date_window(
    spark: SparkSession, data_dir: str, today: date = LAST_DAY
) -> DataFrame:
    """Return typed readings for the 14 days ending `today`, pushing the filter down to the scan."""
    return clean(
        DateWindow.resolve(today).select(read_table(spark, data_dir, AIR_QUALITY))
    )


def filter_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed readings for the stations listed in any run request."""
    selection = StationSelection(spark, read_table(spark, data_dir, RUN_REQUESTS))
    readings = load_readings(spark, data_dir)
    return selection.select(readings, ["reading_id"]).select(*readings.columns)


def dedup_station_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first reading per station-day and add its AQI category."""
    deduped = keep_first(load_readings(spark, data_dir), STATION_DAY, ["reading_id"])
    return deduped.withColumn("aqi_bucket", aqi_bucket(F.col("aqi")))


def join_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each station-day's first reading to its first weather row, without imputation."""
    return join_station_days(
        load_readings(spark, data_dir), load_weather(spark, data_dir)
    )


def enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per station-day with weather and renewable share, using median imputation."""
    return enrich(
        load_readings(spark, data_dir),
        load_weather(spark, data_dir),
        load_shares(spark, data_dir),
    )


def join_renewable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subset of `enriched` that the KPIs need: AQI, CO2, city and renewable share."""
    readings = load_readings(spark, data_dir).select(
        "reading_id", *STATION_DAY, *READING_MEASURES
    )
    cities = load_weather(spark, data_dir).select("weather_id", *STATION_DAY, "city")
    return enrich(readings, cities, load_shares(spark, data_dir))


def daily_city_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean AQI and CO2 per city and day, the base aggregate for the city KPIs."""
    return kpis.city_day_means(join_weather(spark, data_dir))


def attach_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows a full run would publish, keeping their data types and `reading_id`."""
    return kpis.Kpis(enriched(spark, data_dir)).station_days()


def alignment_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify clean-energy alignment for every city-day that has a reading."""
    return kpis.alignment_daily(kpis.city_day_means(join_renewable(spark, data_dir)))


def add_fahrenheit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weather row's Celsius temperature and its Fahrenheit conversion."""
    return with_fahrenheit(load_weather(spark, data_dir).select("weather_id", "temp_c"))


def lookup_station_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each reading's city and coordinates in the station registry."""
    readings = load_readings(spark, data_dir).select("reading_id", "station_id")
    with_metadata = with_station_meta(readings, load_stations(spark, data_dir))
    return with_metadata.select(
        "reading_id", "station_id", "registered", "city", "lat", "lon"
    )


def station_date_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per registered station and day in the weather table's date range."""
    registry = load_stations(spark, data_dir).select("station_id")
    return grid.station_date_grid(registry, load_weather(spark, data_dir))


def fill_grid_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weather row for every registered station and day, imputing gaps with medians."""
    return grid.complete_weather(
        load_stations(spark, data_dir), load_weather(spark, data_dir)
    )


def distinct_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather table's distinct city names as spelled, numbered in code point order."""
    cities = load_weather(spark, data_dir).select("city").dropna().distinct()
    return with_sorted_row_numbers(cities, ["city"], "position")


def resolve_run_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each run request's date window: explicit, the 14-day default, or invalid."""
    windows = with_date_windows(read_table(spark, data_dir, RUN_REQUESTS))
    bounds = [
        iso_date(F.col(name)).alias(name) for name in ("window_start", "window_end")
    ]
    return windows.select("run_id", "mode", *bounds, "days")


def parse_station_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each request's station list and flag whether each station is registered."""
    requested_stations = explode_station_lists(
        read_table(spark, data_dir, RUN_REQUESTS)
    )
    registry = load_stations(spark, data_dir).select(
        "station_id", F.lit(True).alias("listed")
    )
    joined = Lookup(registry, ["station_id"]).attach(
        requested_stations, spread_by=["run_id", "position"]
    )
    is_registered = F.col("listed").isNotNull().alias("registered")
    return joined.select("run_id", "position", "station_id", is_registered)
