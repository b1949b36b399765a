"""Data quality queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.functions.ratings import PLAUSIBLE_RANGES, Ranges
from plumeline.operators.stacking import union_by_name
from plumeline.plans.queries import join_weather
from plumeline.plans.selection import DEFAULT_WINDOW_DAYS
from plumeline.quality import coverage, profiles, restatements, service, validation
from plumeline.schemas import (
    AIR_QUALITY,
    AIR_QUALITY_UPDATES,
    API_RESPONSES,
    READING_MEASURES,
    RENEWABLE_SHARES,
    WEATHER,
    WEATHER_MEASURES,
)
from plumeline.sources.cleaning import clean
from plumeline.sources.queries import ingest_api_weather
from plumeline.sources.tables import (
    load_readings,
    load_shares,
    load_stations,
    load_weather,
    read_table,
)
from plumeline.workspace import output_folder


def validate_air_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ranges: Ranges = PLAUSIBLE_RANGES,
) -> DataFrame:
    """Write accepted and quarantined readings, and return the quarantined rows' violations."""
    raw = read_table(spark, data_dir, AIR_QUALITY)
    quarantined = validation.quarantine_readings(
        raw, output_folder(spark, output_dir), ranges
    )
    return quarantined.select("reading_id", "violations")


def validate_weather_ranges(
    spark: SparkSession, data_dir: str, ranges: Ranges = PLAUSIBLE_RANGES
) -> DataFrame:
    """List the out-of-range measures for every weather row."""
    validated = validation.with_weather_violations(
        load_weather(spark, data_dir), ranges
    )
    return validated.select("weather_id", "violations", "is_valid")


def validate_renewable_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every renewable share row with its city and share violations."""
    return validation.with_share_violations(load_shares(spark, data_dir))


def check_temp_consistency(
    spark: SparkSession,
    data_dir: str,
    tolerance: float = validation.FAHRENHEIT_TOLERANCE,
) -> DataFrame:
    """Return weather rows where exactly one temperature is null or the two disagree."""
    inconsistent = validation.inconsistent_temperatures(
        load_weather(spark, data_dir), tolerance
    )
    return inconsistent.select(
        "weather_id", "temp_c", "temp_f", "expected_f", "problem"
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls and unparseable values in each data column of the three sources."""
    counts = []
    for table in (AIR_QUALITY, WEATHER, RENEWABLE_SHARES):
        raw = read_table(spark, data_dir, table).drop(table.id_column, "loaded_at")
        table_name = F.lit(table.name).alias("table_name")
        counts.append(profiles.count_missing_values(raw).select(table_name, "*"))
    return union_by_name(*counts)


def column_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median of each of the six measures over its full source table."""
    return profiles.measure_medians(
        (load_readings(spark, data_dir), READING_MEASURES),
        (load_weather(spark, data_dir), WEATHER_MEASURES),
        (load_shares(spark, data_dir), ["renewable_share"]),
    )


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station-days with duplicate readings and summarize how the duplicates differ."""
    return profiles.find_duplicate_station_days(load_readings(spark, data_dir))


def correction_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview what each correction would add, change or erase, for review before merging."""
    updates = clean(read_table(spark, data_dir, AIR_QUALITY_UPDATES))
    return profiles.correction_effects(load_readings(spark, data_dir), updates)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's arrival delay in days, to size the lookback window for reruns."""
    readings = load_readings(spark, data_dir)
    weather = load_weather(spark, data_dir)
    return profiles.arrival_delays({AIR_QUALITY.name: readings, WEATHER.name: weather})


def imputation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the median-imputed values in the enriched data per city."""
    return profiles.count_imputed_values(
        join_weather(spark, data_dir), load_shares(spark, data_dir)
    )


def cities_without_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cities without a usable renewable share, with the line number of any near match."""
    weather = load_weather(spark, data_dir)
    shares = load_shares(spark, data_dir)
    return profiles.find_cities_missing_share(weather, shares)


def observed_date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a date spine over the weather date range, with daily row and station counts."""
    return coverage.rows_per_calendar_day(load_weather(spark, data_dir))


def weather_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize stored weather in one row: null temperatures, date range, missing station-days."""
    return coverage.integrity_summary(
        load_stations(spark, data_dir), load_weather(spark, data_dir)
    )


def missing_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station-days that have no weather and need a backfill."""
    return coverage.missing_days(
        load_stations(spark, data_dir), load_weather(spark, data_dir)
    )


def backfill_requests(
    spark: SparkSession, data_dir: str, max_days: int = DEFAULT_WINDOW_DAYS
) -> DataFrame:
    """Return the weather API request windows needed to backfill all missing station-days."""
    return coverage.build_backfill_windows(
        missing_station_days(spark, data_dir), max_days
    )


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date gaps in each station's air quality readings."""
    return coverage.find_outages(load_readings(spark, data_dir))


def station_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days each feed covers per station, including inactive and unregistered stations."""
    loaders = load_stations, load_readings, load_weather
    return coverage.completeness(*[load(spark, data_dir) for load in loaders])


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily matches between readings and weather, and the join fan-out from duplicates."""
    readings = load_readings(spark, data_dir)
    weather = load_weather(spark, data_dir)
    return coverage.daily_join_coverage(readings, weather)


def api_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final outcome of each weather API request, to find windows to refetch."""
    return service.request_outcomes(read_table(spark, data_dir, API_RESPONSES))


def api_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and types in the API records, to detect schema drift early."""
    return service.field_profile(read_table(spark, data_dir, API_RESPONSES))


def reconcile_api_weather(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return station-days where stored weather differs from the `ingest_api_weather` output."""
    api_weather = ingest_api_weather(spark, data_dir, output_dir)
    return service.reconcile_weather(api_weather, load_weather(spark, data_dir))


def late_data_restatements(
    spark: SparkSession, data_dir: str, grace_days: int = restatements.GRACE_DAYS
) -> DataFrame:
    """Return initial and final metrics for city-days restated by late readings or weather."""
    readings = load_readings(spark, data_dir)
    weather = load_weather(spark, data_dir)
    return restatements.restated_city_days(readings, weather, grace_days)
