"""Queries that backfill a streaming job from a data directory and return its output.

The input is replayed in several batches, with a job restart between them. The job writes to
`output_dir`, which must be new, or by default to a generated one; see `workspace.output_folder`.
"""

from pyspark.sql import DataFrame, SparkSession

from plumeline.sources.responses import EXPECTED_MAX_RECORDS
from plumeline.sources.tables import load_weather
from plumeline.streaming.ingest import JoinedFeeds, ReadingUpserts, ResponseUpserts
from plumeline.streaming.kpis import CategoryCounts, DailyCityKpis
from plumeline.streaming.monitoring import StationStatus, WeatherValidation
from plumeline.streaming.replay import replay
from plumeline.workspace import output_folder


def stream_upsert_air_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert streaming readings, keeping the one with the highest id for each station-day."""
    return replay(
        ReadingUpserts(spark, *_landing_and_job_folders(spark, output_dir)), data_dir
    )


def stream_api_weather(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a weather table from streaming API responses; later fetches overwrite earlier ones.

    Elements beyond the first 5,000 of a response are counted and quarantined.
    """
    job = ResponseUpserts(
        spark, *_landing_and_job_folders(spark, output_dir), EXPECTED_MAX_RECORDS
    )
    return replay(job, data_dir)


def stream_join_weather(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the reading and weather streams, enriching each reading when its weather row arrives."""
    return replay(
        JoinedFeeds(spark, *_landing_and_job_folders(spark, output_dir)), data_dir
    )


def stream_daily_city(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update daily city averages and the CO2 trend, including all late readings."""
    weather = load_weather(spark, data_dir)
    return replay(
        DailyCityKpis(spark, *_landing_and_job_folders(spark, output_dir), weather),
        data_dir,
    )


def stream_aqi_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running counts of distinct station-days per city and AQI category."""
    weather = load_weather(spark, data_dir)
    return replay(
        CategoryCounts(spark, *_landing_and_job_folders(spark, output_dir), weather),
        data_dir,
    )


def stream_station_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each station's latest reading, AQI category and last load time."""
    return replay(
        StationStatus(spark, *_landing_and_job_folders(spark, output_dir)), data_dir
    )


def stream_weather_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return hourly counts of the weather rows accepted or quarantined at ingestion."""
    return replay(
        WeatherValidation(spark, *_landing_and_job_folders(spark, output_dir)), data_dir
    )


def _landing_and_job_folders(
    spark: SparkSession, output_dir: str | None
) -> tuple[str, str]:
    base_dir = output_folder(spark, output_dir)
    return f"{base_dir}/landing", f"{base_dir}/job"
