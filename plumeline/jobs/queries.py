"""Queries that run a batch job and return its output, read back from storage.

Each writes to `output_dir`, or to a new directory if none is given; see `workspace.output_folder`.
"""

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.concurrency import run_concurrently
from plumeline.functions.dates import date_literal
from plumeline.jobs.inputs import RunOptions, Source, Sources
from plumeline.jobs.metrics import compute_stage_counts
from plumeline.jobs.publish import Publication, RunStopped, preview, run
from plumeline.jobs.refresh import CityDayStore
from plumeline.jobs.running_store import merge_run
from plumeline.jobs.store_tables import rebuild_store
from plumeline.jobs.upserts import ReadingStore, WeatherStore, split_by_arrival_month
from plumeline.operators.numbering import with_file_order_row_numbers
from plumeline.operators.stacking import union_by_name
from plumeline.plans import kpis
from plumeline.plans.queries import (
    LAST_DAY,
    attach_daily_kpis,
    join_renewable,
    join_weather,
)
from plumeline.plans.selection import DateWindow
from plumeline.quality.outputs import rows_per_city
from plumeline.schemas import (
    AIR_QUALITY,
    AIR_QUALITY_UPDATES,
    API_RESPONSES,
    DATABASE_FILES,
    READING_MEASURES,
    RUN_REQUESTS,
    STATION_DAY,
    WEATHER,
)
from plumeline.sinks.store import TableStore
from plumeline.sources.responses import EXPECTED_MAX_RECORDS
from plumeline.sources.tables import (
    load_readings,
    load_shares,
    load_stations,
    load_weather,
    read_table,
    table_path,
)
from plumeline.workspace import Workspace, output_folder

# The column that, together with the city, identifies a row in each report.
_REPORT_DETAILS = {
    "daily_city": "date",
    "aqi_categories": "aqi_bucket",
    "alignment": "clean_energy_alignment",
}


def publish_final_enriched(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the dataset and the KPI reports for all days and stations; return the dataset."""
    return run(
        spark, Sources.in_folder(data_dir), output_folder(spark, output_dir)
    ).dataset()


def publish_from_api_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish using weather from API responses, adding temperatures in Fahrenheit.

    Records beyond the first 5,000 in a response are counted and quarantined.
    """
    sources = Sources.in_folder(data_dir, from_responses=True)
    options = RunOptions(include_fahrenheit=True, max_records=EXPECTED_MAX_RECORDS)
    return run(spark, sources, output_folder(spark, output_dir), options).dataset()


def publish_from_databases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = AIR_QUALITY.name,
    date_formats: Sequence[str] = ("yyyy-MM-dd", "yyyy/MM/dd", "MM/dd/yyyy"),
    strict: bool = False,
) -> DataFrame:
    """Publish readings from the offices' SQLite files, which use several date formats.

    Invalid files and readings with unparseable dates are quarantined, or fail the run if `strict`.
    """
    database_source = Source(table_path(data_dir, DATABASE_FILES), "databases")
    sources = replace(Sources.in_folder(data_dir), air_quality=database_source)
    options = RunOptions(
        date_formats=date_formats, quarantine=True, strict=strict, readings_table=table
    )
    return run(spark, sources, output_folder(spark, output_dir), options).dataset()


def publish_with_source_fallback(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cache_dir: str | None = None,
    share_file: str | None = None,
) -> DataFrame:
    """Publish using each day's cached weather, falling back to the stored table, then API responses.

    Shares come from `share_file`, falling back to the stored table if it has no rows. The cache
    and the share file are both optional and are read from `<data_dir>/cache` by default.
    """
    cache_dir = cache_dir or f"{data_dir}/cache"
    stored_sources = Sources.in_folder(data_dir)
    weather_sources = [
        Source(table_path(cache_dir, WEATHER), name="cache"),
        Source(stored_sources.weather, name="stored"),
        Source(table_path(data_dir, API_RESPONSES), "responses", name="api"),
    ]
    share_paths = [
        share_file or f"{cache_dir}/renewable_shares.csv",
        stored_sources.renewable_shares,
    ]
    sources = Sources(stored_sources.air_quality, weather_sources, share_paths)
    return run(spark, sources, output_folder(spark, output_dir)).dataset()


def publish_default_window(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = LAST_DAY,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Publish the 14-day window ending `today`, unless both `start` and `end` are given."""
    options = RunOptions(window=DateWindow.resolve(today, start, end))
    output_path = output_folder(spark, output_dir)
    return run(spark, Sources.in_folder(data_dir), output_path, options).dataset()


def publish_selected_stations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish only the stations listed in at least one run request."""
    options = RunOptions(stations=read_table(spark, data_dir, RUN_REQUESTS))
    output_path = output_folder(spark, output_dir)
    return run(spark, Sources.in_folder(data_dir), output_path, options).dataset()


def resume_interrupted_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    previous_run_date: date = date(2024, 3, 1),
) -> DataFrame:
    """Simulate recovery from an interrupted run and return each output's row count per city.

    Publishes as of `previous_run_date`, cancels the next run after the dataset is written but
    while the reports are still stale, then reruns it unchanged.
    """
    sources = Sources.in_folder(data_dir)
    output_path = output_folder(spark, output_dir)
    run(spark, sources, output_path, RunOptions(loaded_before=previous_run_date))
    with suppress(RunStopped):
        run(spark, sources, output_path, should_stop=lambda: True)
    publication = run(spark, sources, output_path)
    reports = {name: publication.report(name) for name in kpis.REPORT_SCHEMAS}
    return rows_per_city(publication.dataset(), **reports)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of a full run without publishing anything."""
    return preview(attach_daily_kpis(spark, data_dir))


def daily_city(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export mean AQI and CO2 per city and day, with the CO2 moving average and its change."""
    return _export_report(
        "daily_city", kpis.daily_city(join_weather(spark, data_dir)), output_dir
    )


def aqi_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the number of station-days per city and air-quality category."""
    return _export_report(
        "aqi_categories", kpis.aqi_categories(join_weather(spark, data_dir)), output_dir
    )


def alignment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each city's clean-energy alignment, based on its share and latest daily mean AQI."""
    city_days = kpis.city_day_means(join_renewable(spark, data_dir))
    return _export_report("alignment", kpis.alignment(city_days), output_dir)


def sorted_kpi_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the three reports and return their row keys, numbered in file order."""
    publication = Publication(spark, output_folder(spark, output_dir))
    publication.write_reports(kpis.Kpis(join_renewable(spark, data_dir)).reports())

    def list_report_rows(name: str) -> DataFrame:
        numbered_df = with_file_order_row_numbers(publication.report(name), "position")
        detail = F.col(_REPORT_DETAILS[name]).cast("string").alias("detail")
        return numbered_df.select(
            F.lit(name).alias("report"), "position", "city", detail
        )

    listings = run_concurrently(
        spark, **{name: partial(list_report_rows, name) for name in _REPORT_DETAILS}
    )
    return union_by_name(*listings.values())


def run_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the row count of each stage of a full run as JSON records."""
    path = f"{output_folder(spark, output_dir)}/run_metrics"
    inputs = [
        load(spark, data_dir) for load in (load_readings, load_weather, load_shares)
    ]
    with Workspace(spark) as workspace:
        counts = compute_stage_counts(*inputs, workspace)
        counts.write.mode("overwrite").json(path)
    return spark.read.schema(counts.schema).json(path)


def load_or_init_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Call `load_or_init` twice; only the first default, the raw readings, is persisted."""
    store = _open_table_store(spark, output_dir)
    updates = read_table(spark, data_dir, AIR_QUALITY_UPDATES)
    store.load_or_init(AIR_QUALITY.name, read_table(spark, data_dir, AIR_QUALITY))
    ignored_default = updates.withColumnRenamed("update_id", "reading_id")
    stored_df = store.load_or_init(AIR_QUALITY.name, ignored_default)
    return stored_df.select("reading_id", *STATION_DAY, *READING_MEASURES)


def replace_store_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Rebuild the four store tables `runs` times and return `enriched_daily`."""
    store = _open_table_store(spark, output_dir)
    loaders = load_readings, load_weather, load_shares, load_stations
    inputs = [load(spark, data_dir) for load in loaders]
    for _ in range(runs):
        rebuild_store(store, *inputs)
    return store.read("enriched_daily")


def merge_runs_into_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_starts: Sequence[date] = (date(2024, 3, 1), date(2024, 4, 19)),
) -> DataFrame:
    """Backfill a store in incremental runs and return its `enriched_daily` table.

    Rows are batched by `loaded_at`. The first run covers everything before the earliest date in
    `run_starts`, and each date starts a new batch. The store is the only state shared between runs.
    """
    output_path = output_folder(spark, output_dir)
    loaded_at = F.col("loaded_at")
    tables = AIR_QUALITY, AIR_QUALITY_UPDATES, WEATHER
    for start, end in zip([None, *sorted(run_starts)], [*sorted(run_starts), None]):
        in_batch = F.lit(True) if start is None else loaded_at >= date_literal(start)
        in_batch &= F.lit(True) if end is None else loaded_at < date_literal(end)
        batch_dfs = [
            read_table(spark, data_dir, table).where(in_batch) for table in tables
        ]
        lookup_dfs = load_shares(spark, data_dir), load_stations(spark, data_dir)
        merge_run(
            _open_table_store(spark, output_path),
            str(start or "first"),
            *lookup_dfs,
            *batch_dfs,
        )
    return _open_table_store(spark, output_path).read("enriched_daily")


def upsert_air_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the readings and upsert their corrections, then repeat the upsert to simulate a rerun."""
    store = ReadingStore(spark, f"{output_folder(spark, output_dir)}/air_quality")
    updates = read_table(spark, data_dir, AIR_QUALITY_UPDATES)
    store.load_readings(read_table(spark, data_dir, AIR_QUALITY))
    store.load_updates(updates)
    store.load_updates(updates)
    return store.read()


def upsert_weather_by_station(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert weather in batches by arrival month, then replay the last batch."""
    store = WeatherStore(
        spark, f"{output_folder(spark, output_dir)}/weather_by_station"
    )
    with Workspace(spark) as workspace:
        batches = split_by_arrival_month(
            read_table(spark, data_dir, WEATHER), workspace
        )
        for month, weather in batches + batches[-1:]:
            store.load_weather(weather, month)
    return store.read().drop("loaded_at")


def refresh_daily_city_after_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the city-day KPIs, then refresh the days and trends that the corrections affect."""
    store = CityDayStore(spark, f"{output_folder(spark, output_dir)}/daily_city")
    store.load(join_weather(spark, data_dir))
    tables = AIR_QUALITY, AIR_QUALITY_UPDATES, WEATHER
    store.apply_updates(*[read_table(spark, data_dir, table) for table in tables])
    return store.read()


def _export_report(name: str, df: DataFrame, output_dir: str | None) -> DataFrame:
    publication = Publication(
        df.sparkSession, output_folder(df.sparkSession, output_dir)
    )
    publication.write_reports({name: kpis.format_report(name, df)})
    return publication.report(name)


def _open_table_store(spark: SparkSession, output_dir: str | None) -> TableStore:
    return TableStore.at(spark, f"{output_folder(spark, output_dir)}/store")
