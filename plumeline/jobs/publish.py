"""End-to-end job: read and enrich the sources, then publish the dataset and three KPI reports."""

import json
import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.concurrency import run_concurrently
from plumeline.events import log_event
from plumeline.filesystem import Location
from plumeline.functions.dates import iso_date
from plumeline.jobs.inputs import Inputs, RunOptions, Sources
from plumeline.plans.enrichment import enrich_and_count
from plumeline.plans.kpis import REPORT_SCHEMAS, Kpis
from plumeline.schemas import quoted
from plumeline.sinks.files import write_csv, write_parquet
from plumeline.sources.csv_files import read_csv
from plumeline.workspace import Workspace


class RunStopped(RuntimeError):
    """Raised when a run is cancelled before all of its outputs are written."""


class Publication:
    """An output directory with the dataset, the reports and the status of the run that wrote them.

    The four outputs cannot be replaced atomically, so consumers should read them only while the
    status is 'succeeded'. To recover from any other state, rerun the job.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._dataset_path = f"{path}/final_enriched"
        self._status = Location(spark, f"{path}/status.json")

    def dataset(self) -> DataFrame:
        """Read the published station-day dataset."""
        return self._spark.read.parquet(self._dataset_path)

    def report(self, name: str) -> DataFrame:
        """Read a KPI report: 'daily_city', 'aqi_categories' or 'alignment'."""
        return read_csv(self._spark, self._report_path(name), REPORT_SCHEMAS[name])

    def set_aside(self, name: str) -> DataFrame:
        """Read a quarantine table listed in the run status.

        `name` is 'unreadable_dates', 'skipped_files' or 'records_over_limit'.
        """
        return self._spark.read.parquet(self._aside_path(name))

    def status(self) -> dict:
        """Read the last run's `state` ('started', 'failed', 'succeeded'), window and row counts."""
        return json.loads(self._status.read_text())

    def write_dataset(self, df: DataFrame) -> int:
        """Overwrite the dataset and return its row count."""
        return write_parquet(df, self._dataset_path)

    def write_reports(self, reports: dict[str, DataFrame]) -> dict[str, int]:
        """Overwrite the given reports and return their row counts."""
        writers = {
            name: partial(write_csv, df, self._report_path(name))
            for name, df in reports.items()
        }
        return run_concurrently(self._spark, **writers)

    def write_set_aside(self, tables: dict[str, DataFrame]) -> dict[str, int]:
        """Overwrite the given quarantine tables and return their row counts."""
        return {
            name: write_parquet(df, self._aside_path(name))
            for name, df in tables.items()
        }

    @contextmanager
    def preparing(self) -> Iterator[None]:
        """Record failures before any output changes. An existing status is still valid and kept."""
        try:
            yield
        except BaseException as error:
            if self._status.exists():
                log_event(
                    "run_failed",
                    level=logging.ERROR,
                    output=self.path,
                    error=repr(error),
                )
            else:
                self._write_status("failed", error=repr(error))
            raise

    @contextmanager
    def writing(self, **details: object) -> Iterator[dict]:
        """Track the run status during writes, including entries added to the yielded `details`."""
        self._write_status("started", **details)
        try:
            yield details
        except BaseException as error:
            self._write_status("failed", **details, error=repr(error))
            raise
        self._write_status("succeeded", **details)

    def _write_status(self, state: str, **details: object) -> None:
        self._status.write_text(json.dumps({"state": state, **details}, default=str))
        level = logging.ERROR if state == "failed" else logging.INFO
        log_event(f"run_{state}", level=level, output=self.path, **details)

    def _report_path(self, name: str) -> str:
        return f"{self.path}/kpis/{name}"

    def _aside_path(self, name: str) -> str:
        return f"{self.path}/quarantine/{name}"


def run(
    spark: SparkSession,
    sources: Sources,
    output_dir: str,
    options: RunOptions = RunOptions(),
    should_stop: Callable[[], bool] = lambda: False,
) -> Publication:
    """Run the pipeline and publish to `output_dir`, overwriting previous outputs.

    `should_stop` is checked between the dataset and report writes, so a scheduler can cancel the
    run without interrupting a write. Like any failure, a cancellation is recorded in the status
    and raised. If reading the inputs fails, previously published outputs are left unchanged.
    """
    publication = Publication(spark, output_dir)
    window = asdict(options.window) if options.window else None
    with Workspace(spark) as workspace:
        with publication.preparing():
            inputs = Inputs(spark, sources, options, workspace)
            tables = inputs.readings, inputs.weather, inputs.shares
            enriched = enrich_and_count(
                *tables, options.include_fahrenheit, workspace, for_kpis=True
            )
            kpis = Kpis(enriched.rows)
        metadata = {
            "window": window,
            "sources": asdict(sources),
            "rows_read": enriched.rows_read,
        }
        with publication.writing(**metadata, rows_written={}) as status:
            quarantine_counts = status["rows_set_aside"] = publication.write_set_aside(
                inputs.set_aside
            )
            status["rows_read"]["air_quality"] += quarantine_counts.get(
                "unreadable_dates", 0
            )
            dataset = to_published_schema(kpis.station_days())
            status["rows_written"]["final_enriched"] = publication.write_dataset(
                dataset
            )
            if should_stop():
                raise RunStopped("stopped before the reports were written")
            status["rows_written"] |= publication.write_reports(kpis.reports())
    return publication


def to_published_schema(station_days: DataFrame) -> DataFrame:
    """Format `date` as an ISO string, drop `reading_id` and move any `weather_source` last."""
    df = station_days.withColumn("date", iso_date(F.col("date"))).drop("reading_id")
    columns = sorted(df.columns, key=lambda name: name == "weather_source")
    return df.select(*map(quoted, columns))


def preview(station_days: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return the first `num_rows` rows by `reading_id` in the published schema, with `position`."""
    head_df = station_days.orderBy("reading_id").limit(num_rows)
    sorted_rows = F.array_sort(
        F.collect_list(F.struct("reading_id", F.struct("*").alias("row")))
    )
    numbered_df = head_df.agg(sorted_rows.alias("rows")).select(
        F.posexplode("rows.row")
    )
    return to_published_schema(
        numbered_df.select((F.col("pos") + 1).alias("position"), "col.*")
    )


def _read_inputs(
    spark: SparkSession, sources: Sources, options: RunOptions, workspace: Workspace
) -> dict[str, DataFrame]:
    readings = read_source(spark, sources.air_quality, AIR_QUALITY)
    shares = read_source(spark, sources.renewable_shares, RENEWABLE_SHARES)
    if sources.from_responses:
        responses = read_source(spark, sources.weather, API_RESPONSES)
        weather = ingest_responses(responses, workspace).weather
    else:
        weather = read_source(spark, sources.weather, WEATHER)

    if options.loaded_before:
        readings = readings.where(
            F.col("loaded_at") < date_literal(options.loaded_before)
        )
    if options.window:
        readings = options.window.select(readings)
        weather = options.window.select(weather)
    if options.stations is not None:
        selection = StationSelection(spark, options.stations)
        readings = selection.select(readings, ["reading_id"])
        weather = selection.select(weather, weather_order(weather))
    tables = {
        AIR_QUALITY.name: readings,
        WEATHER.name: weather,
        RENEWABLE_SHARES.name: shares,
    }
    return {name: clean(df) for name, df in tables.items()}
