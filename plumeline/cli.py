"""Commands: `publish` a whole run, `merge` one into a store, run a `stream` or any `query`."""

import argparse
import importlib
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from plumeline.events import log_to_stderr
from plumeline.functions.parsing import ISO_FORMAT
from plumeline.jobs.inputs import RunOptions, Source, Sources
from plumeline.jobs.publish import run
from plumeline.jobs.running_store import merge_run
from plumeline.plans.selection import DateWindow
from plumeline.schemas import (
    AIR_QUALITY,
    AIR_QUALITY_UPDATES,
    RENEWABLE_SHARES,
    STATIONS,
    WEATHER,
)
from plumeline.session import session_builder
from plumeline.sinks.files import write_parquet
from plumeline.sinks.store import TableStore
from plumeline.sources.cleaning import clean
from plumeline.sources.tables import read_source
from plumeline.streaming.ingest import JoinedFeeds, ReadingUpserts, ResponseUpserts
from plumeline.streaming.kpis import CategoryCounts, CityKpiJob, DailyCityKpis
from plumeline.streaming.monitoring import StationStatus, WeatherValidation

STREAM_JOBS = {
    "upsert_air_quality": ReadingUpserts,
    "api_weather": ResponseUpserts,
    "join_weather": JoinedFeeds,
    "daily_city": DailyCityKpis,
    "aqi_categories": CategoryCounts,
    "station_status": StationStatus,
    "weather_validation": WeatherValidation,
}

_QUERY_PACKAGES = (
    "sources",
    "plans",
    "jobs",
    "quality",
    "analytics",
    "models",
    "streaming",
)

# Table options of the `merge` command, in `merge_run` argument order.
_MERGED_TABLES = {
    "shares": RENEWABLE_SHARES,
    "stations": STATIONS,
    "air_quality": AIR_QUALITY,
    "updates": AIR_QUALITY_UPDATES,
    "weather": WEATHER,
}

_PREVIEW_ROWS = 10


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's `queries` module, keyed by name."""
    modules = [
        importlib.import_module(f"plumeline.{name}.queries") for name in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    log_to_stderr(arguments.log_level)
    arguments.command(session_builder().getOrCreate(), arguments)


def _publish(spark: SparkSession, arguments: argparse.Namespace) -> None:
    if not arguments.weather:
        raise SystemExit("publish needs --weather or --responses")
    weather, shares = (
        values if len(values) > 1 else values[0]
        for values in (arguments.weather, arguments.shares)
    )
    sources = Sources(arguments.air_quality, weather, shares)
    window = DateWindow.resolve(
        arguments.today, arguments.start_date, arguments.end_date
    )
    options = RunOptions(
        window=None if arguments.all_dates else window,
        stations=arguments.stations,
        include_fahrenheit=arguments.include_fahrenheit,
        date_formats=arguments.date_format or [ISO_FORMAT],
        quarantine=arguments.quarantine,
        strict=arguments.strict,
        readings_table=arguments.table,
        max_records=arguments.max_records,
    )
    run(spark, sources, arguments.output, options).dataset().show(_PREVIEW_ROWS)


def _merge(spark: SparkSession, arguments: argparse.Namespace) -> None:
    paths = [getattr(arguments, name) for name in _MERGED_TABLES]
    tables = [
        path and read_source(spark, path, table)
        for path, table in zip(paths, _MERGED_TABLES.values())
    ]
    store = TableStore.at(spark, arguments.store, arguments.database)
    merge_run(store, arguments.load, *tables)
    store.read("enriched_daily").show(_PREVIEW_ROWS)


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job_class = STREAM_JOBS[arguments.job]
    static_inputs = []
    if issubclass(job_class, CityKpiJob):
        if not arguments.weather:
            raise SystemExit(f"{arguments.job} needs --weather to find the cities")
        static_inputs.append(clean(read_source(spark, arguments.weather, WEATHER)))
    job = job_class(spark, arguments.landing, arguments.output, *static_inputs)
    job.start(arguments.every, arguments.max_files).awaitTermination()


def _query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    query = discover_queries()[arguments.name]
    if arguments.store:
        if "output_dir" not in inspect.signature(query).parameters:
            raise SystemExit(
                f"{arguments.name} keeps no tables, so it takes no --store"
            )
        query = partial(query, output_dir=arguments.store)
    result = query(spark, arguments.data)
    if arguments.output:
        write_parquet(result, arguments.output)
    else:
        result.show(_PREVIEW_ROWS)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="plumeline", description=__doc__)
    levels = ("DEBUG", "INFO", "WARNING", "ERROR")
    parser.add_argument("--log-level", type=str.upper, choices=levels, default="INFO")
    commands = parser.add_subparsers(required=True)
    path_kwargs = {"metavar": "PATH"}

    publish = commands.add_parser(
        "publish", help="publish the dataset and the KPI reports"
    )
    publish.set_defaults(command=_publish)
    add_option = publish.add_argument
    add_readings_option = partial(
        publish.add_mutually_exclusive_group(required=True).add_argument, **path_kwargs
    )
    add_readings_option(
        "--air-quality", help="readings as Parquet, .csv or SQLite .db files"
    )
    databases_kwargs = {
        "dest": "air_quality",
        "type": partial(Source, holds="databases"),
    }
    add_readings_option(
        "--databases", **databases_kwargs, help="a table of delivered SQLite files"
    )
    # Source options are repeatable; the sources are tried in the order given.
    add_source_option = partial(add_option, action="append", **path_kwargs)
    add_source_option(
        "--weather", help="stored weather; give more sources to fall back on"
    )
    responses_kwargs = {"dest": "weather", "type": partial(Source, holds="responses")}
    add_source_option(
        "--responses",
        **responses_kwargs,
        help="archived responses of the weather service",
    )
    add_source_option(
        "--shares", required=True, help="renewable shares per city, as .csv or Parquet"
    )
    add_option(
        "--output",
        required=True,
        help="folder for the dataset, the reports and the status",
    )
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    add_option(
        "--start-date",
        **date_kwargs,
        help="first day; counts only together with --end-date",
    )
    add_option("--end-date", **date_kwargs, help="last day, inclusive")
    add_option(
        "--today",
        **date_kwargs,
        default=date.today(),
        help="end of the default 14-day window",
    )
    add_option("--all-dates", action="store_true", help="use no window at all")
    add_option("--stations", metavar="ID,ID,...", help="publish only these stations")
    add_option(
        "--include-fahrenheit",
        action="store_true",
        help="derive temp_f if weather lacks it",
    )
    add_option(
        "--table",
        default=AIR_QUALITY.name,
        help="the readings' table or view in SQLite files",
    )
    add_option(
        "--date-format",
        action="append",
        help="such as MM/dd/yyyy; may be given several times",
    )
    add_option(
        "--quarantine",
        action="store_true",
        help="set readings with unreadable dates aside",
    )
    add_option(
        "--strict",
        action="store_true",
        help="stop at an unreadable date or a bad database",
    )
    add_option(
        "--max-records",
        type=int,
        help="set aside the later elements of a longer response",
    )

    merge = commands.add_parser(
        "merge", help="merge a run's rows into a store, and update it"
    )
    merge.set_defaults(command=_merge)
    add_option = merge.add_argument
    add_option(
        "--store",
        required=True,
        **path_kwargs,
        help="folder of the store; the first run creates it",
    )
    add_option("--database", help="the store's name in the catalog")
    add_option("--air-quality", **path_kwargs, help="this run's readings")
    add_option("--updates", **path_kwargs, help="this run's corrections")
    add_option("--weather", **path_kwargs, help="this run's weather")
    add_option("--shares", required=True, **path_kwargs, help="all renewable shares")
    add_option(
        "--stations", required=True, **path_kwargs, help="the whole station register"
    )
    now = datetime.now().strftime("%Y%m%dT%H%M%S")
    add_option(
        "--load", default=now, help="name under which rows without a key are set aside"
    )

    stream = commands.add_parser("stream", help="take in the files that have arrived")
    stream.set_defaults(command=_stream)
    add_option = stream.add_argument
    add_option("job", choices=STREAM_JOBS)
    add_option(
        "--landing",
        required=True,
        help="folder with a subfolder of Parquet files per table",
    )
    add_option(
        "--output",
        required=True,
        help="folder for the job's tables and its saved progress",
    )
    add_option("--weather", help="stored weather, for the jobs that keep city KPIs")
    add_option(
        "--every",
        metavar="INTERVAL",
        help="keep running, for example every '10 minutes'",
    )
    add_option(
        "--max-files",
        type=int,
        help="take at most this many files of a table per batch",
    )

    query = commands.add_parser("query", help="run one query over a data folder")
    query.set_defaults(command=_query)
    query.add_argument(
        "name", choices=sorted(discover_queries()), metavar="NAME", help="%(choices)s"
    )
    query.add_argument(
        "--data", required=True, help="folder with <table>.parquet for each table"
    )
    query.add_argument(
        "--store", **path_kwargs, help="folder in which a job keeps its tables"
    )
    query.add_argument(
        "--output", help="write the result here as Parquet instead of showing it"
    )
    return parser
