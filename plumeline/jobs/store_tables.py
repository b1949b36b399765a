"""Build the four named tables that analysts query."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeline.concurrency import run_concurrently
from plumeline.functions.ratings import aqi_bucket
from plumeline.operators.buckets import bucket_if_large, allow_subset_key_bucket_joins
from plumeline.operators.dedup import keep_first
from plumeline.operators.joins import Lookup
from plumeline.plans.enrichment import enrich, weather_order_columns
from plumeline.plans.kpis import Kpis
from plumeline.schemas import STATION_DAY
from plumeline.sinks.store import TableStore
from plumeline.workspace import Workspace


def rebuild_store(
    store: TableStore,
    readings: DataFrame,
    weather: DataFrame,
    shares: DataFrame,
    stations: DataFrame,
) -> None:
    """Replace `stations`, `weather_by_station`, `air_quality` and `enriched_daily`.

    The inputs are typed. The last three tables hold the first row of each station-day.
    """
    run_concurrently(
        readings.sparkSession,
        stations=lambda: store.replace("stations", stations),
        weather=lambda: _replace_weather_table(store, weather),
        readings=lambda: _replace_reading_tables(
            store, readings, weather, shares, stations
        ),
    )


def enriched_daily(kpis: Kpis, readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the station-days from `kpis` with the station `name` and AQI `category` added."""
    station_names = Lookup(stations.select("station_id", "name"), ["station_id"])
    enrichment_columns = kpis.station_days().drop(*readings.columns).columns
    joined = kpis.station_days_with(station_names)
    return joined.select(
        *STATION_DAY, "name", *_measures_with_category(readings), *enrichment_columns
    )


def replace_enriched_daily(
    store: TableStore, kpis: Kpis, readings: DataFrame, stations: DataFrame
) -> None:
    """Rebuild the `enriched_daily` table from `kpis` and overwrite it in `store`."""
    df = enriched_daily(kpis, readings, stations)
    with allow_subset_key_bucket_joins(df.sparkSession):
        store.replace("enriched_daily", df)


def _measures_with_category(readings: DataFrame) -> list[Column | str]:
    measure_columns = readings.drop("reading_id", *STATION_DAY, "loaded_at").columns
    return [*measure_columns, aqi_bucket(F.col("aqi")).alias("category")]


def _replace_weather_table(store: TableStore, weather: DataFrame) -> None:
    with Workspace(weather.sparkSession) as workspace:
        bucketed = bucket_if_large(weather, ["station_id"], STATION_DAY, workspace)
        deduplicated = keep_first(
            bucketed, STATION_DAY, weather_order_columns(weather), packed=True
        )
        store.replace("weather_by_station", deduplicated)


def _replace_reading_tables(
    store: TableStore,
    readings: DataFrame,
    weather: DataFrame,
    shares: DataFrame,
    stations: DataFrame,
) -> None:
    """Derive `air_quality` and `enriched_daily` from the enriched rows, to deduplicate only once."""
    with Workspace(readings.sparkSession) as workspace:
        enriched = enrich(readings, weather, shares, workspace=workspace, for_kpis=True)
        air_quality = enriched.select(
            "reading_id", *STATION_DAY, *_measures_with_category(readings)
        )

        def write_enriched_daily() -> None:
            replace_enriched_daily(store, Kpis(enriched), readings, stations)

        run_concurrently(
            readings.sparkSession,
            air_quality=lambda: store.replace("air_quality", air_quality),
            enriched_daily=write_enriched_daily,
        )
