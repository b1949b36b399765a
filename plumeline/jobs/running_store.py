"""Incremental updates to a named store, with each run supplying only its own rows."""

from pyspark.sql import DataFrame

from plumeline.concurrency import run_concurrently
from plumeline.jobs.publish import Publication
from plumeline.jobs.store_tables import replace_enriched_daily
from plumeline.jobs.upserts import ReadingStore, WeatherStore
from plumeline.plans.enrichment import enrich
from plumeline.plans.kpis import Kpis
from plumeline.sinks.store import TableStore
from plumeline.sources.cleaning import clean
from plumeline.workspace import Workspace


def merge_run(
    store: TableStore,
    load: str,
    shares: DataFrame,
    stations: DataFrame,
    readings: DataFrame | None = None,
    updates: DataFrame | None = None,
    weather: DataFrame | None = None,
) -> None:
    """Upsert a run's raw or typed rows into `store` and rebuild the downstream outputs.

    `air_quality` and `weather_by_station` are upserted by station and date; rows missing either key
    are quarantined under the name `load`. `stations` is overwritten. Any new row can change the
    medians used to impute missing values on all dates, so `enriched_daily` and the three CSV
    reports are rebuilt from the store. Rows are ranked by their source IDs (weather by `loaded_at`
    first), so runs are idempotent and can be applied in any order.
    """
    spark = shares.sparkSession
    reading_store = ReadingStore(spark, f"{store.path}/air_quality")
    weather_store = WeatherStore(spark, f"{store.path}/weather_by_station")
    publication = Publication(spark, store.path)
    with publication.writing(load=load) as run_metadata, Workspace(spark) as workspace:
        run_concurrently(
            spark,
            readings=lambda: reading_store.load(load, readings, updates),
            weather=lambda: weather is None
            or weather_store.load_weather(weather, load),
            stations=lambda: store.replace("stations", clean(stations)),
        )
        stored_readings = (
            reading_store.read()
            .withColumnRenamed("source_id", "reading_id")
            .drop("origin")
        )
        store.register("air_quality", reading_store.table)
        store.register("weather_by_station", weather_store.table)

        inputs = stored_readings, weather_store.read(), clean(shares)
        kpis = Kpis(enrich(*inputs, workspace=workspace, for_kpis=True))
        results = run_concurrently(
            spark,
            table=lambda: replace_enriched_daily(
                store, kpis, stored_readings, stations
            ),
            reports=lambda: publication.write_reports(kpis.reports()),
        )
        run_metadata["rows_written"] = results["reports"]
