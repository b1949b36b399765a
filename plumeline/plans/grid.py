"""Build the full station-date grid and gap-fill the weather table against it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeline.functions.dates import calendar_days, date_literal
from plumeline.functions.parsing import city_or_unknown
from plumeline.operators.days import date_bounds
from plumeline.operators.medians import collect_medians, fill_nulls, unpivot_measures
from plumeline.operators.partitioning import repartition_by_keys
from plumeline.plans.enrichment import deduplicate_weather
from plumeline.schemas import STATION_DAY, WEATHER_MEASURES
from plumeline.workspace import Workspace


def station_date_grid(stations: DataFrame, observations: DataFrame) -> DataFrame:
    """Repeat each station's row for every `date` in the inclusive date range of `observations`."""
    start_date, end_date = date_bounds(observations).first()
    dates = calendar_days(date_literal(start_date), date_literal(end_date))
    return repartition_by_keys(stations, "station_id").withColumn(
        "date", F.explode(dates)
    )


def complete_weather(stations: DataFrame, weather: DataFrame) -> DataFrame:
    """Return weather for every registered station and day; `is_filled` flags the generated rows.

    Null measures are imputed with their median over the weather rows in the grid.
    """
    registry = stations.select("station_id", F.col("city").alias("registered_city"))
    deduped_weather = deduplicate_weather(weather)
    grid = station_date_grid(registry, weather).join(
        deduped_weather, STATION_DAY, "left"
    )
    unfilled = grid.select(
        *STATION_DAY,
        city_or_unknown("city", "registered_city").alias("city"),
        *WEATHER_MEASURES,
        F.col("weather_id").isNull().alias("is_filled"),
    )
    staged = Workspace(weather.sparkSession).stage(unfilled, "grid")
    return fill_nulls(
        staged, collect_medians(unpivot_measures(staged, WEATHER_MEASURES))
    )
