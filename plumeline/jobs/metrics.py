"""Per-stage row counts for a run's audit trail."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeline.operators.joins import Lookup
from plumeline.operators.stacking import union_by_name
from plumeline.plans import kpis
from plumeline.plans.enrichment import (
    JoinedDays,
    deduplicate_shares,
    pairing_count,
    weather_order_columns,
)
from plumeline.schemas import STATION_DAY
from plumeline.workspace import Workspace


def compute_stage_counts(
    readings: DataFrame, weather: DataFrame, shares: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return `stage` and `row_count` for the three sources, their join and the four outputs.

    'joined' is the join's row count before deduplication; its excess over 'air_quality' shows how
    much weight duplicate keys have in the medians. Imputation does not change row counts, so only
    the columns that affect them are joined.
    """
    cities = weather.select(*weather_order_columns(weather), *STATION_DAY, "city")
    joined = JoinedDays(
        readings.select("reading_id", *STATION_DAY, "aqi"), cities, workspace
    )
    station_days = joined.rows
    pairings = joined.pairings(Lookup(deduplicate_shares(shares), ["city"]))
    city_days = kpis.city_day_means(station_days)
    row_count = F.count("*")
    stage_counts = {
        "air_quality": readings.agg(row_count),
        "weather": weather.agg(row_count),
        "renewable_shares": shares.agg(row_count),
        "joined": pairings.agg(F.coalesce(F.sum(pairing_count()), F.lit(0))),
        "final_enriched": station_days.agg(row_count),
        "daily_city": city_days.agg(row_count),
        "aqi_categories": kpis.aqi_categories(station_days).agg(row_count),
        "alignment": city_days.agg(F.count_distinct("city")),
    }
    labelled_counts = [
        df.select(F.lit(stage), "*") for stage, df in stage_counts.items()
    ]
    return union_by_name(*[df.toDF("stage", "row_count") for df in labelled_counts])
