"""Restatements of published city-day metrics caused by late-arriving readings or weather."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeline.functions.parsing import city_or_unknown
from plumeline.operators.stacking import union_by_name
from plumeline.schemas import CITY_DAY, READING_MEASURES, STATION_DAY

GRACE_DAYS = 1


def restated_city_days(
    readings: DataFrame, weather: DataFrame, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Return city-days whose readings changed due to late data, with initial and final averages.

    The 'first' snapshot has the rows loaded at most `grace_days` after their date, and 'final' has
    all rows. `added` and `removed` count a city's readings that appear in only one snapshot; late
    weather can move a reading between cities. Both snapshots share one shuffle of the two feeds.
    """
    is_on_time = F.datediff(F.to_date("loaded_at"), "date") <= grace_days

    def build_snapshot_aggs(snapshot: str, is_included: Column) -> list[Column]:
        reading_id, weather_id = (
            F.when(is_included, F.col(c)) for c in ("reading_id", "weather_id")
        )
        return [
            F.min(reading_id).alias(f"{snapshot}_id"),
            city_or_unknown(F.min_by("city", weather_id)).alias(f"{snapshot}_city"),
            *[
                F.min_by(measure, reading_id).alias(f"{snapshot}_{measure}")
                for measure in READING_MEASURES
            ],
        ]

    def to_struct(snapshot: str) -> Column:
        fields = [
            F.col(f"{snapshot}_{c}").alias(c) for c in ("id", "city", *READING_MEASURES)
        ]
        return F.struct(F.lit(snapshot).alias("view"), *fields)

    feeds = union_by_name(
        readings.select("reading_id", *STATION_DAY, *READING_MEASURES, "loaded_at"),
        weather.select("weather_id", *STATION_DAY, "city", "loaded_at"),
    )
    station_days = feeds.where(F.col("date").isNotNull()).groupBy(*STATION_DAY)
    snapshots = station_days.agg(
        *build_snapshot_aggs("first", is_on_time),
        *build_snapshot_aggs("final", F.lit(True)),
    )
    is_unchanged = F.expr("first_id <=> final_id AND first_city = final_city").alias(
        "stays"
    )
    unpivoted = snapshots.select(
        "date", is_unchanged, F.inline(F.array(to_struct("first"), to_struct("final")))
    )

    averages = [
        F.avg(F.when(F.col("view") == snapshot, F.col(measure))).alias(
            f"{snapshot}_avg_{measure}"
        )
        for snapshot in ("first", "final")
        for measure in READING_MEASURES
    ]
    only_in = F.when(~F.col("stays"), F.col("view"))
    added = F.count_if(only_in == "final")
    removed = F.count_if(only_in == "first")
    city_days = unpivoted.where(F.col("id").isNotNull()).groupBy(*CITY_DAY)
    comparison = city_days.agg(
        added.alias("added"), removed.alias("removed"), *averages
    )
    return comparison.where("added > 0 OR removed > 0")
