"""City reports. `station_days` has one row per station and day; `city_days` has daily city means."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumeline.functions.dates import iso_month
from plumeline.functions.ratings import (
    AQI_LEVEL_NAMES,
    MAX_ALIGNED_AQI,
    aqi_level,
    share_band,
)
from plumeline.operators.series import (
    date_ordered_window,
    trailing_window,
    with_run_ids,
    forward_fill_gaps,
)
from plumeline.plans.enrichment import deduplicate_shares
from plumeline.plans.kpis import TREND_ROWS, with_co2_trend
from plumeline.schemas import CITY_DAY, READING_MEASURES, UNKNOWN_CITY


def count_days_per_category(city_days: DataFrame) -> DataFrame:
    """Count each city's calendar days per mean AQI category, plus its days with no AQI data."""
    level = aqi_level(F.col("avg_aqi"))
    counts = [
        F.count_if(level == i).alias(f"{n}_days") for i, n in enumerate(AQI_LEVEL_NAMES)
    ]
    return city_days.groupBy("city").agg(
        *counts, F.count_if(level.isNull()).alias("no_data_days")
    )


def compute_calendar_co2_trend(city_days: DataFrame) -> DataFrame:
    """Compute the CO2 trend over seven calendar days, including rows for days without readings."""
    observed_mean = F.when(F.col("days_after") == 0, F.col("avg_co2_ppm")).alias(
        "avg_co2_ppm"
    )
    all_days = forward_fill_gaps(city_days, "city").select(*CITY_DAY, observed_mean)
    days_used = F.count("avg_co2_ppm").over(trailing_window("city", TREND_ROWS))
    return with_co2_trend(all_days.withColumn("days_used", days_used.cast("int")))


def compute_monthly_rollup(station_days: DataFrame) -> DataFrame:
    """Aggregate AQI and CO2 by city and month, with subtotals; `level` names the grouping set."""
    # Pre-aggregate to station-months because the cube expands its input fourfold.
    station_months = (
        station_days.where(F.col("date").isNotNull())
        .groupBy("city", iso_month(F.col("date")).alias("month"), "station_id")
        .agg(*_partial_aggregates(), F.max("aqi").alias("max_aqi"))
    )
    levels = F.lit(["city_month", "city", "month", "all"])
    totals = station_months.cube("city", "month").agg(
        F.get(levels, F.grouping_id().cast("int")).alias("level"),
        F.count_distinct("station_id").alias("station_count"),
        F.max("max_aqi").alias("max_aqi"),
        *_final_aggregates(),
    )
    metric_cols = "station_days", "station_count", "avg_aqi", "max_aqi", "avg_co2_ppm"
    return totals.select("level", "city", "month", *metric_cols)


def find_pollution_episodes(
    city_days: DataFrame, limit: float = MAX_ALIGNED_AQI
) -> DataFrame:
    """Find periods of consecutive days on which a city's mean AQI exceeds `limit`."""
    runs = with_run_ids(
        city_days.where(F.col("avg_aqi") > limit), "city", max_step_days=1
    )
    episodes = runs.groupBy("city", "run").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("*").cast("int").alias("days"),
        F.max("avg_aqi").alias("peak_aqi"),
        F.min_by("date", F.struct(-F.col("avg_aqi"), "date")).alias("peak_date"),
    )
    return episodes.drop("run")


def find_alignment_changes(daily_alignment: DataFrame) -> DataFrame:
    """Find changes in each city's alignment status and how many rows the previous status lasted."""
    window = date_ordered_window("city")
    alignment = F.col("clean_energy_alignment")
    flagged = daily_alignment.withColumns(
        {
            "previous_date": F.lag("date").over(window),
            "changed": alignment != F.lag(alignment).over(window),
            "row": F.row_number().over(window).cast("long"),
        }
    )
    run_length = (F.col("row") - F.lag("row", default=1).over(window)).alias(
        "held_rows"
    )
    return flagged.where("changed").select(
        *CITY_DAY, "previous_date", alignment, "avg_aqi", run_length
    )


def rank_most_polluted_cities(station_days: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` known cities by mean AQI for each day, breaking ties by name."""
    valid = station_days.dropna(subset=["date", "aqi"]).where(
        F.col("city") != UNKNOWN_CITY
    )
    means = valid.groupBy(*CITY_DAY).agg(
        F.avg("aqi").alias("avg_aqi"), F.count("*").alias("station_days")
    )
    position = F.row_number().over(
        Window.partitionBy("date").orderBy(F.desc("avg_aqi"), "city")
    )
    ranked = means.select(
        "date", position.alias("position"), "city", "avg_aqi", "station_days"
    )
    return ranked.where(F.col("position") <= count)


def aggregate_by_share_band(station_days: DataFrame, shares: DataFrame) -> DataFrame:
    """Average AQI and CO2 over the station-days of the cities in each renewable share band."""
    city_totals = station_days.groupBy("city").agg(*_partial_aggregates())
    band = share_band(F.col("renewable_share")).alias("band")
    by_band = city_totals.join(deduplicate_shares(shares), "city", "left").groupBy(band)
    return by_band.agg(F.count("*").alias("city_count"), *_final_aggregates())


def _partial_aggregates() -> list[Column]:
    """Return partial sums and counts over station-days for `_final_aggregates` to merge."""
    sums = [F.sum(name).alias(f"sum_{name}") for name in READING_MEASURES]
    counts = [F.count(name).alias(f"count_{name}") for name in READING_MEASURES]
    return [F.count("*").alias("station_days"), *sums, *counts]


def _final_aggregates() -> list[Column]:
    means = [
        F.try_divide(F.sum(f"sum_{name}"), F.sum(f"count_{name}")).alias(f"avg_{name}")
        for name in READING_MEASURES
    ]
    return [F.sum("station_days").alias("station_days"), *means]
