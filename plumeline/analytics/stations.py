"""Per-station time series analytics over tables with one row per station and day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumeline.functions.parsing import is_known_city
from plumeline.functions.ratings import is_plausible
from plumeline.operators.series import (
    date_ordered_window,
    with_run_ids,
    forward_fill_gaps,
    zero_if_negligible,
)
from plumeline.schemas import STATION_DAY

MIN_STUCK_DAYS = 5


def find_stuck_periods(
    readings: DataFrame, min_days: int = MIN_STUCK_DAYS
) -> DataFrame:
    """Find periods of at least `min_days` consecutive days with an identical CO2 value."""
    co2_readings = readings.where(F.col("co2_ppm").isNotNull())
    runs = with_run_ids(co2_readings, "station_id", same=["co2_ppm"], max_step_days=1)
    periods = runs.groupBy("station_id", "run").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("*").cast("int").alias("days"),
        F.min("co2_ppm").alias("co2_ppm"),
    )
    return periods.where(F.col("days") >= min_days).drop("run")


def build_city_history(weather: DataFrame) -> DataFrame:
    """Build each station's SCD Type 2 city history. Periods are contiguous; the last is open-ended."""
    runs = with_run_ids(
        weather.where(is_known_city(F.col("city"))), "station_id", same=["city"]
    )
    periods = runs.groupBy("station_id", "run", "city").agg(
        F.min("date").alias("valid_from"), F.count("*").alias("observed_days")
    )
    next_start = F.lead("valid_from").over(
        Window.partitionBy("station_id").orderBy("run")
    )
    valid_to = F.date_sub(next_start, 1).alias("valid_to")
    return periods.select("station_id", "valid_from", valid_to, "city", "observed_days")


def interpolate_temperatures(weather: DataFrame) -> DataFrame:
    """Return daily temperatures over each station's date range, linearly interpolating gaps."""
    window = date_ordered_window("station_id")
    observed = weather.where(is_plausible("temp_c")).select(
        *STATION_DAY,
        "temp_c",
        (F.lead("temp_c").over(window) - F.col("temp_c")).alias("rise"),
        F.datediff(F.lead("date").over(window), "date").alias("span"),
    )
    is_filled = F.col("days_after") > 0
    interpolated = F.col("temp_c") + F.col("rise") * F.col("days_after") / F.col("span")
    temperature = F.when(is_filled, zero_if_negligible(interpolated)).otherwise(
        F.col("temp_c")
    )
    return forward_fill_gaps(observed, "station_id").select(
        *STATION_DAY, temperature.alias("temp_c"), is_filled.alias("is_filled")
    )
