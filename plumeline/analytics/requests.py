"""Batch evaluation of a table of run requests, each with its own stations and date window."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeline.functions.dates import calendar_days
from plumeline.functions.parsing import split_names
from plumeline.operators.joins import salted_join
from plumeline.operators.partitioning import repartition_by_keys
from plumeline.plans.enrichment import deduplicate_readings
from plumeline.plans.selection import with_date_windows
from plumeline.quality.coverage import reported_days
from plumeline.schemas import READING_MEASURES, STATION_DAY


def expand_expected_station_days(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Expand each request into its expected station-days, with a `has_reading` flag."""
    days = F.explode(calendar_days(F.col("window_start"), F.col("window_end")))
    stations = _explode_request_stations(with_date_windows(requests))
    grid = repartition_by_keys(stations, "run_id", "station_id").withColumn(
        "date", days
    )
    reported = reported_days(readings).withColumn("reported", F.lit(True))
    joined = salted_join(
        grid, reported, STATION_DAY, spread_by=["run_id"], probe=stations
    )
    return joined.select(
        "run_id", *STATION_DAY, F.col("reported").isNotNull().alias("has_reading")
    )


def compute_kpis_per_request(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute expected and reported station-day counts and mean AQI and CO2 for each request.

    Each window is exploded into only the months that have readings, and the month is part of the
    join key. This avoids needless join fan-out from a long history or a very wide date window.
    """
    # Safe to collect: the number of distinct months is bounded by the calendar.
    available_months = sorted(
        row[0]
        for row in readings.select(_month_index("date")).distinct().dropna().collect()
    )
    start_month = _month_index("window_start")
    end_month = _month_index("window_end")
    months = F.filter(
        F.lit(available_months).cast("array<int>"),
        lambda month: month.between(start_month, end_month),
    )
    stations = _explode_request_stations(
        with_date_windows(requests).withColumn("month", F.explode(months))
    )
    deduplicated = deduplicate_readings(readings).select("*", _month_index("date"))
    reported = (
        salted_join(
            stations,
            deduplicated,
            ["station_id", "month"],
            spread_by=["run_id"],
            how="inner",
        )
        .where(F.col("date").between(F.col("window_start"), F.col("window_end")))
        .groupBy("run_id")
        .agg(
            F.count("*").alias("reported_days"),
            *[F.avg(name).alias(f"avg_{name}") for name in READING_MEASURES],
        )
    )
    station_count = F.array_size(
        F.array_distinct(split_names(F.col("station_list")))
    ).cast("long")
    expected = with_date_windows(requests).select(
        "run_id", (station_count * F.col("days")).alias("expected_days")
    )
    return expected.join(reported, "run_id", "left").fillna(
        0, ["expected_days", "reported_days"]
    )


def _explode_request_stations(requests: DataFrame) -> DataFrame:
    """Explode each request into one row per distinct station in its `station_list`."""
    station_ids = F.explode(F.array_distinct(split_names(F.col("station_list"))))
    return requests.withColumn("station_id", station_ids).drop("station_list")


def _month_index(date_col: str) -> Column:
    return (F.year(date_col) * 12 + F.month(date_col)).alias("month")
