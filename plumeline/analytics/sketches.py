"""Approximate aggregates from mergeable sketches, using one pass and fixed memory per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeline.functions.dates import iso_date, iso_month
from plumeline.sources.cleaning import has_key

AQI_QUANTILES = {"p50": 0.5, "p90": 0.9, "p98": 0.98}

# A quantile's rank error is at most the number of values divided by the accuracy.
_MEDIAN_ACCURACY = 5_000
_AQI_ACCURACY = 1_000

# Distinct counts are exact up to two to this power, and beyond that have a standard error of 0.8%.
_SKETCH_LG_NOM_ENTRIES = 14


def compute_approx_medians(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return non-null and null counts and a median `fill_value` (rank error <= 0.02%) per measure."""
    summaries = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count(name).alias("value_count"),
            (F.count("*") - F.count(name)).alias("filled_count"),
            F.percentile_approx(name, 0.5, _MEDIAN_ACCURACY).alias("fill_value"),
        )
        for name in measures
    ]
    return df.agg(F.array(*summaries).alias("summaries")).select(F.inline("summaries"))


def compute_aqi_percentiles(station_days: DataFrame) -> DataFrame:
    """Count each city's AQI values and estimate their `AQI_QUANTILES` (rank error <= 0.1%)."""
    quantiles = F.percentile_approx("aqi", list(AQI_QUANTILES.values()), _AQI_ACCURACY)
    by_city = station_days.where(F.col("aqi").isNotNull()).groupBy("city")
    quantile_cols = [
        quantiles[index].alias(name) for index, name in enumerate(AQI_QUANTILES)
    ]
    return by_city.agg(F.count("*").alias("value_count"), *quantile_cols)


def estimate_reporting_stations(readings: DataFrame) -> DataFrame:
    """Count rows and estimate distinct stations per day, per month and overall.

    One theta sketch is built per day, then merged for the monthly and overall estimates.
    """
    # Hash the ID because the sketch ignores empty strings.
    sketch = F.theta_sketch_agg(F.xxhash64("station_id"), _SKETCH_LG_NOM_ENTRIES)
    daily_sketches = (
        readings.where(has_key())
        .groupBy("date")
        .agg(F.count("*").alias("rows"), sketch.alias("stations"))
        .withColumns(
            {"month": iso_month(F.col("date")), "day": iso_date(F.col("date"))}
        )
    )
    merged = F.theta_union_agg("stations", _SKETCH_LG_NOM_ENTRIES)
    periods = daily_sketches.rollup("month", "day").agg(
        F.sum("rows").alias("row_count"),
        F.theta_sketch_estimate(merged).alias("station_count"),
    )
    level = F.when(F.col("day").isNotNull(), "day").when(
        F.col("month").isNotNull(), "month"
    )
    return periods.select(
        level.otherwise("all").alias("level"),
        F.coalesce("day", "month", F.lit("all")).alias("period"),
        "row_count",
        "station_count",
    )
