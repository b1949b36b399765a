"""Helpers for a table's date coverage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeline.functions.dates import Days, calendar_days


def collect_distinct_dates(df: DataFrame) -> Days:
    """Collect the distinct dates in `df` to the driver. The result is bounded by the date range."""
    return [row.date for row in df.select("date").distinct().collect()]


def date_bounds(df: DataFrame) -> DataFrame:
    """Return a single row with the `first_date` and `last_date` in `df`."""
    return df.agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def date_spine(df: DataFrame) -> DataFrame:
    """Return one row per calendar `date` from the first to the last date in `df`."""
    days = calendar_days(F.col("first_date"), F.col("last_date"))
    return date_bounds(df).select(F.explode(days).alias("date"))
