"""Exact, optionally weighted medians over entire columns.

Spark's built-in `median` collects every distinct value in one task. This module builds a histogram
first and, if its cardinality is too high, repeatedly merges the values far from the median.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumeline.workspace import checkpoint_with_metric

MAX_DISTINCT_VALUES = 100_000

_MIN_SLICES, _MAX_SLICES = 32, 4096


def unpivot_measures(
    df: DataFrame, measures: Sequence[str], weight: Column | None = None
) -> DataFrame:
    """Unpivot `measures` to long format: `measure`, `value` and an integer `weight` (default 1)."""
    weight = F.lit(1) if weight is None else weight
    weighted = df.select(*measures, weight.cast("long").alias("weight"))
    return weighted.unpivot("weight", list(measures), "measure", "value")


def exact_medians(
    long_df: DataFrame, max_distinct: int = MAX_DISTINCT_VALUES
) -> DataFrame:
    """Return `measure`, `value_count` and `median_value` for each measure with a non-null value.

    `long_df` has the output schema of `unpivot_measures`, and each row counts `weight` times. For
    an even count, the median is the mean of the two middle values.
    """
    histogram, distinct_count = checkpoint_with_metric(
        _histogram(long_df.where(F.col("value").isNotNull()))
    )
    while distinct_count > max_distinct:
        num_bins = min(
            max(8 * distinct_count // max_distinct, _MIN_SLICES), _MAX_SLICES
        )
        histogram, reduced_count = checkpoint_with_metric(
            _histogram(_clamp_to_median_bins(histogram, num_bins))
        )
        if reduced_count == distinct_count:
            break
        distinct_count = reduced_count
    return histogram.groupBy("measure").agg(
        F.sum("weight").alias("value_count"),
        F.percentile("value", 0.5, F.col("weight")).alias("median_value"),
    )


def collect_medians(long_df: DataFrame) -> dict[str, float]:
    """Collect the result of `exact_medians` into a dict of measure to median."""
    return {row.measure: row.median_value for row in exact_medians(long_df).collect()}


def approx_median(column: str) -> Column:
    """Return an aggregate expression that approximates each group's median in bounded memory.

    It is exact for fewer than 500 values, and always lies between the 49.88% and 50.12% quantiles.
    """
    quantiles = F.percentile_approx(column, [0.499, 0.501], 5_000)
    return (quantiles[0] + quantiles[1]) / 2


def fill_nulls(df: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Replace nulls in each column of `fill_values` with that column's fill value."""
    return df.withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in fill_values.items()}
    )


def _histogram(long_df: DataFrame) -> DataFrame:
    return long_df.groupBy("measure", "value").agg(F.sum("weight").alias("weight"))


def _clamp_to_median_bins(histogram: DataFrame, num_bins: int) -> DataFrame:
    """Clamp values to the range of the bins containing the median, which preserves the median."""
    bins = (
        histogram.repartitionByRange(num_bins, "measure", "value")
        .withColumn("slice", F.spark_partition_id())
        .groupBy("measure", "slice")
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.sum("weight").alias("w"),
        )
    )
    measure_window = Window.partitionBy("measure")
    total_weight = F.sum("w").over(measure_window)
    cum_weight = F.sum("w").over(measure_window.orderBy("low"))
    weight_below = cum_weight - F.col("w")
    weight_above = total_weight - cum_weight
    median_bounds = (
        bins.withColumn(
            "holds_middle",
            (weight_below <= total_weight - weight_below)
            & (weight_above <= cum_weight),
        )
        .where("holds_middle")
        .groupBy("measure")
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
    )
    # `median_bounds` has one row per measure, so it is safe to broadcast.
    clamped = F.greatest("low", F.least("high", "value"))
    return histogram.join(F.broadcast(median_bounds), "measure").withColumn(
        "value", clamped
    )
