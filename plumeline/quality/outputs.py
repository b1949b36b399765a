"""Consistency check that the published dataset and its reports come from the same run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeline.operators.stacking import union_by_name


def rows_per_city(
    dataset: DataFrame,
    daily_city: DataFrame,
    aqi_categories: DataFrame,
    alignment: DataFrame,
) -> DataFrame:
    """Return the counts and clean energy alignment for every city present in any output.

    `bucket_days` equals `dataset_rows` within a single run; a mismatch indicates a stale report.
    """
    count_columns = ["dataset_rows", "daily_rows", "bucket_days"]
    outputs = union_by_name(
        dataset.select("city", F.lit(1).alias("dataset_rows")),
        daily_city.select("city", F.lit(1).alias("daily_rows")),
        aqi_categories.select("city", F.col("days_in_bucket").alias("bucket_days")),
        alignment.select("city", "clean_energy_alignment"),
    )
    return outputs.groupBy("city").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_columns],
        F.max("clean_energy_alignment").alias("clean_energy_alignment"),
    )
