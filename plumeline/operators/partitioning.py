"""Repartitioning helpers for stages that are more expensive than their input size suggests."""

from pyspark.sql import DataFrame


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` into exactly `spark.sql.shuffle.partitions` partitions.

    AQE coalesces small partitions unless the partition count is explicit. That would concentrate
    the work in a few tasks when rows fan out or are expensive to process.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def ensure_min_parallelism(df: DataFrame, scan: DataFrame) -> DataFrame:
    """Repartition `df` to the default parallelism if its source `scan` has fewer partitions.

    Large inputs are returned unchanged, as they would gain nothing from another shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if scan.rdd.getNumPartitions() < parallelism else df
    )
