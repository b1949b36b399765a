"""Shuffle file cleanup, to reclaim disk space once a step finishes."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete the shuffle files of each write in the block as soon as it completes.

    Otherwise they accumulate with those of later steps until the JVM garbage-collects their plan.
    """
    previous_value = spark.conf.get(_CLEANUP_SETTING)
    spark.conf.set(_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP_SETTING, previous_value)
