"""Concurrent submission of independent Spark actions, so small jobs don't leave the cluster idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, **actions: Callable[[], Result]
) -> dict[str, Result]:
    """Run the actions concurrently and return their results by name.

    An exception is raised only after all actions have finished, so no writes remain in flight.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}
