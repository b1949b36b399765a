"""DataFrame union helpers.

Grouping a union by key compares tables like a full outer join, but with a single shuffle, null-safe
key matching and map-side partial aggregation.
"""

from functools import reduce

from pyspark.sql import DataFrame


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
