"""Use bucketed Parquet to avoid shuffles when grouping and joining large tables.

A shuffle moves whole rows, and every operation that needs rows co-located by key may trigger
another. A bucketed table is written once in a sorted, compressed columnar format, and all of those
operations then run per bucket. Bucketing affects performance only, never results.
"""

import math
import uuid
from collections import Counter
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.events import log_event
from plumeline.filesystem import Location
from plumeline.session import setting
from plumeline.workspace import Workspace

# Below this row count, a shuffle is faster than writing bucket files.
MIN_ROWS = 500_000

# A join task holds the aggregation and sort state of both sides, so joins use smaller buckets.
ROWS_PER_BUCKET = 2_000_000
ROWS_PER_JOINED_BUCKET = 500_000

# Each write task creates one file for every bucket it has rows for.
MAX_BUCKETS = 1024
_ROWS_PER_WRITER = 3_000_000

# Partitioned writes create few files per task, so their tasks can be smaller.
ROWS_PER_FOLDER_WRITER = 1_000_000

# A bucket larger than this multiple of the mean size would cause a straggler task.
_MAX_SKEW = 4
_MIN_TASKS = 8

# Bucket size relative to the largest group: leaves room for small groups but not a second large one.
_GROUP_HEADROOM_FACTOR = 1.25


class Buckets:
    """A staged table of about `size` rows in `count` buckets by `keys`, each file sorted by `order`.

    Grouping `rows` by any superset of `keys` requires no shuffle.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        size: int,
        count: int,
        workspace: Workspace,
    ):
        spark = rows.sparkSession
        table_name = f"buckets_{uuid.uuid4().hex}"
        self._keys = list(keys)
        self._count = count
        self._path = f"{workspace.path}/{table_name}"
        writer = rows.write.format("parquet").bucketBy(count, *keys).sortBy(*order)
        writer = writer.options(
            path=Location(spark, self._path).absolute(), compression="zstd"
        )
        with _override_min_partitions(spark, math.ceil(size / _ROWS_PER_WRITER)):
            writer.saveAsTable(table_name)
        try:
            self.rows = spark.table(table_name)
        finally:
            # Safe to drop: the DataFrame retains the bucket spec and the workspace owns the files.
            spark.sql(f"DROP TABLE {table_name}")

    def are_even(self) -> bool:
        """Return True if no bucket is large enough to cause a straggler task."""
        bucket_sizes = self.rows.groupBy(
            F.pmod(F.hash(*self._keys), F.lit(self._count))
        ).count()
        largest, total = bucket_sizes.agg(F.max("count"), F.sum("count")).first()
        if total and largest * self._count > _MAX_SKEW * total:
            log_event("buckets_uneven", keys=self._keys, largest=largest, rows=total)
            return False
        return True

    def unbucketed(self) -> DataFrame:
        """Read the staged files as plain Parquet, with size-based splits and regular shuffles."""
        return self.rows.sparkSession.read.schema(self.rows.schema).parquet(self._path)

    def balanced(self) -> DataFrame:
        """Return the bucketed rows, or an unbucketed read for map-side aggregation if skewed."""
        return self.rows if self.are_even() else self.unbucketed()


def choose_bucket_count(
    spark: SparkSession, rows: int, for_join: bool = False
) -> int | None:
    """Return a bucket count for `rows` rows that uses all cores, or None below `MIN_ROWS`."""
    if rows < MIN_ROWS:
        return None
    tasks = max(spark.sparkContext.defaultParallelism, _MIN_TASKS)
    rows_per_bucket = ROWS_PER_JOINED_BUCKET if for_join else ROWS_PER_BUCKET
    return min(tasks * math.ceil(rows / rows_per_bucket / tasks), MAX_BUCKETS)


def choose_bucket_count_for_groups(
    groups: Iterable[tuple[int, int]], other_rows: int = 0
) -> int | None:
    """Return a bucket count that separates a few large groups, given as (key `hash`, row count).

    Collisions between large groups cause spills, so they are allowed only when no count avoids
    them. Returns None if there are too few rows, or if every count would overload a task. Both
    checks include `other_rows`, the number of rows the job processes outside the buckets.
    """
    groups = list(groups)
    total_rows = other_rows + sum(row_count for _, row_count in groups)
    max_group_size = max((row_count for _, row_count in groups), default=0)
    limit = min(2 * ROWS_PER_BUCKET, total_rows / _MIN_TASKS)
    if total_rows < MIN_ROWS or max_group_size > limit:
        return None

    def max_bucket_size(count: int) -> int:
        bucket_sizes = Counter()
        for key_hash, row_count in groups:
            bucket_sizes[key_hash % count] += row_count
        return max(bucket_sizes.values())

    target_size = min(
        limit, max(ROWS_PER_JOINED_BUCKET, _GROUP_HEADROOM_FACTOR * max_group_size)
    )
    candidates = range(min(len(groups), MAX_BUCKETS), MAX_BUCKETS + 1)
    best_count = min(
        candidates, key=lambda count: max(max_bucket_size(count), target_size)
    )
    return best_count if max_bucket_size(best_count) <= limit else None


def bucket_if_large(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], workspace: Workspace
) -> DataFrame:
    """Return `rows`, bucketed by `keys` if the data is large enough and not skewed."""
    row_count = rows.count()
    num_buckets = choose_bucket_count(rows.sparkSession, row_count)
    return (
        Buckets(rows, keys, order, row_count, num_buckets, workspace).balanced()
        if num_buckets
        else rows
    )


def allow_subset_key_bucket_joins(spark: SparkSession) -> AbstractContextManager:
    """Temporarily allow bucketed joins on tables bucketed by a subset of the join keys."""
    return setting(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false")


def configure_partitioned_write(
    spark: SparkSession, size: int
) -> AbstractContextManager:
    """Temporarily size input splits so a partitioned write of about `size` rows does not spill."""
    return _override_min_partitions(spark, math.ceil(size / ROWS_PER_FOLDER_WRITER))


def _override_min_partitions(spark: SparkSession, tasks: int) -> AbstractContextManager:
    # Each task sorts its entire input, so a full-size split of highly compressed files would spill.
    tasks = max(spark.sparkContext.defaultParallelism, tasks)
    return setting(spark, "spark.sql.files.minPartitionNum", str(tasks))
