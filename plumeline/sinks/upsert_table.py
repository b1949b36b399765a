"""Incremental upserts into a partitioned Parquet table, rewriting only changed partitions."""

import json
import logging
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plumeline.events import log_event
from plumeline.filesystem import Location
from plumeline.operators.joins import Lookup
from plumeline.operators.stacking import union_by_name
from plumeline.workspace import checkpoint_with_metric

Transform = Callable[[DataFrame], DataFrame]

# Spark stages new partitions in a directory with this prefix, then commits them one at a time.
_STAGING_PREFIX = ".spark-staging-"


class UnfinishedWriteError(RuntimeError):
    """The last write did not finish, so the table may contain a mix of old and new partitions."""


class UpsertTable:
    """A table with one row per `keys`, stored in `<partition_name>=<partition>` directories.

    `partition` must be a string expression derived from the keys that needs no path escaping. An
    upsert reads only the affected partitions and writes only the changed ones, once each. Any Spark
    job can read the directory as plain Parquet. Concurrent writers are not supported.

    A marker file records a write that has started but not finished. While it does, reads raise
    until the write is retried successfully.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        partition_name: str,
        partition: Column,
    ):
        self.path, self.schema = path, schema
        self._spark, self._keys = spark, list(keys)
        self._partition_name = partition_name
        self._partition = partition
        self._folder = Location(spark, path)
        self._note = self._folder.child("_unfinished.json")

    def read(self) -> DataFrame:
        """Read the entire table."""
        self.require_whole()
        return self._read(self.partitions())

    def merge(self, rows: DataFrame, deduplicate: Transform) -> None:
        """Upsert `rows` by key, filling missing columns with null.

        `deduplicate` reduces its input to one row per key. It is applied to the incoming batch, then
        to that batch plus the matching existing rows. If it selects rows by their values, such as
        the highest id, merges are idempotent and order-independent.
        """
        columns = self.schema.names
        batch_df = deduplicate(self._with_own_columns(rows)).select(*columns)
        self.prepare_write()
        if not (existing_partitions := set(self.partitions())):
            return self._overwrite(batch_df, written=[], stored=existing_partitions)

        batch_df, affected_partitions = self._with_partitions(batch_df)
        self._require_repeat(affected_partitions)
        if existing_partitions.isdisjoint(affected_partitions):
            return self._overwrite(batch_df, affected_partitions, existing_partitions)
        matched_df = self._join_keys(
            self._read(existing_partitions.intersection(affected_partitions)),
            batch_df,
            "left_semi",
        )
        merged_df = deduplicate(matched_df.union(batch_df)).select(*columns)
        changes_df, changed_partitions = self._with_partitions(
            merged_df.exceptAll(matched_df)
        )
        if changed_partitions:
            existing_df = self._read(
                existing_partitions.intersection(changed_partitions)
            )
            unchanged_df = self._join_keys(existing_df, changes_df, "left_anti")
            self._overwrite(
                unchanged_df.union(changes_df), changed_partitions, existing_partitions
            )
        self._mark_whole()

    def partitions(self) -> list[str]:
        prefix = f"{self._partition_name}="
        return [
            entry.removeprefix(prefix)
            for entry in self._folder.children()
            if entry.startswith(prefix)
        ]

    def require_whole(self) -> None:
        if self._unfinished() is not None:
            raise UnfinishedWriteError(
                f"the last write to {self.path} did not finish; repeat it"
            )

    def prepare_write(self) -> None:
        """Recover from staging any partition that an interrupted write deleted but did not replace."""
        for partition, existed_before in (self._unfinished() or {}).items():
            dir_name = f"{self._partition_name}={partition}"
            if not existed_before or self._folder.child(dir_name).exists():
                continue
            staging_dirs = [
                entry
                for entry in self._folder.children()
                if entry.startswith(_STAGING_PREFIX)
            ]
            staged_copies = [
                candidate
                for entry in staging_dirs
                if (candidate := self._folder.child(f"{entry}/{dir_name}")).exists()
            ]
            if not staged_copies:
                raise UnfinishedWriteError(
                    f"{self.path}/{dir_name} was lost; restore or create it"
                )
            max(staged_copies, key=Location.modified_at).move_to(
                self._folder.child(dir_name)
            )
            log_event(
                "partition_restored",
                level=logging.WARNING,
                path=self.path,
                partition=dir_name,
            )

    def _read(self, partitions: Collection[str]) -> DataFrame:
        return self._spark.read.schema(self.schema).parquet(
            *map(self._path_of, sorted(partitions))
        )

    def _with_own_columns(self, rows: DataFrame) -> DataFrame:
        return union_by_name(self._read([]), rows).select(*self.schema.names)

    def _with_partitions(self, rows: DataFrame) -> tuple[DataFrame, list[str]]:
        """Checkpoint `rows` and return the result with its distinct partition values."""
        return checkpoint_with_metric(rows, F.collect_set(self._partition))

    def _path_of(self, partition: str) -> str:
        return f"{self.path}/{self._partition_name}={partition}"

    def _join_keys(self, stored: DataFrame, other_df: DataFrame, how: str) -> DataFrame:
        """Run a null-safe semi or anti join, broadcasting small key sets to avoid shuffling `stored`."""
        join_key = F.struct(*self._keys).alias("_key")
        keys = Lookup(other_df.select(join_key), ["_key"])
        keys = F.broadcast(keys.rows) if keys.fits_broadcast else keys.rows
        return stored.select("*", join_key).join(keys, "_key", how).drop("_key")

    def _overwrite(
        self,
        rows: DataFrame,
        written: Collection[str],
        stored: set[str],
        rebalance: bool = True,
    ) -> None:
        """Overwrite entire partitions. `written` must list them unless `stored` is empty."""
        self._note.write_text(
            json.dumps({name: name in stored for name in sorted(written)})
        )
        # Rebalancing writes one file per small partition and splits large ones across tasks.
        name = self._partition_name
        rows = rows.withColumn(name, self._partition)
        writer = (rows.hint("rebalance", name) if rebalance else rows).write
        writer = writer.option("compression", "zstd")
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, "overwrite", name
        )
        self._mark_whole()
        log_event(
            "table_written", path=self.path, replaced=len(stored.intersection(written))
        )

    def _require_repeat(self, affected_partitions: Collection[str]) -> None:
        """Raise if an unfinished write has partitions that this write does not cover."""
        if missing_partitions := set(self._unfinished() or ()) - set(
            affected_partitions
        ):
            raise UnfinishedWriteError(
                f"first repeat the write of {sorted(missing_partitions)} to {self.path}"
            )

    def _mark_whole(self) -> None:
        if self._unfinished() is not None:
            self._note.write_text("")

    def _unfinished(self) -> dict[str, bool] | None:
        """Return `{partition: existed_before}` for an unfinished write, or None if there is none."""
        marker_json = self._note.read_text() if self._note.exists() else ""
        return json.loads(marker_json) if marker_json else None
