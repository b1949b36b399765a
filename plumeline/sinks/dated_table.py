"""A Parquet upsert table partitioned by day."""

from collections import Counter
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plumeline.functions.dates import Days, is_date_in, iso_date
from plumeline.operators.buckets import (
    Buckets,
    choose_bucket_count_for_groups,
    allow_subset_key_bucket_joins,
    configure_partitioned_write,
)
from plumeline.operators.joins import Lookup, max_broadcast_rows
from plumeline.sinks.upsert_table import Transform, UpsertTable
from plumeline.workspace import Workspace

_NULL_DATE_PARTITION = "undated"

# Patching can add a file to a partition. At this limit, a full merge compacts it into one file.
MAX_FILES_PER_DAY = 8


class DatedTable(UpsertTable):
    """An `UpsertTable` whose `keys` include `date`, so late data rewrites only its own partition."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: list[str]
    ):
        partition_expr = F.coalesce(
            iso_date(F.col("date")), F.lit(_NULL_DATE_PARTITION)
        )
        super().__init__(spark, path, schema, keys, "day", partition_expr)

    def days(self) -> list[date]:
        """Return the dates of the existing partitions, excluding the null-date partition."""
        return list(filter(None, map(_partition_to_date, self.partitions())))

    def read_days(self, days: Days, for_writer: bool = False) -> DataFrame:
        """Read the partitions for `days`. Set `for_writer` to read while retrying a failed write."""
        if not for_writer:
            self.require_whole()
        return self._read(_dates_to_partitions(days).intersection(self.partitions()))

    def merge_load(self, rows: DataFrame, deduplicate: Transform) -> None:
        """Upsert like `merge`, optimized for large batches that are cheap to rescan.

        Incoming rows are bucketed by date with the existing rows they may replace, so each day is
        merged, compared and written without another shuffle. A partition with few incoming rows is
        patched: rows with unaffected keys are copied directly from the old files to the new ones.
        Falls back to `merge` if the batch is small or its days are too large for one task each.
        """
        self.prepare_write()
        incoming_df = self._with_own_columns(rows)
        existing_partitions = set(self.partitions())
        incoming_counts, date_hashes = self._day_sizes(incoming_df)
        affected_partitions = set(incoming_counts)
        overlapping_partitions = affected_partitions & existing_partitions
        existing_df = self._read(overlapping_partitions)
        existing_counts = (
            self._day_sizes(existing_df)[0] if overlapping_partitions else Counter()
        )
        patch_partitions = self._days_to_patch(
            incoming_counts, existing_counts, existing_df.inputFiles()
        )
        passthrough_counts = Counter(
            {
                name: existing_counts[name] - incoming_counts[name]
                for name in patch_partitions
            }
        )
        staged_counts = incoming_counts + existing_counts - passthrough_counts
        num_buckets = choose_bucket_count_for_groups(
            [(date_hashes[name], staged_counts[name]) for name in staged_counts],
            passthrough_counts.total(),
        )
        if num_buckets is None:
            return self.merge(rows, deduplicate)

        self._require_repeat(affected_partitions)
        if patch_partitions:
            key_hashes = self._key_hashes(
                incoming_df.where(self._partition.isin(sorted(patch_partitions)))
            )
            matched_df = self._read_by_hash(patch_partitions, key_hashes, "left_semi")
            existing_df = self._read(overlapping_partitions - patch_partitions).union(
                matched_df
            )
        combined_df = incoming_df.withColumn("_old", F.lit(False)).union(
            existing_df.withColumn("_old", F.lit(True))
        )
        sort_columns = list(dict.fromkeys(["date", *self._keys]))
        with Workspace(self._spark) as workspace:
            staged_df = Buckets(
                combined_df,
                ["date"],
                sort_columns,
                staged_counts.total(),
                num_buckets,
                workspace,
            ).rows

            def filter_staged(partitions: set[str]) -> DataFrame:
                return staged_df.where(self._partition.isin(sorted(partitions)))

            def deduplicate_staged(partitions: set[str]) -> DataFrame:
                return deduplicate(filter_staged(partitions).drop("_old")).select(
                    *self.schema.names
                )

            changed_partitions = affected_partitions - existing_partitions
            if overlapping_partitions:
                before = (
                    filter_staged(overlapping_partitions).where("_old").drop("_old")
                )
                changed_partitions |= self._days_with_new_rows(
                    deduplicate_staged(overlapping_partitions), before
                )
            if changed_partitions:
                merged_df = deduplicate_staged(changed_partitions)
                if passthrough_partitions := changed_partitions & patch_partitions:
                    merged_df = merged_df.union(
                        self._read_by_hash(
                            passthrough_partitions, key_hashes, "left_anti"
                        )
                    )
                with configure_partitioned_write(
                    self._spark,
                    sum(existing_counts[name] for name in passthrough_partitions),
                ):
                    self._overwrite(
                        merged_df,
                        changed_partitions,
                        existing_partitions,
                        rebalance=False,
                    )
        self._mark_whole()

    def replace_days(self, rows: DataFrame, days: Days) -> None:
        """Overwrite the partitions for `days` with the matching records in `rows`."""
        self.prepare_write()
        affected_partitions = _dates_to_partitions(days)
        self._require_repeat(affected_partitions)
        incoming_df = rows.select(*self.schema.names).where(is_date_in(days))
        incoming_df, incoming_partitions = self._with_partitions(incoming_df)

        existing_partitions = affected_partitions.intersection(self.partitions())
        existing_df = self._read(existing_partitions).withColumn("_sign", F.lit(-1))
        signed_df = incoming_df.withColumn("_sign", F.lit(1)).union(existing_df)
        diff_df = (
            signed_df.groupBy(*self.schema.names)
            .sum("_sign")
            .where("`sum(_sign)` != 0")
        )
        changed_partitions = set(diff_df.agg(F.collect_set(self._partition)).first()[0])
        for empty_partition in changed_partitions - set(incoming_partitions):
            incoming_df.limit(0).write.parquet(
                self._path_of(empty_partition), "overwrite"
            )
        if partitions_to_write := changed_partitions.intersection(incoming_partitions):
            replacement_df = incoming_df.where(
                is_date_in([*map(_partition_to_date, partitions_to_write)])
            )
            self._overwrite(replacement_df, partitions_to_write, existing_partitions)
        self._mark_whole()

    def _day_sizes(self, rows: DataFrame) -> tuple[Counter, dict[str, int]]:
        """Return the row counts and date hashes, both keyed by partition."""
        stats_df = (
            rows.groupBy("date")
            .count()
            .select(self._partition, "count", F.hash("date"))
        )
        partition_stats = stats_df.collect()
        date_hashes = {name: date_hash for name, _, date_hash in partition_stats}
        return (
            Counter({name: row_count for name, row_count, _ in partition_stats}),
            date_hashes,
        )

    def _days_to_patch(
        self, incoming_counts: Counter, existing_counts: Counter, paths: list[str]
    ) -> set[str]:
        """Select mostly unchanged partitions, keeping their incoming keys within the broadcast limit."""
        file_counts = Counter(path.split("/")[-2] for path in paths)
        under_file_limit = [
            name
            for name in existing_counts
            if file_counts[f"day={name}"] < MAX_FILES_PER_DAY
        ]
        candidates = [
            name
            for name in under_file_limit
            if 2 * incoming_counts[name] < existing_counts[name]
        ]
        candidates.sort(
            key=lambda name: (incoming_counts[name] / existing_counts[name], name)
        )
        running_totals = accumulate(incoming_counts[name] for name in candidates)
        broadcast_limit = max_broadcast_rows(self._spark)
        return {
            name
            for name, total in zip(candidates, running_totals)
            if total <= broadcast_limit
        }

    def _key_hashes(self, rows: DataFrame) -> Lookup:
        return Lookup(rows.select(F.xxhash64(*self._keys).alias("_hash")), ["_hash"])

    def _read_by_hash(
        self, partitions: set[str], key_hashes: Lookup, how: str
    ) -> DataFrame:
        """Semi or anti join existing rows on key hash. Rows matched by collision survive the merge."""
        hashed_df = self._read(partitions).withColumn("_hash", F.xxhash64(*self._keys))
        return key_hashes.attach(hashed_df, self._keys, how).select(*self.schema.names)

    def _days_with_new_rows(self, after: DataFrame, before: DataFrame) -> set[str]:
        """Return the partitions with rows in `after` but not in `before`. Both inputs are bucketed."""
        # Struct comparison is null-safe per field. The hash comes first because it sorts faster.
        join_columns = (
            F.xxhash64(*self._keys).alias("_order"),
            "date",
            F.struct("*").alias("_row"),
        )
        existing_df = before.select(*join_columns).hint("merge")
        new_df = after.select(*join_columns).join(
            existing_df, existing_df.columns, "left_anti"
        )
        with allow_subset_key_bucket_joins(self._spark):
            changed_partitions = set(
                new_df.agg(F.collect_set(self._partition)).first()[0]
            )
        # The bucketed join needs `date` as a join key, so null dates never match. Recheck them here.
        is_null_date = F.col("date").isNull()
        if (
            _NULL_DATE_PARTITION in changed_partitions
            and after.where(is_null_date)
            .exceptAll(before.where(is_null_date))
            .isEmpty()
        ):
            changed_partitions.remove(_NULL_DATE_PARTITION)
        return changed_partitions


def _dates_to_partitions(days: Days) -> set[str]:
    return {day.isoformat() if day else _NULL_DATE_PARTITION for day in days}


def _partition_to_date(partition: str) -> date | None:
    return None if partition == _NULL_DATE_PARTITION else date.fromisoformat(partition)
