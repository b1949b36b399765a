"""Skew-aware joins between a large fact table and a lookup table with few rows per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from plumeline.schemas import quoted
from plumeline.workspace import checkpoint_with_metric

BROADCAST_LIMIT_SETTING = "spark.plumeline.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

ROWS_PER_SALT = 10_000
MAX_SALTS = 10_000
MAX_SALTED_KEYS = 10_000

# Sample one in this many rows to estimate key frequencies. Affects performance, not join results.
_SAMPLE_INTERVAL = 64


class Lookup:
    """A lookup table that can be joined to other tables by key.

    The table is checkpointed and its size estimated once. If it is small enough, it is broadcast
    to avoid shuffling the other side; otherwise the join is salted.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self.rows, size_bytes = checkpoint_with_metric(
            rows, F.sum(_estimate_row_bytes(rows.schema))
        )
        self.is_empty = size_bytes is None
        self.fits_broadcast = self.is_empty or size_bytes <= _broadcast_limit(
            rows.sparkSession
        )

    def attach(
        self, facts: DataFrame, spread_by: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Join `facts` to this table. See `salted_join` for the arguments."""
        if self.fits_broadcast:
            return facts.join(F.broadcast(self.rows), self.keys, how)
        return salted_join(facts, self.rows, self.keys, spread_by, how)


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count at which a `Lookup` with one numeric column is broadcast."""
    return _broadcast_limit(spark) // _fixed_row_bytes(columns=1)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Run a left, inner, semi or anti join, salting hot keys to distribute them across tasks.

    Fact rows with a hot key are salted on the `spread_by` columns, which should have high
    cardinality within that key, and the matching lookup rows are replicated for every salt. Other
    keys use a single salt. Salts are hashed rather than random, so task retries are deterministic.

    Hot keys are detected in `facts` by default. If `facts` was expanded from a smaller table, pass
    that table as `probe` to detect them there, using only the join keys it contains.
    """
    probe = facts if probe is None else probe
    probe_keys = [key for key in keys if key in probe.columns]
    hot_keys = F.broadcast(_find_hot_keys(probe, probe_keys, spread_by))
    num_salts = F.coalesce("_parts", F.lit(1))

    def with_salt(rows: DataFrame, salt: Column) -> DataFrame:
        tagged = rows.withColumn("_key_hash", F.xxhash64(*probe_keys)).join(
            hot_keys, "_key_hash", "left"
        )
        return tagged.withColumn("_salt", salt).drop("_key_hash", "_parts")

    salted_facts = with_salt(facts, F.pmod(F.xxhash64(*spread_by), num_salts))
    replicated_lookup = with_salt(
        lookup, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def count_and_detect_hot_keys(
    rows: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> tuple[int, Column | None]:
    """Return the row count and a hot-key predicate (or None). Reads only `keys` and `spread_by`."""
    key_hash = F.when(_is_sampled(keys, spread_by), F.xxhash64(*keys)).alias(
        "_key_hash"
    )
    counts, count = rows.groupBy(key_hash).count(), F.col("count")
    max_sampled_expr = F.max(F.when(F.col("_key_hash").isNotNull(), count))
    counts, (total, max_sampled) = checkpoint_with_metric(
        counts, F.array(F.sum(count), max_sampled_expr)
    )
    if (max_sampled or 0) * _SAMPLE_INTERVAL <= ROWS_PER_SALT:
        return total or 0, None
    hashes = ", ".join(
        str(row["_key_hash"]) for row in _top_hot_keys(counts.dropna()).collect()
    )
    return total, F.expr(f"xxhash64({', '.join(keys)}) IN ({hashes})")


def _find_hot_keys(
    facts: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Return the key hash and salt count for up to `MAX_SALTED_KEYS` hot keys."""
    sampled = facts.where(_is_sampled(keys, spread_by))
    return _top_hot_keys(sampled.groupBy(F.xxhash64(*keys).alias("_key_hash")).count())


def _is_sampled(keys: Sequence[str], spread_by: Sequence[str]) -> Column:
    return F.pmod(F.hash(*keys, *spread_by), F.lit(_SAMPLE_INTERVAL)) == 0


def _top_hot_keys(counts: DataFrame) -> DataFrame:
    num_salts = F.least(
        F.ceil(F.col("count") * _SAMPLE_INTERVAL / ROWS_PER_SALT), F.lit(MAX_SALTS)
    )
    return (
        counts.select("_key_hash", num_salts.alias("_parts"))
        .where(F.col("_parts") > 1)
        .orderBy(F.desc("_parts"), "_key_hash")
        .limit(MAX_SALTED_KEYS)
    )


def _broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def _fixed_row_bytes(columns: int) -> int:
    return 8 * (columns + 4)


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's hash table size: 8 bytes per column, variable-length data and overhead."""
    size_bytes = F.lit(_fixed_row_bytes(len(schema)))
    for field in schema:
        if isinstance(field.dataType, (StringType, StructType, ArrayType)):
            text = F.col(quoted(field.name)).cast("string")
            size_bytes += F.coalesce(F.octet_length(text), F.lit(0))
    return size_bytes
