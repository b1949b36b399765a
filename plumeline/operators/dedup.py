"""Deduplicate DataFrames to one complete row per key.

Uses aggregations rather than ranking windows. Partial aggregation runs before the shuffle, so each
task emits at most one row per key regardless of the number of duplicates.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeline.operators.joins import Lookup
from plumeline.schemas import quoted


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count_as: str | None = None,
    packed: bool = False,
) -> DataFrame:
    """Return the first row per key when sorted by `order`. Null keys are treated as equal.

    The `order` columns must be non-null, and rows that tie on them must be exact duplicates.
    `count_as` names an optional column holding each key's row count before deduplication.

    By default, columns are aggregated individually so Spark can prune unused ones. If all columns
    are needed and some are strings, it is faster to set `packed` and aggregate them as one struct.
    """
    return _deduplicate(F.min_by, df, keys, order, count_as, packed)


def keep_last(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the last row per key when sorted by `order`. See `keep_first` for details."""
    return _deduplicate(F.max_by, df, keys, order, count_as, packed=False)


def drop_copies(
    df: DataFrame,
    id_column: str,
    dedup_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Deduplicate a wide table with few duplicate IDs. Pass `dedup_fn` if duplicates can differ.

    Duplicate IDs are found from the ID column alone, and only their rows are shuffled. If there are
    too many to broadcast, isolating those rows would itself need a full shuffle, so the whole table
    is deduplicated instead.
    """
    dedup_fn = dedup_fn or (lambda duplicates: duplicates.dropDuplicates([id_column]))
    duplicate_ids = Lookup(
        df.groupBy(id_column).count().where("count > 1").select(id_column), [id_column]
    )
    if duplicate_ids.is_empty:
        return df
    if not duplicate_ids.fits_broadcast:
        return dedup_fn(df)
    unique, duplicates = (
        duplicate_ids.attach(df, [], how) for how in ("left_anti", "left_semi")
    )
    return unique.union(dedup_fn(duplicates)).select(*map(quoted, df.columns))


def _deduplicate(
    agg_fn: Callable[[Column | str, Column | str], Column],
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count_as: str | None,
    packed: bool,
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    count_cols = [count_as] if count_as else []
    count_exprs = [F.count("*").alias(name) for name in count_cols]
    grouped = df.groupBy(*keys)
    is_compound = len(order) > 1
    sort_key = F.struct(*order) if is_compound else F.col(order[0])
    if packed or is_compound:
        selected_row = agg_fn(F.struct(*map(quoted, value_cols)), sort_key).alias(
            "_kept"
        )
        return grouped.agg(selected_row, *count_exprs).select(
            *keys, "_kept.*", *count_cols
        )
    return grouped.agg(
        *[agg_fn(quoted(name), sort_key).alias(name) for name in value_cols],
        *count_exprs
    )
