"""Window helpers for daily time series.

Every function expects at most one row per key and `date`. Window partition size is then bounded by
the number of days, regardless of how many raw rows a station or city had.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Tolerance for floating-point error caused by summation order.
_EPSILON = 1e-9


def date_ordered_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by `keys` and ordered by date."""
    return Window.partitionBy(*keys).orderBy("date")


def trailing_window(key: str, size: int) -> WindowSpec:
    """Return a window over the current row and the `size - 1` preceding rows."""
    return date_ordered_window(key).rowsBetween(1 - size, Window.currentRow)


def zero_if_negligible(value: Column) -> Column:
    """Return `value`, or 0.0 if it is null or within floating-point tolerance of zero."""
    return F.when(F.abs(value) > _EPSILON, value).otherwise(0.0)


def forward_fill_gaps(series: DataFrame, key: str) -> DataFrame:
    """Forward-fill the missing dates between each key's consecutive rows.

    `days_after` is 0 for an original row; for a filled row it is the days since its source row.
    """
    gap_days = F.coalesce(
        F.datediff(F.lead("date").over(date_ordered_window(key)), "date") - 1, F.lit(0)
    )
    return (
        series.withColumn("days_after", gap_days)
        .withColumn("days_after", F.explode(F.sequence(F.lit(0), "days_after")))
        .withColumn("date", F.date_add("date", "days_after"))
    )


def with_run_ids(
    series: DataFrame,
    key: str,
    same: Sequence[str] = (),
    max_step_days: int | None = None,
) -> DataFrame:
    """Add `run`, an id for each run of consecutive rows within a key (gaps and islands).

    A run ends when any column in `same` changes, or when the next row is more than
    `max_step_days` later. Grouping by the key and `run` needs no further shuffle.
    """
    window = date_ordered_window(key)
    step_days = F.datediff("date", F.lag("date").over(window))
    continues_run = (
        step_days.isNotNull() if max_step_days is None else step_days <= max_step_days
    )
    for name in same:
        continues_run &= F.col(name).eqNullSafe(F.lag(name).over(window))
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_start_flags = series.withColumn("run", F.when(continues_run, 0).otherwise(1))
    return with_start_flags.withColumn("run", F.sum("run").over(cumulative_window))
