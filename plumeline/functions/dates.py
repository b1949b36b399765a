"""Calendar arithmetic on inclusive date ranges."""

from collections.abc import Collection
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

Days = Collection[date | None]

_EPOCH = date(1970, 1, 1)
_GREGORIAN_START = date(1582, 10, 15)

# Maximum number of date range predicates pushed down to a scan for file skipping.
_MAX_RANGES = 32


def date_literal(day: date | None) -> Column:
    """Build a date literal via a string to avoid time zone and legacy calendar shifts."""
    return F.lit(day and day.isoformat()).cast("date")


def is_date_in(days: Days) -> Column:
    """Test whether `date` is in `days`, where `None` matches null dates. The result is never null."""
    date_col = F.col("date")
    dates = sorted(filter(None, days))
    predicate = F.lit(False)
    if dates:
        predicate = date_col.isNotNull() & _date_in_expr(dates)
        # Range predicates enable file skipping, but compare older dates using the Julian calendar.
        if dates[0] >= _GREGORIAN_START:
            predicate &= reduce(
                or_,
                [
                    date_col.between(*map(date_literal, bounds))
                    for bounds in merge_date_ranges(dates)
                ],
            )
    return predicate | date_col.isNull() if None in days else predicate


def merge_date_ranges(dates: Collection[date]) -> list[tuple[date, date]]:
    """Merge consecutive dates into ranges, bridging the smallest gaps to stay within `_MAX_RANGES`."""
    dates = sorted(dates)
    gaps = [((dates[i] - dates[i - 1]).days, i) for i in range(1, len(dates))]
    splits = sorted(
        i
        for gap_days, i in sorted(gaps, reverse=True)[: _MAX_RANGES - 1]
        if gap_days > 1
    )
    return [
        (dates[start], dates[end - 1])
        for start, end in zip([0, *splits], [*splits, len(dates)])
    ]


def is_date_not_in(dates: Collection[date]) -> Column:
    """Build a filter for rows whose `date` is non-null and not in `dates`."""
    return ~_date_in_expr(dates) if dates else F.col("date").isNotNull()


def calendar_days(start: Column, end: Column) -> Column:
    """Return an array of dates from `start` to `end`; null if the range is reversed or open-ended."""
    return F.when(start <= end, F.sequence(start, end))


def day_count(start: Column | str, end: Column | str) -> Column:
    """Count the days from `start` to `end`: 0 if the range is reversed, null if open-ended."""
    days = F.datediff(end, start) + 1
    return F.when(days < 0, 0).otherwise(days)


def iso_date(day: Column) -> Column:
    """Format the date as yyyy-MM-dd, independent of the session time zone."""
    return day.cast("string")


def iso_month(day: Column) -> Column:
    """Format the date's month as yyyy-MM."""
    return F.substring(iso_date(day), 1, len("yyyy-MM"))


def _date_in_expr(dates: Collection[date]) -> Column:
    epoch_days = ", ".join(str((day - _EPOCH).days) for day in dates)
    return F.expr(f"unix_date(date) IN ({epoch_days})")
