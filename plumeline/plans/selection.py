"""Date window and station filters for a single run or a table of run requests."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.functions.dates import (
    date_literal,
    day_count,
    merge_date_ranges,
    is_date_in,
)
from plumeline.functions.parsing import parse_day, parse_exact_date, split_names
from plumeline.operators.joins import Lookup
from plumeline.sources.cleaning import clean

DEFAULT_WINDOW_DAYS = 14


@dataclass(frozen=True)
class DateWindow:
    """An inclusive date range from `start` to `end`."""

    start: date
    end: date

    @classmethod
    def resolve(
        cls, today: date, start: date | None = None, end: date | None = None
    ) -> "DateWindow":
        """Return the given window if both bounds are set, otherwise the 14 days ending today."""
        if start and end:
            return cls(start, end)
        return cls(today - timedelta(days=DEFAULT_WINDOW_DAYS - 1), today)

    def select(self, df: DataFrame) -> DataFrame:
        """Filter to rows within the window. The `date` column may be typed or a raw string."""
        date_col = F.col("date")
        if dict(df.dtypes)["date"] == "string":
            df = df.where(self.holds_text())
            date_col = parse_day(date_col)
        return df.where(
            F.to_date(date_col).between(
                date_literal(self.start), date_literal(self.end)
            )
        )

    def holds_text(self) -> Column:
        """Build a pre-filter for string dates.

        ISO dates sort lexicographically, and a string range can be pushed down to the scan.
        """
        predicate = F.col("date") >= self.start.isoformat()
        if self.end < date.max:
            predicate &= F.col("date") < (self.end + timedelta(days=1)).isoformat()
        return predicate


def select_typed_days(df: DataFrame, dates: Collection[date]) -> DataFrame:
    """Filter raw or typed rows to one or more `dates` and return them typed.

    Predicate pushdown lets scans skip the dates in between.
    """
    if dict(df.dtypes)["date"] == "string":
        df = df.where(
            reduce(
                or_,
                [
                    DateWindow(*bounds).holds_text()
                    for bounds in merge_date_ranges(dates)
                ],
            )
        )
    return clean(df).where(is_date_in(dates))


class StationSelection:
    """A station filter built from a comma-separated string or a `station_list` column."""

    def __init__(self, spark: SparkSession, station_lists: str | DataFrame):
        if isinstance(station_lists, str):
            station_lists = spark.range(1, numPartitions=1).select(
                F.lit(station_lists).alias("station_list")
            )
        station_ids = (
            explode_station_lists(station_lists.select("station_list"))
            .select("station_id")
            .distinct()
        )
        self._names = Lookup(station_ids, ["station_id"])

    def select(self, df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
        """Filter to rows whose `station_id` exactly matches a selected station."""
        return self._names.attach(df, spread_by=id_columns, how="left_semi")


def with_date_windows(requests: DataFrame) -> DataFrame:
    """Apply the `DateWindow.resolve` logic to requests whose bounds are user-entered strings.

    Adds `window_start`, `window_end`, the window length in `days` and `mode`: 'default', 'given',
    or 'invalid' for unparseable bounds, in which case the other three columns are null.
    """
    start = F.col("start_date")
    end = F.col("end_date")
    is_given = F.col("mode") == "given"
    is_default = F.col("mode") == "default"
    is_parseable = (
        parse_exact_date(start).isNotNull() & parse_exact_date(end).isNotNull()
    )
    mode = F.when(is_parseable, "given").when((start != "") & (end != ""), "invalid")
    default_start = F.date_sub("run_date", DEFAULT_WINDOW_DAYS - 1)
    bounds = {
        "window_start": F.when(is_given, parse_day(start)).when(
            is_default, default_start
        ),
        "window_end": F.when(is_given, parse_day(end)).when(
            is_default, F.col("run_date")
        ),
    }
    return (
        requests.withColumn("mode", mode.otherwise("default"))
        .withColumns(bounds)
        .withColumn("days", day_count("window_start", "window_end"))
    )


def explode_station_lists(requests: DataFrame) -> DataFrame:
    """Explode `station_list` into one row per entry, with a 1-based `position` and `station_id`."""
    entries = F.posexplode(split_names(F.col("station_list"))).alias(
        "position", "station_id"
    )
    exploded = requests.select("*", entries).drop("station_list")
    return exploded.withColumn("position", F.col("position") + 1)
