"""Incremental refresh of the stored city KPIs when historical data changes."""

from bisect import bisect_left
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumeline.functions.dates import Days, date_literal, is_date_in
from plumeline.operators.days import collect_distinct_dates
from plumeline.operators.dedup import keep_last
from plumeline.operators.joins import Lookup
from plumeline.operators.series import date_ordered_window
from plumeline.operators.stacking import union_by_name
from plumeline.plans import kpis
from plumeline.plans.enrichment import join_station_days
from plumeline.plans.selection import select_typed_days
from plumeline.schemas import (
    CITY_DAY,
    DATE,
    DOUBLE,
    LONG,
    READING_MEASURES,
    STATION_DAY,
    TEXT,
    struct_of,
)
from plumeline.sinks.dated_table import DatedTable
from plumeline.sources.cleaning import clean
from plumeline.workspace import checkpoint, checkpoint_with_metric

# Initial search range, in days, for a city's seven rows before and after a changed date.
NEARBY_DAYS = 2 * kpis.TREND_ROWS

_CITY_DAY_MEAN_COLUMNS = [*CITY_DAY, "avg_aqi", "avg_co2_ppm"]
_CORRECTIONS_SCHEMA = struct_of(
    station_id=TEXT, date=DATE, update_id=LONG, aqi=DOUBLE, co2_ppm=DOUBLE
)


class CityDayStore:
    """The stored `daily_city` report, with incremental refresh by date."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = DatedTable(
            spark, path, kpis.REPORT_SCHEMAS["daily_city"], CITY_DAY
        )
        self._corrections = DatedTable(
            spark, f"{path}/_corrections", _CORRECTIONS_SCHEMA, STATION_DAY
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def load(self, station_days: DataFrame) -> None:
        """Load the full history into an empty store."""
        self._table.replace_days(*_checkpoint_with_dates(kpis.daily_city(station_days)))

    def refresh(self, station_days: DataFrame, days: Days) -> None:
        """Refresh `days` from `station_days`, which must contain all current rows for those dates.

        Means are recomputed only for those dates. A change can also affect the trend in a city's
        next seven rows, so their trend is recomputed from the surrounding stored means.
        """
        days = sorted(filter(None, days))
        if not days:
            return
        self._table.prepare_write()
        rank = F.count_if("present")
        last_changed_rank = F.max(F.when(is_date_in(days), F.col("rank")))
        ranked = (
            self._means_around(
                checkpoint(
                    kpis.city_day_means(station_days).select(*_CITY_DAY_MEAN_COLUMNS)
                ),
                days,
            )
            .withColumn("rank", rank.over(date_ordered_window("city")))
            .withColumn(
                "rows_after",
                F.col("rank") - last_changed_rank.over(date_ordered_window("city")),
            )
        )
        trend = kpis.with_co2_trend(ranked.where("present"))
        affected, affected_days = _checkpoint_with_dates(
            trend.where(F.col("rows_after") <= kpis.TREND_ROWS)
        )
        existing = self._table.read_days(
            set(affected_days) - set(days), for_writer=True
        )
        unaffected = existing.join(affected, CITY_DAY, "left_anti")
        self._table.replace_days(
            union_by_name(affected, unaffected), {*days, *affected_days}
        )

    def apply_updates(
        self, readings: DataFrame, updates: DataFrame, weather: DataFrame
    ) -> None:
        """Refresh the dates corrected by `updates`. Inputs may be raw or typed.

        The latest correction for each station-day is persisted, so `updates` only needs to contain
        new corrections. The readings and weather scans skip all other dates.
        """
        updates = clean(updates).where(F.col("date").isNotNull())
        days = collect_distinct_dates(updates)
        if not days:
            return
        self._corrections.merge(
            updates, lambda df: keep_last(df, STATION_DAY, ["update_id"])
        )
        corrections = self._corrections.read_days(days)
        corrected = _union_with_corrections(
            select_typed_days(readings, days), corrections
        )
        self.refresh(
            join_station_days(corrected, select_typed_days(weather, days)), days
        )

    def _means_around(self, new_means: DataFrame, days: list[date]) -> DataFrame:
        """Union `new_means` for `days` with enough stored means for seven rows on either side.

        Replaced rows are included with `present` set to false, since removing a date also affects
        a city's trend. Distant dates are read only if needed, for cities with too few nearby rows.
        """

        def read_stored_means(dates: list[date]) -> DataFrame:
            df = self._table.read_days(dates, for_writer=True)
            return df.select(
                *_CITY_DAY_MEAN_COLUMNS, (~is_date_in(days)).alias("present")
            )

        stored_days = self._table.days()
        distant_days = [
            day for day in stored_days if _days_to_nearest(day, days) > NEARBY_DAYS
        ]
        nearby_means = read_stored_means([*{*stored_days} - {*distant_days}]).union(
            new_means.select("*", F.lit(True))
        )
        if not distant_days:
            return nearby_means

        def has_too_few_rows(start: int, end: int) -> Column:
            city_window = Window.partitionBy("city").orderBy(F.unix_date("date"))
            range_window = city_window.rangeBetween(start, end)
            return F.count_if("present").over(range_window) < kpis.TREND_ROWS

        needs_earlier = has_too_few_rows(-NEARBY_DAYS, -1) & (
            F.col("date") > date_literal(min(distant_days))
        )
        needs_later = has_too_few_rows(1, NEARBY_DAYS) & (
            F.col("date") < date_literal(max(distant_days))
        )
        sparse_rows = nearby_means.withColumn(
            "lacks", is_date_in(days) & (needs_earlier | needs_later)
        ).where("lacks")
        sparse_cities = Lookup(sparse_rows.select("city").distinct(), ["city"])
        if sparse_cities.is_empty:
            return nearby_means
        return nearby_means.union(
            sparse_cities.attach(read_stored_means(distant_days), ["date"], "left_semi")
        )


def _checkpoint_with_dates(df: DataFrame) -> tuple[DataFrame, list[date]]:
    return checkpoint_with_metric(df, F.collect_set("date"))


def _days_to_nearest(day: date, sorted_days: list[date]) -> int:
    index = bisect_left(sorted_days, day)
    return min(
        abs((day - other).days) for other in sorted_days[max(index - 1, 0) : index + 1]
    )


def _union_with_corrections(readings: DataFrame, updates: DataFrame) -> DataFrame:
    """Union readings and corrections, with a `reading_id` that sorts the latest correction first."""

    def with_sort_key(df: DataFrame, tier: int, rank: Column) -> DataFrame:
        sort_key = F.struct(F.lit(tier).alias("tier"), rank.alias("rank"))
        return df.select(sort_key.alias("reading_id"), *STATION_DAY, *READING_MEASURES)

    latest_first = F.bitwise_not("update_id")
    return with_sort_key(updates, 0, latest_first).unionByName(
        with_sort_key(readings, 1, F.col("reading_id"))
    )
