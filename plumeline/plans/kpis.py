"""City-level KPIs, computed from one row per station and day.

Rows are aggregated to city-days before any window function runs, so large cities do not skew the
window partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeline.functions.ratings import classify_alignment, aqi_bucket
from plumeline.operators.joins import Lookup
from plumeline.operators.series import (
    date_ordered_window,
    trailing_window,
    zero_if_negligible,
)
from plumeline.schemas import (
    CITY_DAY,
    DATE,
    DOUBLE,
    LONG,
    READING_MEASURES,
    TEXT,
    quoted,
    struct_of,
)
from plumeline.workspace import checkpoint

TREND_ROWS = 7

# Date span id column, present when the enriched rows are evenly bucketed by city and date span.
SPAN = "_span"
_SPAN_DAYS = 16

REPORT_SCHEMAS = {
    "daily_city": struct_of(
        city=TEXT,
        date=DATE,
        avg_aqi=DOUBLE,
        avg_co2_ppm=DOUBLE,
        co2_7d_ma=DOUBLE,
        co2_7d_delta=DOUBLE,
    ),
    "aqi_categories": struct_of(city=TEXT, aqi_bucket=TEXT, days_in_bucket=LONG),
    "alignment": struct_of(
        city=TEXT, avg_aqi=DOUBLE, renewable_share=DOUBLE, clean_energy_alignment=TEXT
    ),
}

REPORT_ORDERS = {
    "daily_city": ["city", "date"],
    "aqi_categories": ["city", "aqi_bucket"],
    "alignment": ["date", "city"],
}


def date_span_id() -> Column:
    """Bin dates into spans short enough to split up a large city but long enough to compress."""
    return F.floor(F.coalesce(F.unix_date("date"), F.lit(0)) / _SPAN_DAYS)


def city_day_means(station_days: DataFrame) -> DataFrame:
    """Compute `avg_aqi` and `avg_co2_ppm` per city and date, excluding rows with a null date.

    `renewable_share`, which is constant within a city, is passed through if present.
    """
    columns = station_days.columns
    aggregates = [
        F.avg(name).alias(f"avg_{name}") for name in READING_MEASURES if name in columns
    ]
    if "renewable_share" in columns:
        aggregates.append(F.max("renewable_share").alias("renewable_share"))
    group_keys = [*CITY_DAY, SPAN] if SPAN in columns else CITY_DAY
    return (
        station_days.where(F.col("date").isNotNull())
        .groupBy(*group_keys)
        .agg(*aggregates)
        .drop(SPAN)
    )


def with_co2_trend(
    series: DataFrame, key: str = "city", co2: str = "avg_co2_ppm"
) -> DataFrame:
    """Add the moving average `co2_7d_ma` and its change since the previous row, `co2_7d_delta`.

    The average covers the last seven rows, regardless of gaps between their dates. The delta is
    0.0 where it is undefined.
    """
    moving_avg = F.col("co2_7d_ma")
    delta = zero_if_negligible(
        moving_avg - F.lag(moving_avg).over(date_ordered_window(key))
    )
    with_moving_avg = series.withColumn(
        "co2_7d_ma", F.avg(co2).over(trailing_window(key, TREND_ROWS))
    )
    return with_moving_avg.withColumn("co2_7d_delta", delta)


def daily_city(station_days: DataFrame) -> DataFrame:
    """Compute the city-day means and their CO2 trend."""
    return with_co2_trend(city_day_means(station_days))


def aqi_categories(
    station_days: DataFrame, by: tuple[str, ...] = ("city",)
) -> DataFrame:
    """Count station-days per `by` group and AQI category; two stations on one day count twice."""
    bucket = aqi_bucket(F.col("aqi")).alias("aqi_bucket")
    return station_days.groupBy(*by, bucket).agg(F.count("*").alias("days_in_bucket"))


def alignment_daily(city_days: DataFrame) -> DataFrame:
    """Classify clean-energy alignment per city-day, given the `city_day_means` of enriched rows."""
    label = classify_alignment(F.col("renewable_share"), F.col("avg_aqi"))
    return city_days.select(
        *CITY_DAY, "avg_aqi", "renewable_share", label.alias("clean_energy_alignment")
    )


def alignment(city_days: DataFrame) -> DataFrame:
    """Classify each city's alignment on its latest `date`, even if that day's AQI is null."""
    latest_values = [
        F.max_by(name, "date").alias(name)
        for name in ("date", "avg_aqi", "renewable_share")
    ]
    return alignment_daily(city_days.groupBy("city").agg(*latest_values))


class Kpis:
    """Builds the three KPI reports from enriched rows, computing the city-day aggregates once."""

    def __init__(self, enriched: DataFrame):
        self._enriched = enriched
        self._city_days = Lookup(daily_city(enriched), CITY_DAY)

    def reports(self) -> dict[str, DataFrame]:
        """Return the sorted `daily_city`, `aqi_categories` and `alignment` reports."""
        unsorted = {
            "daily_city": self._city_days.rows,
            "aqi_categories": aqi_categories(self._enriched),
            "alignment": alignment(self._city_days.rows),
        }
        return {name: format_report(name, df) for name, df in unsorted.items()}

    def station_days(self) -> DataFrame:
        """Return the enriched rows joined to their city-day's mean AQI and CO2 trend."""
        return self._with_figures().drop(SPAN)

    def station_days_with(self, station_lookup: Lookup) -> DataFrame:
        """Return `station_days` joined to `station_lookup` on `station_id`.

        Bucketed rows avoid a shuffle if written under `allow_subset_key_bucket_joins`.
        """
        if SPAN not in self._enriched.columns or station_lookup.fits_broadcast:
            return station_lookup.attach(self.station_days(), spread_by=["date"])
        join_keys = ["station_id", "city", SPAN]
        station_spans = station_lookup.attach(
            self._enriched.select(*join_keys).distinct(), spread_by=["city", SPAN]
        )
        return (
            self._with_figures()
            .join(checkpoint(station_spans).hint("merge"), join_keys, "left")
            .drop(SPAN)
        )

    def _with_figures(self) -> DataFrame:
        df = self._enriched.alias("own")
        kpi_columns = ["avg_aqi", "co2_7d_ma", "co2_7d_delta"]
        base_columns = [f"own.{quoted(name)}" for name in df.columns]
        if SPAN not in df.columns or self._city_days.fits_broadcast:
            return self._city_days.attach(df, spread_by=["station_id"]).select(
                *base_columns, *kpi_columns
            )

        # Shuffle only the city-days. Date equality would add a join key and shuffle both sides.
        city_days = self._city_days.rows.select(
            *CITY_DAY, date_span_id().alias(SPAN), *kpi_columns
        )
        join_conditions = [
            F.col(f"own.{name}") == F.col(f"days.{name}") for name in ("city", SPAN)
        ]
        join_conditions.append(F.datediff("own.date", "days.date") == 0)
        return df.join(
            city_days.alias("days").hint("merge"), join_conditions, "left"
        ).select(*base_columns, *kpi_columns)


def format_report(name: str, df: DataFrame) -> DataFrame:
    """Apply the named report's sort order and select its output columns."""
    return df.orderBy(*REPORT_ORDERS[name]).select(*REPORT_SCHEMAS[name].names)
